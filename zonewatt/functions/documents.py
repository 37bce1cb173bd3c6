"""Strict JSON validation and field extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Patterns matching the variant types accepted for each target Spark type.
_JSON_TYPES = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON document of any type. Never returns null."""
    # Spark stops parsing after the first value and would accept `{} junk`. When wrapped as `[text, checksum]`,
    # the checksum parses as the second element only if the text is one complete document.
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    return F.get(
        F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(checksum)


def get_variant_field(document: Column, path: str, data_type: str) -> Column:
    """Extract the string, boolean or double at ``path`` in a variant. Return null on a JSON type mismatch."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(
        F.schema_of_variant(value).rlike(_JSON_TYPES[data_type]),
        value.try_cast(data_type),
    )


def array_length(document: Column, path: str) -> Column:
    """Return the length of the array at ``path`` in a variant, or null if there is no array."""
    return F.array_size(F.try_variant_get(document, path, "array<variant>"))
