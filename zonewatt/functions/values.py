"""Helpers for combining column expressions and conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def total(terms: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of ``terms``, or null if any term is null."""
    return reduce(
        operator.add, (F.col(term) if isinstance(term, str) else term for term in terms)
    )


def any_null(names: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{quote_identifier(name)} IS NULL" for name in names))


def row_hash(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns. Unlike plain ``xxhash64``, it depends on which columns are null."""
    return F.xxhash64(
        *(part for name in names for part in (F.isnull(name), F.col(name)))
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator for ``withColumn`` to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the column's expression, which would repeat an
    expensive parse. A generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def stack_rows(label_column: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that emits one row per entry: its key as ``label_column``, then its columns.

    Unlike ``DataFrame.unpivot``, this supports multiple value columns, such as an actual and its prediction.
    """
    structs = (
        F.struct(
            F.lit(key).alias(label_column),
            *(column.alias(name) for name, column in columns.items()),
        )
        for key, columns in rows.items()
    )
    return F.inline(F.array(*structs))
