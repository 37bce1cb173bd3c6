"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import os
import random
from collections import Counter

import pytest

from zonewatt.llm.queries import get_tokenizer_path

_SYLLABLES = "ka lo mi ren tas u vé ßor chi de".split()


def generate_text(seed, n_words=60):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 14 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS ",
    "\nÉcole ÉCOLE İ ß 漢字 😀 joined by wide\x00spaces\x1f\r\n",
    "▁marker ▁ ▁▁ a▁b   <s> </s> <unk> x<|endoftext|> <|endoftext|>y � it's 'll",
    "same line\n\nsame line\nsame line \n \n \n" + "la " * 40,
    "#*$%&|<> " * 12,
    "x" * 50_000,
]
# Covers null, negative, very large and duplicate ids, duplicate rows, and a very long text.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1)),
    (None, None),
    (-5, generate_text(2)),
    (2**62, generate_text(2)),
    (20, generate_text(3)),
    (20, generate_text(3)),
    (20, generate_text(4)),
    (21, generate_text(5, 30_000)),
]


def create_documents_df(spark, rows, n_partitions=2, clashing=()):
    """Create a (doc_id, text) DataFrame, with a dummy column per name in ``clashing`` to test name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        n_partitions
    )
    return docs.selectExpr("*", *(f"'clash' AS {name}" for name in clashing))


def to_multiset(rows):
    """Count occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return get_tokenizer_path(name)
