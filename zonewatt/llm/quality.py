"""Quality filtering using rule statistics, two hard rules, and an isolation forest over the statistics.

The forest is trained on documents labelled good. Both good and bad labels are then used to calibrate the anomaly
score threshold for rejection. Text is only scanned; just a few numeric values per document are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Columns, mark_run_starts, with_batch_columns
from zonewatt.llm.isolation_forest import IsolationForest
from zonewatt.llm.tables import (
    MAX_BROADCAST_KEYS,
    bounded_sample,
    materialize,
    unique_column_name,
    sanitize_text,
)
from zonewatt.llm.words import NOT_NEWLINE, WordBatch, byte_class, mark_spans

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "rule_ratios array<float>"
)
_SYMBOLS = byte_class(b"#*$%&|<>")
_CONTINUATION_BYTES = byte_class(range(0x80, 0xC0))
_OTHER_CLASSES = [
    byte_class(chars.encode()) for chars in (string.ascii_uppercase, string.punctuation)
]
_LONG_WORD_LENGTH = 20
_RATIO_RESOLUTION = 0.05
_SCORE_STEPS = 1000


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add rule statistics computed over the full ``text``, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: whether there are fewer than ten words, or more than 20% of them are in repeated 5-grams;
    - ``rule_ratios``: these and other counts as ratios between 0 and 1, used as features for the forest.

    Null text is treated as empty and therefore fails. Rows are processed independently, and existing columns with
    these names are overwritten.
    """
    return with_batch_columns(
        docs, sanitize_text(), _STATISTICS_SCHEMA, _compute_statistics
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    n_words = words.counts
    word_sizes = words.ends - words.starts
    word_chars = words.total(word_sizes) - words.count_bytes(_CONTINUATION_BYTES)
    n_symbols = words.count_bytes(_SYMBOLS)
    n_repeat_words = words.total(_mark_repeated_words(words))
    n_lines, n_dup_lines = _count_lines(texts, words)
    is_run_start = mark_run_starts(words.codes, words.text_of)
    has_adjacent_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    ratio_terms = [
        (n_symbols, word_chars),
        *((words.count_bytes(char_class), word_chars) for char_class in _OTHER_CLASSES),
        (n_symbols, n_words),
        (word_chars / _LONG_WORD_LENGTH, n_words),
        (words.total(word_sizes == 1), n_words),
        (words.total((first_bytes >= ord("0")) & (first_bytes <= ord("9"))), n_words),
        (words.total(has_adjacent_duplicate), n_words),
        (words.total(has_adjacent_duplicate * word_sizes), words.total(word_sizes)),
        (n_repeat_words, n_words),
        (n_dup_lines, n_lines),
    ]
    ratios = np.column_stack(
        [np.minimum(count / np.maximum(total, 1), 1) for count, total in ratio_terms]
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        "rule_ratios": list(ratios.astype(np.float32)),
    }


def _mark_repeated_words(words: WordBatch) -> np.ndarray:
    starts, hashes = words.window_hashes(range(REPEAT_WINDOW))
    per_text_hashes = hashes + words.text_of[starts]
    order = np.argsort(per_text_hashes)
    duplicate_indices = np.flatnonzero(~mark_run_starts(per_text_hashes[order]))
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return mark_spans(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)


def _count_lines(texts: pa.Array, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text and how many of them duplicate an earlier line."""
    lines = WordBatch(texts, NOT_NEWLINE)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(lines.text_of * len(lines) + lines.codes, return_index=True)[1]
    ] = False
    return lines.total(has_word), lines.total(has_word & is_duplicate)


def _to_feature_matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(len(ratios), -1)


@dataclass(frozen=True)
class QualityModel:
    """Rejects documents that fail a hard rule or have an anomaly score at or above ``threshold``.

    Without a forest, every score is 0 and only the hard rules apply.
    """

    forest: IsolationForest | None = None
    threshold: float = np.inf

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        sample_rows: int = 16_384,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 42,
    ) -> QualityModel:
        """Fit on the output of ``with_rule_statistics`` and on ``labels`` (``doc_id``, ``quality`` of 1 or 0).

        The forest is trained on at most ``sample_rows`` good documents and requires at least two. The threshold
        minimizes errors over all labelled documents that pass the hard rules. Null labels and ids are ignored, and a
        document with conflicting labels is treated as bad.
        """
        doc_labels_df = (
            labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
        )
        passing_df = statistics.filter(~F.col("base_failed")).select(
            "doc_id", "rule_ratios", "base_failed"
        )
        labelled_df = materialize(
            passing_df.join(doc_labels_df, "doc_id"), "labelled-statistics"
        )
        sample_df = bounded_sample(
            labelled_df.filter("good"), sample_rows, "doc_id", "rule_ratios"
        )
        ratios = sample_df.select("rule_ratios").toArrow().column(0).combine_chunks()
        if len(ratios) < 2:
            return cls()
        forest = IsolationForest.grow(
            _to_feature_matrix(ratios), n_trees, rows_per_tree, _RATIO_RESOLUTION, seed
        )
        return cls(forest, _calibrate_threshold(cls(forest).judge(labelled_df)))

    def _scores(self, ratios: np.ndarray) -> np.ndarray:
        return self.forest.scores(ratios) if self.forest else np.zeros(len(ratios))

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` to the output of ``with_rule_statistics``."""

        def score_batch(ratios: pa.Array) -> Columns:
            return {"anomaly_score": self._scores(_to_feature_matrix(ratios))}

        scored_df = with_batch_columns(
            statistics, F.col("rule_ratios"), "anomaly_score double", score_batch
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the filter, unchanged. Runs in one scan with no shuffle."""
        kept_col = unique_column_name(docs, "kept")

        def classify_batch(texts: pa.Array) -> Columns:
            stats = _compute_statistics(texts)
            return {
                kept_col: ~stats["base_failed"]
                & (self._scores(np.stack(stats["rule_ratios"])) < self.threshold)
            }

        return (
            with_batch_columns(
                docs, sanitize_text(), f"{kept_col} boolean", classify_batch
            )
            .filter(F.col(kept_col))
            .drop(kept_col)
        )


def _calibrate_threshold(scored_df: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest labelled documents, taking the middle one on ties."""
    counts = np.zeros((2, _SCORE_STEPS + 2))
    for is_good, score_bin, count in (
        scored_df.groupBy("good", F.floor(F.col("anomaly_score") * _SCORE_STEPS))
        .count()
        .collect()
    ):
        counts[int(is_good), score_bin + 1] = count
    bad_below, good_below = np.cumsum(counts, axis=1)
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, the rule statistics, ``kept`` and ``anomaly_score`` for each row of ``docs``.

    Duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    statistics = materialize(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text"),
        "rule-statistics",
    )
    scored_df = QualityModel.fit(statistics, labels).judge(statistics)
    return scored_df.select(
        *statistics.drop("rule_ratios").columns, "kept", "anomaly_score"
    )


def drop_low_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` keeps, unchanged. No text is shuffled."""
    # Fitting only needs labelled documents. If their ids can be broadcast, skip computing statistics for the rest.
    can_broadcast = labels.count() <= MAX_BROADCAST_KEYS
    training_df = (
        docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
        if can_broadcast
        else docs
    )
    return QualityModel.fit(with_rule_statistics(training_df), labels).keep(docs)
