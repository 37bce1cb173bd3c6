"""Licence detection using prioritized signature rules.

A keyword prefilter selects the candidate rules for each text. Matches contained in a longer match are dropped, so
"Lesser General Public License" is not also detected as the GPL. Remaining overlaps are resolved by rule priority.
Detection runs in a single scan, without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonewatt.llm.batches import Columns, with_batch_columns
from zonewatt.llm.license_rules import CONFIDENCE_TIERS
from zonewatt.llm.tables import sanitize_text
from zonewatt.llm.words import ALPHANUMERIC, WordBatch


class Rule(NamedTuple):
    """A licence signature. See ``license_rules`` for pattern syntax. Higher ``confidence`` means higher priority."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    confidence: float


RULES = [
    Rule(
        label,
        tuple(keywords.split("|")),
        re.sub("(?<!un)license", "licen[cs]e", pattern),
        confidence,
    )
    for rules, confidence in CONFIDENCE_TIERS
    for label, keywords, pattern in rules
]
# Phrases whose matches are always reported, regardless of other rules and overlap suppression.
BASE_RULES = [
    Rule("mit", ("license",), "mit license", 0.6),
    Rule("apache", ("license",), "apache license", 0.6),
    Rule("gpl", ("license",), "general public license", 0.6),
]

_LICENSE_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<label string, start long, end long, confidence double>>"
)


def with_licenses(docs: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """Scan the full ``text`` of each row and add licence detection columns.

    - ``n_words``: the word count, where a word is a run of ASCII letters, digits and non-ASCII characters;
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``BASE_RULES`` matches, their minimum
      and maximum start offsets (null if there are no matches) and their labels;
    - ``detections``: the matches left after overlap suppression, ordered by position;
    - ``score``: the maximum confidence of the detections, or 0 if there are none;
    - ``labels``: the distinct base and detection labels, sorted and comma-separated.

    Ties go to the earlier rule. Null text is treated as empty and has no labels. Rows are processed independently.
    Existing columns are preserved, except that those with the same name as an added column are replaced.
    """
    scanner = _LicenseScanner([*BASE_RULES, *rules])
    return with_batch_columns(docs, sanitize_text(), _LICENSE_SCHEMA, scanner.scan)


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop nested detections, then resolve overlaps by confidence. Break ties by position, then input order."""
    outermost, max_end = [], 0
    for detection in sorted(
        detections, key=lambda match: (match.start, -match.end, -match.confidence)
    ):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    selected, covered_offsets = [], set()
    for detection in sorted(outermost, key=lambda match: -match.confidence):
        if covered_offsets.isdisjoint(range(detection.start, detection.end)):
            selected.append(detection)
            covered_offsets.update(range(detection.start, detection.end))
    return sorted(selected, key=lambda match: match.start)


class _LicenseScanner:
    def __init__(self, rules: list[Rule]):
        self._rules = rules
        self._gated: dict[str, list[int]] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated.setdefault(keyword, []).append(rule_idx)

    def scan(self, texts: pa.Array) -> Columns:
        words = WordBatch(pc.ascii_lower(texts), ALPHANUMERIC)
        normalized_texts = words.joined()
        summaries = [_summarize_detections([], [])] * len(texts)
        for text_idx, rule_indices in self._open_rules(words).items():
            padded = b" " + normalized_texts[text_idx].as_buffer().to_pybytes() + b" "
            space_offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
            rule_matches = {
                i: list(self._matches(self._rules[i], padded, space_offsets))
                for i in sorted(rule_indices)
            }
            base_matches = [
                match
                for i in range(len(BASE_RULES))
                for match in rule_matches.get(i, [])
            ]
            summaries[text_idx] = _summarize_detections(
                base_matches,
                suppress_overlaps(
                    match for matches in rule_matches.values() for match in matches
                ),
            )
        return {
            "n_words": words.counts,
            **{name: [summary[name] for summary in summaries] for name in summaries[0]},
        }

    def _open_rules(self, words: WordBatch) -> dict[int, set[int]]:
        """Map the index of each text containing a keyword to the indices of its candidate rules."""
        keywords = pa.array([word.encode() for word in self._gated], words.values.type)
        rules_by_keyword = list(self._gated.values())
        keyword_ids = pc.index_in(words.values, keywords).fill_null(-1).to_numpy()
        candidate_rules = defaultdict(set)
        for text_idx, keyword_id in set(
            zip(
                words.text_of[keyword_ids >= 0].tolist(),
                keyword_ids[keyword_ids >= 0].tolist(),
            )
        ):
            candidate_rules[text_idx].update(rules_by_keyword[keyword_id])
        return candidate_rules

    @staticmethod
    def _matches(
        rule: Rule, padded: bytes, space_offsets: np.ndarray
    ) -> Iterator[Detection]:
        for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), padded):
            yield Detection(
                rule.label,
                *space_offsets.searchsorted(match.span()).tolist(),
                rule.confidence,
            )


def _summarize_detections(
    base_matches: list[Detection], detections: list[Detection]
) -> dict:
    def format_labels(matches: list[Detection]) -> str:
        return ",".join(sorted({detection.label for detection in matches}))

    return {
        "n_base": len(base_matches),
        "first_word": min((match.start for match in base_matches), default=None),
        "last_word": max((match.start for match in base_matches), default=None),
        "base_labels": format_labels(base_matches),
        "labels": format_labels(base_matches + detections),
        "score": max((detection.confidence for detection in detections), default=0.0),
        "detections": [detection._asdict() for detection in detections],
    }
