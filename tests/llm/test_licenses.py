"""Test license detection on typical notices, overlap suppression, and base match positions."""

import re

import pytest
from hypothesis import Phase, given, settings, strategies

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from zonewatt.llm.licenses import RULES, Detection, suppress_overlaps, with_licenses

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT License": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either\n * version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Dual: GPLv2 or the 3-Clause BSD License.": ["gpl-2.0", "bsd-3-clause"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/. All rights reserved.": [
        "cc-by-nd",
        "all-rights-reserved",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kommt mit dem Zug; submit licenses to the general public, cc by Friday.": [],
}


def test_each_notice_gets_its_most_specific_label(spark):
    rows = (
        with_licenses(create_documents_df(spark, enumerate(NOTICES)))
        .select("text", "detections.label", "score")
        .collect()
    )
    assert {text: labels for text, labels, _ in rows} == NOTICES
    assert all((0 < score <= 1) == bool(labels) for _, labels, score in rows)


def test_base_matches_are_reported_even_when_suppressed_by_a_rule(spark):
    text = f"MIT_license, éMIT license; Lesser General\nPublic-License {generate_text(1, 20_000)} apache LICENSE"
    row = with_licenses(create_documents_df(spark, [(1, text)])).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
        20_010,
        3,
        0,
        20_008,
    )
    assert (row.base_labels, row.labels) == ("apache,gpl,mit", "apache,gpl,lgpl,mit")


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "none"])
def test_rows_without_a_license_have_no_detections(spark, rows):
    result_df = with_licenses(
        create_documents_df(spark, rows, clashing=["score", "labels", "computed"])
    )
    columns = ["doc_id", "computed", "n_base", "first_word", "labels", "score"]
    assert to_multiset(result_df.select(columns)) == to_multiset(
        (doc_id, "clash", 0, None, "", 0.0) for doc_id, _ in rows
    )


def test_overlaps_are_resolved_by_containment_then_priority_then_order():
    outer = Detection("outer", 0, 6, 0.5)
    inner = Detection("inner", 1, 3, 1.0)
    high_priority = Detection("stronger", 8, 12, 0.9)
    overlapping = [Detection("weaker", 7, 9, 0.7), Detection("twin", 8, 12, 0.9)]
    assert suppress_overlaps([inner, high_priority, outer, *overlapping]) == [
        outer,
        high_priority,
    ]


@settings(
    max_examples=12,
    derandomize=True,
    deadline=None,
    database=None,
    phases=[Phase.generate],
)
@given(strategies.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 25))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 25]:
        match = data.draw(
            strategies.from_regex(re.compile(rule.pattern), fullmatch=True)
        )
        assert set(rule.keywords) & set(match.split(" ")), rule
