"""Tests for license scanning against curated notices and a brute-force phrase search."""

import re

from hubbub.llm import queries
from hubbub.llm.license_rules import RULES, LicenseRule
from hubbub.llm.licenses import scan_licenses
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, text

BASE_LICENSES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "GNU Lesser General Public License, version 3": ["gpl", "lgpl"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT Licence.": ["mit"],
    "Dual: GPLv3, or the 3-Clause BSD License": ["bsd-3-clause", "gpl-3.0"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Tous droits réservés.": ["reserved"],
    "Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "All\u00a0rights reserved": ["reserved"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "Released under the ‘MIT License’.": ["mit"],
    "Creative Commons Attribution–ShareAlike 3.0": ["cc-by-sa"],
    "CC\u00a0BY\u2011NC\u2011ND 4.0": ["cc-by-nc-nd"],
    "Sie kam mit dem Zug. The general public has all rights, and an apache flew by, cc: Ann": [],
}


def test_assigns_most_specific_label_and_keeps_base_labels(spark):
    scanned_df = scan_licenses(
        documents(spark, [f"{text(1, 9)} {notice} {text(2, 9)}" for notice in NOTICES])
    )
    actual = collect_sorted(scanned_df.select("doc_id", "labels", "score"))
    assert [labels for _, labels, _ in actual] == list(NOTICES.values())
    assert all(0 < score <= 1 if labels else score == 0 for _, labels, score in actual)


def test_unicode_punctuation_does_not_shift_word_offsets_or_create_base_matches(spark):
    scanned_df = scan_licenses(
        documents(spark, ["one—two — “CC BY\u2011NC” then cc by"])
    )
    detections_df = scanned_df.selectExpr("n_words", "inline(detections)").select(
        "start", "end", "label", "base", "n_words"
    )
    assert collect_sorted(detections_df) == [
        (2, 4, "cc-by-nc", False, 7),
        (5, 7, "cc-by", True, 7),
    ]


def test_resolves_overlapping_matches_by_containment_then_rule_order(spark):
    patterns = {
        "inner": "b c",
        "first": "a b c",
        "twin": "a b c",
        "overlapping": "c d",
        "apart": "d e",
    }
    rules = [
        LicenseRule(label, ("c",), pattern, 0.5) for label, pattern in patterns.items()
    ]
    scanned_df = scan_licenses(documents(spark, ["x a b c d e", "d e"]), rules)
    actual = collect_sorted(
        scanned_df.selectExpr("doc_id", "detections.label", "detections.start")
    )
    assert actual == [(0, ["first", "apart"], [1, 4]), (1, [], [])]


def test_rules_are_unique_valid_and_reachable_by_keyword():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        re.compile(rule.pattern.encode())
        assert any(
            keyword in rule.pattern.replace("[sc]", "s") for keyword in rule.keywords
        ), rule


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "CC BY cc-by")
    actual = collect_sorted(
        scan_licenses(docs_df).selectExpr("doc_id", "n_words", "detections.start")
    )
    assert actual[:7] == [
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        (4, 120_000, []),
        (5, 1, []),
        *[(6, 4, [0, 2])] * 2,
    ]
    assert len(actual) == 9 and scan_licenses(docs_df.limit(0)).isEmpty()


def test_report_matches_brute_force_phrase_search(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    for doc_id, doc_text in collect_sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc_text.encode().lower().decode()
        )
        hits = {
            i: BASE_LICENSES[p]
            for i in range(len(words))
            for n in (2, 3)
            if (p := " ".join(words[i : i + n])) in BASE_LICENSES
        }
        offset_bounds = min(hits, default=None), max(hits, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                *offset_bounds,
                ",".join(sorted(set(hits.values()))),
            )
        )
    report = collect_sorted(queries.license_scan(spark, data_dir))
    assert [row[:6] for row in report] == expected
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0", "reserved"} <= {
        row[6] for row in report
    }
