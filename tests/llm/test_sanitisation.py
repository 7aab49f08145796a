"""Tests for redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hubbub.llm import queries
from hubbub.llm.identifiers import find_identifiers
from hubbub.llm.sanitisation import RedactionPolicy, find_personal_data, sanitise
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- (é🚀_0٣",
    "b.c",
    "@x.y",
    "1.2.3",
    ".255",
    "256",
    "0007",
    "4242 4242",
    "42424242",
    "+1 (555) 010",
]
COMMON_WORDS = "we you they all can may will now then call write ask see meet here there at to or and".split()


def find_expected_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def filler(seed: int) -> str:
    return " ".join(
        sorted(
            COMMON_WORDS,
            key=lambda word: hashlib.md5(f"{seed}{word}".encode()).digest(),
        )
    )


def sanitise_endings(
    spark,
    endings: list[str],
    policy: RedactionPolicy = RedactionPolicy(),
    seeds: list[int] | None = None,
) -> list[str]:
    """Prefix each ending with filler, sanitise alongside 30 filler-only documents, and return the sanitised endings."""
    texts = [
        f"{filler(seed)} {ending}" for seed, ending in zip(seeds or range(99), endings)
    ]
    docs = documents(spark, texts + [filler(seed) for seed in range(100, 130)])
    results = [
        doc_text
        for _, doc_text in collect_sorted(
            sanitise(docs, policy).select("doc_id", "text")
        )
    ]
    assert results[len(texts) :] == [filler(seed) for seed in range(100, 130)]
    return [doc_text[len(filler(0)) + 1 :] for doc_text in results[: len(texts)]]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == find_expected_matches(text)


def test_find_identifiers_is_not_quadratic_on_repetitive_input():
    for fragment in ("a", "1", "1.", "a@", "+1", "1 "):
        assert find_identifiers(fragment * 200_000 + ", a@b.c")[0].kind == "email"


def test_redacts_words_seen_only_with_identifier_and_keeps_shared_words(spark):
    endings = [
        "🚀 Zoë zyx 77 shared at kim@mail.example",
        "shared",
        "or +1 (555) 010-0199, 10.0.0.1, 4242424242424242",
    ]
    expected = [
        "[REMOVED] [NAME] [REMOVED] [NUMBER] shared at [EMAIL]",
        "shared",
        "or [PHONE], [IP], [CARD]",
    ]
    assert sanitise_endings(spark, endings) == expected


def test_redacts_disclosing_term_regardless_of_distance_from_identifier(spark):
    gap = " ".join(COMMON_WORDS * 10)
    endings = [
        f"kim@mail.example zyx {gap} zyx",
        f"Quillon {gap} 10.0.0.1 {gap} 77 shared",
        "shared",
    ]
    expected = [
        f"[EMAIL] [REMOVED] {gap} [REMOVED]",
        f"[NAME] {gap} [IP] {gap} [NUMBER] shared",
        "shared",
    ]
    assert sanitise_endings(spark, endings) == expected


def test_words_inside_identifier_count_as_document_terms(spark):
    endings = ["Kim at kim@mail.example", "kim@mail.example", "zoëk@mail.example"]
    assert sanitise_endings(spark, endings) == [
        "[NAME] at [EMAIL]",
        "[EMAIL]",
        "[REMOVED][EMAIL]",
    ]


def test_disclosing_terms_match_brute_force_scoring(spark):
    rng = random.Random(7)
    addresses = [f"u{i}@h{i}.x{i}" for i in range(12)]
    texts = []
    for _ in range(80):
        address_indices = rng.choices(
            range(12), [1 / (rank + 1) for rank in range(12)], k=rng.randrange(3)
        )
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(40)]
        words += [addresses[i] for i in address_indices] + [
            f"t{i}" for i in address_indices if rng.random() < 0.7
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    rows = [*enumerate(texts), *enumerate(texts[:9])]
    inverted_index = {}
    for i, (_, text) in enumerate(rows):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(i)

    def compute_disclosure(term: str, entity: str) -> float:
        residual_information = math.log(
            len(inverted_index[term])
            / len(inverted_index[term] & inverted_index[entity])
        )
        return 1 - residual_information / math.log(
            len(rows) / len(inverted_index[entity])
        )

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    actual = find_personal_data(
        docs, RedactionPolicy(max_disclosure=0.7, min_support=len(rows))
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        entities = set(texts[doc_id].split()) & set(addresses)
        words = [
            word
            for word in re.finditer(r"\S+", texts[doc_id])
            if word[0] not in entities
        ]
        expected = [
            word.span()
            for word in words
            if any(compute_disclosure(word[0], entity) > 0.7 for entity in entities)
        ]
        assert [
            (start, end) for kind, start, end in spans if kind == "term"
        ] == expected


def test_redacts_all_names_in_long_address_list(spark):
    names = " ".join(f"Name{i}" for i in range(10_000))
    addresses = " ".join(f"u{i}@mail.example" for i in range(10_000))
    (actual,) = sanitise_endings(spark, [f"{names} {addresses}"])
    assert (actual.count("[NAME]"), actual.count("[EMAIL]")) == (10_000, 10_000)


def test_term_associated_across_distinct_documents_is_redacted_corpus_wide(spark):
    endings = [f"{name} at kim@MAIL.example" for name in ["Quillon", "quillon"] * 5] + [
        "é, ask Quillon"
    ]
    # In this small corpus the disclosure score is only 1 - log(11 / 10) / log(41 / 10) = 0.93.
    actual = sanitise_endings(spark, endings, RedactionPolicy(max_disclosure=0.9))
    assert (
        actual[:2] == ["[NAME] at [EMAIL]", "[REMOVED] at [EMAIL]"]
        and actual[-1] == "é, ask [NAME]"
    )


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # Of 36 documents, 4 mention the illness and 6 the drug: disclosure is 1 - log(6 / 4) / log(36 / 4) = 0.8155.
    endings = ["Grey Fever and zentrol"] * 4 + ["zentrol"] * 2
    strict, lenient = (
        sanitise_endings(
            spark, endings, RedactionPolicy(("grey fever",), max_disclosure=threshold)
        )
        for threshold in (0.81, 0.82)
    )
    assert strict[3:5] == ["[PROTECTED] and [REMOVED]", "[REMOVED]"]
    assert lenient[3:5] == ["[PROTECTED] and zentrol", "zentrol"]


def test_near_duplicates_do_not_trigger_redaction_in_clean_documents(spark):
    endings = [f"Quillon at kim@mail.example {word}" for word in COMMON_WORDS] + [
        "ask Quillon"
    ]
    actual = sanitise_endings(
        spark,
        endings,
        RedactionPolicy(max_disclosure=0.9),
        seeds=[1] * len(COMMON_WORDS) + [2],
    )
    assert actual[0] == "[NAME] at [EMAIL] we" and actual[-1] == "ask Quillon"


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "1.2.3.4@mail.example")
    spans = collect_sorted(find_personal_data(docs).selectExpr("doc_id", "spans.kind"))
    assert (
        len(spans) == 9
        and [row for row in spans if row[1]] == [(6, ["email", "ip"])] * 2
    )
    sanitised_df = sanitise(docs)
    assert sanitised_df.columns == docs.columns
    assert sorted(
        collect_sorted(sanitised_df.select("doc_id", "text")), key=str
    ) == sorted(make_edge_case_rows("[EMAIL]"), key=str)
    assert find_personal_data(docs.limit(0)).isEmpty()
    assert (
        sanitise(documents(spark, ["only kim@mail.example"])).first().text
        == "only [EMAIL]"
    )


def test_report_matches_reference_regexes_and_does_not_flag_clean_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    n_term_spans = 0
    for (doc_id, doc_text), row in zip(
        texts, collect_sorted(queries.personal_data(spark, data_dir)), strict=True
    ):
        regex_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_expected_matches(doc_text)
        )
        assert row[:6] == (
            doc_id,
            *map(regex_spans.count, PATTERNS),
            hashlib.sha256(regex_spans.encode()).hexdigest(),
        )
        assert row[6].startswith(regex_spans) and bool(row[6]) == bool(regex_spans)
        n_term_spans += row[6].count("term")
    assert n_term_spans > 0
