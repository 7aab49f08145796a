"""Redact personal data (PII) and the terms that could be used to re-identify it.

Masking an e-mail address is of little use if its document contains a word that occurs nowhere else.
Following Sánchez and Batet ("C-sanitized"), a term's *disclosure* of a protected entity is their
pointwise mutual information divided by the entity's information content:

    disclosure = log(p(entity | term) / p(entity)) / -log p(entity)

It is 1 if the term uniquely identifies the entity and 0 if they are independent. The probabilities are
estimated from document frequencies over the whole corpus. A term co-occurs with an entity in every
document that contains both, regardless of distance.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    try_divide,
    xxhash64,
)

from hubbub.llm.arrays import interval_mask, find_true_runs
from hubbub.llm.batches import (
    Columns,
    column_to_bytes,
    map_chunks,
    map_partition,
    take_rows,
    share,
)
from hubbub.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    rewrite_matched_texts,
    split_by_findings,
    join_on_doc_key,
)
from hubbub.llm.hash_filter import BloomFilter
from hubbub.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    Mention,
    find_identifiers,
    normalize_mention,
)
from hubbub.llm.minhash import MinHashConfig
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
KINDS = (*IDENTIFIER_KINDS, "protected", "term")

_SKETCH = MinHashConfig(bands=8, band_size=1)
_SPANS = "array<struct<kind: string, start: long, end: long>>"
_SURVEY_LISTS = {
    "sketch": "int",
    "entities": "long",
    "terms": "long",
    "term": "long",
    "count": "long",
}
_CHUNKS_PER_TALLY = 96
_TERMS_PER_ROW = 256


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the thresholds for redacting terms that disclose them.

    Identifiers are always protected, as are the ``protected_names`` (matched case-insensitively). A
    term whose disclosure exceeds ``max_disclosure`` is redacted throughout every document that
    mentions that entity. It is also redacted from all other documents once the pair co-occurs in
    ``min_support`` distinct texts, unless most of them are near-duplicates of one text.
    """

    protected_names: tuple[str, ...] = ()
    max_disclosure: float = 0.95
    min_support: int = 3

    def mentions(self, texts: pa.Array) -> dict[int, tuple[str, list[Mention]]]:
        """Map row index to ``(text, mentions)`` for each text that mentions a protected entity."""
        names_regex = "|".join(
            map(
                re.escape,
                sorted(filter(None, self.protected_names), key=len, reverse=True),
            )
        )
        pattern = (
            re.compile(rf"(?<!\w)(?:{names_regex})(?!\w)", re.IGNORECASE)
            if names_regex
            else None
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        ).to_pylist()
        mentions_by_row = {}
        for row in range(len(texts)) if pattern else candidate_rows:
            text = texts[row].as_py()
            name_mentions = (
                [
                    Mention("protected", *match.span())
                    for match in pattern.finditer(text)
                ]
                if pattern
                else []
            )
            if mentions := find_identifiers(text) + name_mentions:
                mentions_by_row[row] = text, mentions
        return mentions_by_row


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to redact for each input row, as ``(kind, start, end)`` in code points.

    Spans are ordered by kind as in ``KINDS``, then by start. A ``term`` span covers the part of a
    disclosing word that does not overlap a mention.

    A null or empty text has no spans. Duplicate rows count towards document frequencies but add no
    support, and get identical results; ids may be null. An entity mentioned in every document has no
    information to disclose. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.
    """

    def find_spans(chunk: pa.RecordBatch) -> Columns:
        return {"spans": _find_redaction_spans(policy, chunk["text"], chunk["terms"])}

    findings = _find_disclosing_terms(select_keyed_texts(docs), policy)
    candidate_docs, clean_docs = split_by_findings(docs, findings)
    doc_spans = map_chunks(
        join_on_doc_key(select_keyed_texts(candidate_docs), findings),
        find_spans,
        f"doc_id long, spans {_SPANS}",
    )
    return doc_spans.union(
        select_keyed_texts(clean_docs).select("doc_id", array().cast(_SPANS))
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data` from ``text``, leaving everything else unchanged.

    An entity is replaced with its kind, such as ``[EMAIL]``. A disclosing term is generalised to ``[NUMBER]``
    or ``[NAME]`` if it looks like one, and is otherwise replaced with ``[REMOVED]``. A null text stays null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _redact_spans,
                texts.to_pylist(),
                _find_redaction_spans(policy, texts, terms),
            ),
            pa.string(),
        )

    return rewrite_matched_texts(
        docs,
        _find_disclosing_terms(select_keyed_texts(docs), policy),
        lambda text, findings: redact(text, findings.terms),
    )


def _find_disclosing_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the hashed disclosing ``terms`` of each document that has a mention or a disclosing term."""
    with Workspace(texts.sparkSession) as workspace:
        doc_mentions, counts = _scan_mentions_and_terms(workspace, texts, policy)
        disclosing_pairs = workspace.save(
            _find_disclosing_pairs(
                workspace, doc_mentions, counts, texts.count(), policy.max_disclosure
            )
        )
        doc_terms = disclosing_pairs.select(*DOC_KEY, "term").union(
            doc_mentions.select(*DOC_KEY, lit(None))
        )
        supported_terms = workspace.save(
            _filter_terms_by_support(disclosing_pairs, doc_mentions, policy.min_support)
        )
        if not supported_terms.isEmpty():
            doc_terms = doc_terms.union(_find_term_occurrences(texts, supported_terms))
        return workspace.keep(
            doc_terms.groupBy(*DOC_KEY).agg(collect_set("term").alias("terms"))
        )


def _scan_mentions_and_terms(
    workspace: Workspace, texts: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """Extract mentions and each ``term``'s document frequency (``with_term``) in a single scan of the corpus.

    Both are written to one table, where each row holds either a result of
    :func:`_extract_document_mentions` or a batch of a task's partial term counts.
    """

    def add_missing_columns(columns: Columns) -> Columns:
        return (
            dict.fromkeys(
                [*DOC_KEY, *_SURVEY_LISTS], pa.nulls(max(map(len, columns.values())))
            )
            | columns
        )

    def scan_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for first_chunk in chunks:
            term_hashes = []
            for chunk in chain([first_chunk], islice(chunks, _CHUNKS_PER_TALLY - 1)):
                term_hashes.append(_distinct_terms_per_document(chunk))
                yield add_missing_columns(_extract_document_mentions(policy, chunk))
            yield add_missing_columns(_count_terms(np.concatenate(term_hashes)))

    schema = ", ".join(
        [
            DOC_KEY_SCHEMA,
            *(
                f"{name} array<{element_type}>"
                for name, element_type in _SURVEY_LISTS.items()
            ),
        ]
    )
    scan_results = workspace.save(map_partition(texts, scan_partition, schema))
    counts = (
        scan_results.select(inline(arrays_zip("term", "count")))
        .groupBy("term")
        .agg(F.sum("count").alias("with_term"))
    )
    return scan_results.filter(isnotnull("text_key")).drop("term", "count"), counts


def _count_terms(hashes: np.ndarray) -> Columns:
    """Return each distinct ``term`` and its ``count`` in short arrays, which are cheaper to store than a row per term."""
    terms, counts = np.unique(hashes.view(np.int64), return_counts=True)
    offsets = pa.array([*range(0, len(terms), _TERMS_PER_ROW), len(terms)], pa.int32())
    return {
        "term": pa.ListArray.from_arrays(offsets, terms),
        "count": pa.ListArray.from_arrays(offsets, counts),
    }


def _find_disclosing_pairs(
    workspace: Workspace,
    doc_mentions: DataFrame,
    counts: DataFrame,
    n_docs: int,
    max_disclosure: float,
) -> DataFrame:
    """Find each document's ``(entity, term)`` pairs in which the term discloses the entity.

    The co-occurrence count is bounded by the smaller of the two document frequencies. Pairs that cannot
    exceed the threshold even at that bound are pruned before counting, which avoids joining every entity
    to all the common words in its documents.
    """

    def discloses(entity_freq: Column, joint_freq: Column) -> Column:
        information_content = log(n_docs / entity_freq)
        conditional_information = log(col("with_term") / joint_freq)
        return (
            1 - try_divide(conditional_information, information_content)
            > max_disclosure
        )

    def may_disclose(entity_freq: Column) -> Column:
        return discloses(entity_freq, least(entity_freq, "with_term"))

    entities = workspace.save(
        _explode_entities(doc_mentions).filter(col("with_entity") < n_docs)
    )
    max_entity_freq = lit(entities.agg(F.max("with_entity")).first()[0]).cast("long")
    terms = doc_mentions.select(*DOC_KEY, explode("terms").alias("term"))
    candidate_terms = lookup(
        terms, counts.filter(may_disclose(max_entity_freq)), ["term"]
    )
    candidate_pairs = workspace.save(
        join_on_doc_key(candidate_terms, entities, "inner").filter(
            may_disclose(col("with_entity"))
        )
    )
    pair_counts = candidate_pairs.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(count("*").alias("with_both"))
    disclosing_pairs = pair_counts.filter(
        discloses(col("with_entity"), col("with_both"))
    )
    return lookup(
        candidate_pairs.select(*DOC_KEY, "entity", "term"),
        disclosing_pairs,
        ["entity", "term"],
        "left_semi",
    )


def _explode_entities(doc_mentions: DataFrame) -> DataFrame:
    """Return one row per ``DOC_KEY`` and ``entity``, with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are grouped
    under a hash of that document set. A long list of addresses then costs no more than a single address.
    """
    doc_entities = (
        doc_mentions.select(*DOC_KEY, explode("entities").alias("name"))
        .groupBy(*DOC_KEY, "name")
        .count()
    )
    entity_counts = doc_entities.groupBy("name").agg(
        bit_xor(xxhash64(*DOC_KEY)).alias("entity"), F.sum("count").alias("with_entity")
    )
    return (
        lookup(doc_entities, entity_counts, ["name"])
        .select(*DOC_KEY, "entity", "with_entity")
        .distinct()
    )


def _filter_terms_by_support(
    disclosing_pairs: DataFrame, doc_mentions: DataFrame, min_support: int
) -> DataFrame:
    """Keep terms that disclose an entity in at least ``min_support`` distinct texts, unless most share a MinHash value."""
    pair_cols = ["entity", "term"]
    sketches = doc_mentions.select(*DOC_KEY, "sketch").distinct()
    texts = (
        join_on_doc_key(disclosing_pairs.select(*DOC_KEY, *pair_cols), sketches)
        .select(*pair_cols, "text_key", "sketch")
        .distinct()
    )
    bucket_counts = (
        texts.select(*pair_cols, posexplode("sketch"))
        .groupBy(*pair_cols, "pos", "col")
        .count()
    )
    support = F.sum("count") / _SKETCH.bands
    support_flags = bucket_counts.groupBy(*pair_cols).agg(
        ((support >= min_support) & (2 * F.max("count") <= support)).alias("holds")
    )
    return support_flags.filter("holds").select("term")


def _distinct_terms_per_document(chunk: pa.RecordBatch) -> np.ndarray:
    words = _tokenize_terms(column_to_bytes(chunk))
    hashes = words.hashes
    for start, end in pairwise(words.bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[words.bounds] = True
    return hashes[is_first_occurrence[:-1]]


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and ``term`` for every occurrence of the given terms in the corpus."""
    bloom_filter = share(texts.sparkSession, BloomFilter.of(terms, "term"))

    def find_candidates(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize_terms(column_to_bytes(chunk))
        positions = bloom_filter.value.passing(words.hashes)
        return take_rows(chunk, DOC_KEY, words.owner[positions]) | {
            "term": words.hashes[positions]
        }

    candidates = map_chunks(texts, find_candidates, f"{DOC_KEY_SCHEMA}, term long")
    return lookup(candidates, terms, ["term"], "left_semi").select(*DOC_KEY, "term")


def _tokenize_terms(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], split_punctuation=True)


def _extract_document_mentions(
    policy: RedactionPolicy, chunk: pa.RecordBatch
) -> Columns:
    """Return one row per document with a mention, holding the distinct ``entities`` and ``terms`` of its full text.

    Each row also includes the document's MinHash ``sketch``; near-duplicates share most of its values.
    """
    mentions_by_row = policy.mentions(chunk["text"])
    words = _tokenize_terms([text.encode() for text, _ in mentions_by_row.values()])
    return take_rows(chunk, DOC_KEY, list(mentions_by_row)) | {
        "sketch": _SKETCH.signatures(*words.shingles(_SKETCH.shingle_words))
        .view(np.int32)
        .tolist(),
        "entities": [
            sorted(
                {
                    xxhash.xxh3_64_intdigest(normalize_mention(mention, text).encode())
                    >> 1
                    for mention in mentions
                }
            )
            for text, mentions in mentions_by_row.values()
        ],
        "terms": [
            np.unique(words.hashes[start:end]).view(np.int64)
            for start, end in pairwise(words.bounds)
        ],
    }


def _find_redaction_spans(
    policy: RedactionPolicy, texts: pa.Array, terms: pa.Array
) -> list[list[Mention]]:
    spans = [[] for _ in range(len(texts))]
    for row, (_, mentions) in policy.mentions(texts).items():
        spans[row] = mentions
    for row, hashes in enumerate(terms.to_pylist()):
        if hashes:
            spans[row] += _find_term_spans(texts[row].as_py(), hashes, spans[row])
    return spans


def _find_term_spans(
    text: str, hashes: list[int], mentions: list[Mention]
) -> list[Mention]:
    """Find the spans of the given terms in a text, excluding characters already covered by a mention."""
    words = _tokenize_terms([text.encode()])
    term_spans = words.code_point_spans(
        np.flatnonzero(np.isin(words.hashes.view(np.int64), hashes))
    )
    mention_spans = np.array(
        [(mention.start, mention.end) for mention in mentions], np.int64
    ).reshape(-1, 2)
    starts, ends = find_true_runs(
        interval_mask(len(text), *term_spans)
        & ~interval_mask(len(text), *mention_spans.T)
    )
    return [Mention("term", *span) for span in zip(starts.tolist(), ends.tolist())]


def _redact_spans(text: str, spans: list[Mention]) -> str:
    """Replace spans with placeholders. Overlapping spans share the placeholder of the one that starts first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [
                text[cursor:start],
                f"[{_generalise_term(text[start:end]) if kind == 'term' else kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _generalise_term(term: str) -> str:
    return "NUMBER" if term.isdigit() else "NAME" if term.istitle() else "REMOVED"
