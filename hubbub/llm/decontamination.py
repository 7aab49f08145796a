"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A *seed* hashes the words selected by a fixed mask and ignores the others (Ma, Tromp and Li,
"PatternHunter"). Documents and benchmark items are joined on their seeds, and each hit is verified
against its surrounding words. The scan emits only seeds that pass a Bloom filter built from the
benchmark, each with a small window of context hashes, so no text is shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    struct,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.llm.arrays import mix64
from hubbub.llm.batches import Columns, map_chunks, column_to_numpy, take_rows, share
from hubbub.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_on_doc_key,
    anti_join_findings,
)
from hubbub.llm.hash_filter import BloomFilter
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap detection settings. An overlap is ``span`` aligned words with at least ``min_matches`` matches.

    Items shorter than ``min_matches`` must match in full, and items shorter than ``min_item_words``
    are skipped as too generic. The default masks are lossless: for any 4 substitutions in 17 words,
    at least one mask still selects only unchanged words.
    """

    span: int = 17
    min_matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1110111", "11010001101", "11100010101", "1101001000011")

    @property
    def reach_back(self) -> int:
        """Maximum number of words between the start of an overlap and a seed it contains."""
        return self.span - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each maximal document span that overlaps an item, as ``DOC_KEY``, ``item_id``, ``start`` and ``end``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits. Positions are zero-based word offsets, and ``end`` is exclusive.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    with Workspace(docs.sparkSession) as workspace:
        schema = "item_id long, needed int, seed long, item_context binary"
        item_seeds = workspace.save(
            map_chunks(items, partial(_extract_benchmark_seeds, overlap), schema)
        )
        seed_filter = share(docs.sparkSession, BloomFilter.of(item_seeds, "seed"))

        def extract_document_seeds(chunk: pa.RecordBatch) -> Columns:
            words = _tokenize_chunk(chunk)
            positions, seeds = _extract_seeds(words, overlap, seed_filter.value)
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            contexts = _hash_seed_contexts(
                words, positions, text_idx, overlap, outside=0
            )
            return take_rows(chunk, DOC_KEY, text_idx) | {
                "place": positions - words.bounds[text_idx],
                "seed": seeds,
                "context": contexts,
            }

        doc_seeds = map_chunks(
            select_keyed_texts(docs),
            extract_document_seeds,
            f"{DOC_KEY_SCHEMA}, place long, seed long, context binary",
        )
        hits = lookup(doc_seeds, item_seeds, ["seed"])
        verified_spans = map_chunks(
            hits,
            partial(_verify_seed_hits, overlap),
            f"{DOC_KEY_SCHEMA}, item_id long, start long, end long",
        )
        return workspace.keep(_merge_spans(verified_spans))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap`` (in words) and ``overlaps`` for each input row.

    Null or empty documents and items never match. Duplicate documents get identical results,
    duplicate items count once, and ids of either may be null. Texts are never truncated and other
    columns are ignored. If the benchmark is empty, no document is flagged.
    """
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, overlap).groupBy(
        *DOC_KEY
    )
    summary = overlaps_by_doc.agg(
        array_sort(collect_list(struct("start", "end", "item_id"))).alias("overlaps"),
        F.max(col("end") - col("start")).alias("longest"),
    )
    return join_on_doc_key(select_keyed_texts(docs).drop("text"), summary).select(
        "doc_id",
        isnotnull("overlaps").alias("contaminated"),
        coalesce_zero(array_size(array_distinct("overlaps.item_id")))
        .cast("long")
        .alias("n_items"),
        coalesce_zero("longest").alias("longest_overlap"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    return anti_join_findings(docs, find_benchmark_overlaps(docs, benchmark, overlap))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document and item. Group size is bounded by document length."""
    window = Window.partitionBy(*DOC_KEY, "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = spans.distinct().withColumn("apart", col("start") > prev_max_end)
    runs = with_gap_flags.withColumn("run", count_if("apart").over(window))
    span_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    return runs.groupBy(*DOC_KEY, "item_id", "run").agg(*span_bounds).drop("run")


def _tokenize_chunk(chunk: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(
        pc.utf8_lower(chunk["text"]).cast(pa.large_binary()).to_pylist(),
        split_punctuation=True,
    )


def _extract_benchmark_seeds(overlap: OverlapConfig, chunk: pa.RecordBatch) -> Columns:
    words = _tokenize_chunk(chunk)
    positions, seeds = _extract_seeds(words, overlap)
    has_min_words = words.counts[words.owner[positions]] >= overlap.min_item_words
    positions = positions[has_min_words]
    seeds = seeds[has_min_words]
    text_idx = words.owner[positions]
    return take_rows(chunk, ["item_id"], text_idx) | {
        "needed": np.minimum(words.counts[text_idx], overlap.min_matches),
        "seed": seeds,
        "item_context": _hash_seed_contexts(
            words, positions, text_idx, overlap, outside=2
        ),
    }


def _extract_seeds(
    words: TokenizedTexts,
    overlap: OverlapConfig,
    seed_filter: BloomFilter | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed positions and hashes, keeping only those that pass ``seed_filter`` if one is given."""
    all_positions, all_seeds = [], []
    for mask_id, mask in enumerate(overlap.masks, 1):
        multipliers = mix64(np.arange(len(mask), dtype=np.uint64) + (mask_id << 32)) | 1
        seeds = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
        for offset, bit in enumerate(mask):
            if bit == "1":
                seeds += (
                    words.hashes[offset : offset + len(seeds)] * multipliers[offset]
                )
        positions = (
            np.arange(len(seeds)) if seed_filter is None else seed_filter.passing(seeds)
        )
        positions = positions[
            positions + len(mask)
            <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
        ]
        all_positions.append(positions)
        all_seeds.append(seeds[positions])
    return np.concatenate(all_positions), np.concatenate(all_seeds)


def _hash_seed_contexts(
    words: TokenizedTexts,
    positions: np.ndarray,
    text_idx: np.ndarray,
    overlap: OverlapConfig,
    outside: int,
) -> list[bytes]:
    """Return odd 32-bit hashes of the words around each seed, padded beyond the text with the even sentinel ``outside``."""
    context_positions = positions[:, None] + np.arange(
        -overlap.reach_back, overlap.span
    )
    in_bounds = (context_positions >= words.bounds[text_idx, None]) & (
        context_positions < words.bounds[text_idx + 1, None]
    )
    hashes = words.hashes.take(context_positions, mode="clip").astype(np.uint32) | 1
    return [row.tobytes() for row in np.where(in_bounds, hashes, np.uint32(outside))]


def _verify_seed_hits(overlap: OverlapConfig, hits: pa.RecordBatch) -> Columns:
    """Return the hits that fall within an overlap, each with the span from its first to its last matching word."""
    doc_context, item_context = (
        np.frombuffer(b"".join(hits[name].to_pylist()), np.uint32).reshape(
            len(hits), -1
        )
        for name in ("context", "item_context")
    )
    is_match = doc_context == item_context
    min_matches = column_to_numpy(hits, "needed")
    in_overlap = np.zeros_like(is_match)
    for start in range(overlap.reach_back + 1):
        window = slice(start, start + overlap.span)
        in_overlap[:, window] |= (is_match[:, window].sum(axis=1) >= min_matches)[
            :, None
        ]
    rows = np.flatnonzero(in_overlap.any(axis=1))
    overlap_matches = (is_match & in_overlap)[rows]
    context_start = column_to_numpy(hits, "place")[rows] - overlap.reach_back
    return take_rows(hits, [*DOC_KEY, "item_id"], rows) | {
        "start": context_start + overlap_matches.argmax(axis=1),
        "end": context_start
        + overlap_matches.shape[1]
        - overlap_matches[:, ::-1].argmax(axis=1),
    }
