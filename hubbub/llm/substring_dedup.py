"""Exact substring deduplication of a corpus using relative Lempel-Ziv parsing.

The corpus is its own reference. Comparing every document with every reference block would be quadratic,
so blocks are partitioned by content, and each passage is sent only to the block that can match it:

1. The *anchor* of a window is the minimum hash of its word n-grams (a minimizer), so identical windows
   have the same anchor. Consecutive windows that share an anchor form an *excerpt*.
2. Excerpts with a unique anchor cannot match anything, so their text is never shuffled.
3. The remaining excerpts are deduplicated and partitioned into blocks by anchor. A skewed anchor, one
   with too many distinct excerpts, is split up: each of its windows is partitioned by its own hash.
4. Each block is indexed and its excerpts are greedily factorized against it, comparing words, not hashes.
   Long factors, and long matches across factor boundaries, are the duplicate spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    struct,
    xxhash64,
)

from hubbub.llm.arrays import interval_mask, expand, find_true_runs
from hubbub.llm.batches import (
    Columns,
    rows_to_columns,
    column_to_bytes,
    map_chunks,
    map_groups,
    column_to_numpy,
    take_rows,
)
from hubbub.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_on_doc_key,
)
from hubbub.llm.relative_lz import ReferenceBlock
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, max_excerpts_per_anchor: int = 2000
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id, n_words, n_removed, spans, text`` for each input row.

    Words are split on whitespace and compared without normalization. A word is removed if it is part of
    ``window`` consecutive words that also occur elsewhere in the input, including in the same document.
    All occurrences are removed. ``spans`` holds the removed word ranges, and ``text`` holds the remaining
    words joined by single spaces. ``max_excerpts_per_anchor`` does not affect the result.

    Null or empty texts have no words, and nothing is removed from texts shorter than the window. Rows with
    the same text are duplicates regardless of their ids, which may be null. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        schema = f"{DOC_KEY_SCHEMA}, start int, windows int, anchor long, variant int"
        excerpt_metadata = workspace.save(
            map_chunks(texts, partial(_compute_excerpt_metadata, window), schema)
        )
        candidates = workspace.save(
            _find_shared_anchor_excerpts(
                workspace, excerpt_metadata, max_excerpts_per_anchor
            )
        )
        workspace.release(excerpt_metadata)

        schema = f"{DOC_KEY_SCHEMA}, start int, anchor long, text string"
        extracted = map_chunks(
            join_on_doc_key(texts, candidates, "inner"),
            partial(_extract_excerpts, window),
            schema,
        )
        excerpts = workspace.save(extracted.withColumn("digest", xxhash64("text")))
        references = excerpts.groupBy("anchor", "digest", "text").agg(
            (count("*") > 1).alias("twin")
        )
        schema = "anchor long, digest long, first int, last int"
        matches = workspace.save(
            map_groups(references, ["anchor"], partial(_parse_block, window), schema)
        )

        doc_matches = lookup(excerpts.drop("text"), matches, ["anchor", "digest"])
        span = expr("struct(start + first AS start, start + last AS end)")
        spans = workspace.keep(
            doc_matches.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))
        )
    return map_chunks(join_on_doc_key(texts, spans), _remove_spans, _RESULT_SCHEMA)


def _find_shared_anchor_excerpts(
    workspace: Workspace, excerpt_metadata: DataFrame, max_excerpts: int
) -> DataFrame:
    """Collect each document's ``excerpts`` with a non-unique anchor, flagging skewed anchors as ``crowded``."""
    aggregations = [
        count("*").alias("places"),
        (count_distinct("variant") > max_excerpts).alias("crowded"),
    ]
    shared_anchors = workspace.save(
        excerpt_metadata.groupBy("anchor")
        .agg(*aggregations)
        .filter("places > 1")
        .drop("places")
    )
    candidates = lookup(excerpt_metadata.drop("variant"), shared_anchors, ["anchor"])
    return candidates.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "windows", "anchor", "crowded")).alias("excerpts")
    )


def _compute_excerpt_metadata(window: int, chunk: pa.RecordBatch) -> Columns:
    """Compute each excerpt's start offset, window count, anchor and 32-bit content hash."""
    words = TokenizedTexts(column_to_bytes(chunk))
    ngram_size = (window + 2) // 3
    ngrams_per_window = window - ngram_size + 1
    positions, hashes = words.grams(ngram_size)
    full_window_idx = np.flatnonzero(words.remaining[positions] >= window)
    positions = positions[full_window_idx]
    anchors = _sliding_minimum(hashes, ngrams_per_window)[full_window_idx]

    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(positions) != 1)
    run_idx, run_offset = expand(
        np.diff(np.flatnonzero(is_run_start), append=len(positions))
    )
    # In periodic text an anchor persists after its n-gram leaves the window, so a run may contain identical windows.
    # Split such a run at least once, so its anchor counts as shared, and often enough to keep excerpts short.
    is_periodic = (
        np.bincount(run_idx, ~is_run_start & (hashes[full_window_idx - 1] == anchors))
        > 0
    )
    first_window_idx = np.flatnonzero(
        (run_offset % ngrams_per_window == 0)
        | ((run_offset == 1) & is_periodic[run_idx])
    )
    starts = positions[first_window_idx]
    window_counts = np.diff(first_window_idx, append=len(positions))
    doc_idx = words.owner[starts]
    return take_rows(chunk, DOC_KEY, doc_idx) | {
        "start": starts - words.bounds[doc_idx],
        "windows": window_counts,
        "anchor": anchors[first_window_idx],
        "variant": words.stretch_hashes(starts, window_counts + window - 1).astype(
            np.int32
        ),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_excerpts(window: int, chunk: pa.RecordBatch) -> Columns:
    """Extract the text of candidate excerpts. For skewed anchors, emit one row per window, anchored by its own hash."""
    words = TokenizedTexts([b" ".join(text.split()) for text in column_to_bytes(chunk)])
    candidates = pa.RecordBatch.from_struct_array(chunk["excerpts"].flatten())
    starts, window_counts, anchors, is_skewed = (
        column_to_numpy(candidates, name) for name in candidates.column_names
    )
    excerpt_idx, window_offset = expand(np.where(is_skewed, window_counts, 1))
    doc_idx = expand(chunk["excerpts"].value_lengths().to_numpy())[0][excerpt_idx]
    starts = starts[excerpt_idx] + window_offset
    lengths = np.where(is_skewed, 1, window_counts)[excerpt_idx] + window - 1
    first_word_idx = words.bounds[doc_idx] + starts
    byte_ranges = zip(
        words.starts[first_word_idx].tolist(),
        words.ends[first_word_idx + lengths - 1].tolist(),
    )
    return take_rows(chunk, DOC_KEY, doc_idx) | {
        "start": starts,
        "anchor": np.where(
            is_skewed[excerpt_idx],
            words.stretch_hashes(first_word_idx, lengths).view(np.int64),
            anchors[excerpt_idx],
        ),
        "text": [words.data[start:end] for start, end in byte_ranges],
    }


def _parse_block(window: int, chunk: pa.RecordBatch) -> Columns:
    words = pc.split_pattern(chunk["text"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    block = ReferenceBlock(
        word_ids, words.value_lengths().to_numpy(), column_to_numpy(chunk, "twin")
    )
    excerpt_idx, starts, ends = block.duplicate_spans(window)
    return take_rows(chunk, ["anchor", "digest"], excerpt_idx) | {
        "first": starts,
        "last": ends,
    }


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    flat_spans = chunk["spans"].flatten()
    split_points = np.cumsum(chunk["spans"].value_lengths().fill_null(0).to_numpy())[
        :-1
    ]
    starts, ends = (
        np.split(flat_spans.field(name).to_numpy(), split_points)
        for name in ("start", "end")
    )
    rows = []
    for text, span_starts, span_ends in zip(column_to_bytes(chunk), starts, ends):
        words = remaining_words = text.split()
        spans = []
        if len(span_starts):
            is_removed = interval_mask(len(words), span_starts, span_ends)
            spans = list(
                zip(*(bounds.tolist() for bounds in find_true_runs(is_removed)))
            )
            remaining_words = [
                word
                for start, end in zip(*find_true_runs(~is_removed))
                for word in words[start:end]
            ]
        rows.append(
            (
                len(words),
                len(words) - len(remaining_words),
                spans,
                b" ".join(remaining_words),
            )
        )
    return rows_to_columns(["n_words", "n_removed", "spans", "text"], rows)
