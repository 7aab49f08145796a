"""Flatten thread documents with arbitrarily nested comments.

Spark has no recursive schemas, and flattening one level per pass would reparse a deep thread at
every level. Instead, each task traverses its documents once in Python and emits the nodes as typed columns.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubbub.session import register_module_by_value
from hubbub.sources.schemas import EPOCH, INT, LONG, RAW_COMMENT, TEXT, struct

register_module_by_value(__name__)

STUB_KIND = "more"

THREAD_HEADER = struct(subreddit=TEXT, created_utc=EPOCH)

# Selects threads to traverse by the submission's community and epoch timestamp, either of which may be None.
ThreadPredicate = Callable[[str | None, float | None], bool]

_NODES_PER_BATCH = 5000


def walk_threads(
    docs: DataFrame,
    fields: Sequence[str] = tuple(RAW_COMMENT.names),
    wanted: ThreadPredicate | None = None,
) -> DataFrame:
    """Return one row per comment in threads matching ``wanted``, plus one row per malformed document.

    Malformed documents have a null ``position``. Use :func:`flatten_threads` and
    :func:`filter_malformed_documents` to separate the two. Only the given comment ``fields`` are emitted.
    """
    schema = struct(
        fetch_id=LONG,
        **dict.fromkeys(("position", "depth", "parent_position", "replies"), INT),
        thread=THREAD_HEADER,
        comment=StructType([RAW_COMMENT[name] for name in fields]),
        doc=TEXT,
    )
    return docs.select("fetch_id", "doc").mapInArrow(
        partial(_walk_batches, to_arrow_schema(schema), wanted), schema
    )


def flatten_threads(parsed_df: DataFrame) -> DataFrame:
    """Return the comment rows from :func:`walk_threads` output, which omits stubs for unexpanded replies.

    ``position`` is the pre-order traversal index, ``parent_position`` is the parent comment's index and
    ``replies`` is the number of direct replies. ``comment`` is the raw comment, and ``thread`` holds the
    submission's community and timestamp.
    """
    return parsed_df.where(col("position").isNotNull()).drop("doc")


def filter_malformed_documents(parsed_df: DataFrame) -> DataFrame:
    """Return ``(fetch_id, doc)`` for documents that are null, truncated or not a JSON object."""
    return parsed_df.where(col("position").isNull()).select("fetch_id", "doc")


def _walk_batches(
    schema: pa.Schema, wanted: ThreadPredicate | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = zip(batch["fetch_id"], batch["doc"])
        rows = (
            row
            for fetch_id, doc in documents
            for row in _walk(fetch_id.as_py(), doc.as_py(), wanted)
        )
        while chunk := list(islice(rows, _NODES_PER_BATCH)):
            yield pa.record_batch(
                list(map(_to_arrow_array, zip(*chunk), schema.types)), schema=schema
            )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Convert decoded JSON values to a typed Arrow array. Objects become structs of the declared fields."""
    if pa.types.is_struct(kind):
        children = [
            _to_arrow_array([value.get(name) for value in values], kind[name].type)
            for name in kind.names
        ]
        return pa.StructArray.from_arrays(children, fields=list(kind))
    converter = {pa.string(): _text, pa.float64(): _to_finite_float}.get(kind)
    converted = list(map(converter, values)) if converter else values
    try:
        return pa.array(converted, kind)
    except UnicodeEncodeError:
        # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [text and text.encode(errors="replace") for text in converted], kind
        )


def _text(value: object) -> str | None:
    """Convert a JSON string, number or boolean to a string. Return None for objects, arrays and null."""
    if isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, (int, float)) else None


def _to_finite_float(value: object) -> float | None:
    return (
        float(value)
        if type(value) in (int, float) and abs(value) <= sys.float_info.max
        else None
    )


def _walk(
    fetch_id: int, doc: str | None, wanted: ThreadPredicate | None
) -> Iterator[tuple]:
    thread = _decode(doc or "")
    if not isinstance(thread, dict):
        yield fetch_id, None, None, None, None, {}, {}, doc
        return
    if wanted and not wanted(
        _text(thread.get("subreddit")), _to_finite_float(thread.get("created_utc"))
    ):
        return
    stack = [
        (node, 1, None) for node in reversed(_get_child_comments(thread, "comments"))
    ]
    position = 0
    while stack:
        node, depth, parent_position = stack.pop()
        position += 1
        replies = _get_child_comments(node, "replies")
        stack.extend((reply, depth + 1, position) for reply in reversed(replies))
        yield fetch_id, position, depth, parent_position, len(
            replies
        ), thread, node, None


def _get_child_comments(parent: dict, field: str) -> list[dict]:
    nodes = parent.get(field)
    if not isinstance(nodes, list):
        return []
    return [
        node
        for node in nodes
        if isinstance(node, dict) and node.get("kind") != STUB_KIND
    ]


def _decode(doc: str) -> object:
    """Parse a JSON document, returning None if it is invalid."""
    try:
        try:
            return json.loads(doc)
        except RecursionError:
            return _decode_deep(doc)
    except ValueError:
        return None


def _decode_deep(doc: str) -> object:
    """Parse deeply nested JSON with the pure Python decoder, as the C decoder fails after a few thousand levels."""
    decoder = json.JSONDecoder()
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (doc.count("{") + doc.count("[")))
    try:
        return decoder.decode(doc)
    finally:
        sys.setrecursionlimit(original_limit)
