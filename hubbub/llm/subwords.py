"""Batched byte-level BPE encoding with an LRU cache, so the tokenizer only runs on cache misses."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hubbub.llm.arrays import counts_to_offsets
from hubbub.llm.batches import share
from hubbub.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks have a higher share of repeated words, which are encoded only once.
TOKENIZER_CHUNK_BYTES = 1 << 21

_CACHED_PIECES = 500_000
_PIECES_PER_RUN = 200
_MAX_TIKTOKEN_TEXT_LENGTH = 8000
# The split regex used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BLANK, _SOLID, _LETTER, _STOP = 1, 2, 4, 8


def _classify_byte(byte: int) -> int:
    """Return a byte's class bitmask. Bytes that may start a special token or Unicode whitespace are not ``_SOLID``."""
    is_visible = byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3"
    return (
        _BLANK * (byte in b" \n")
        | _SOLID * is_visible
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b".,!?;:")
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class SubwordTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    The byte-level pre-tokenizer always splits before a space or newline that precedes a visible character,
    and between a letter and punctuation. Texts can therefore be split at those points and each distinct
    piece encoded once. The cache is bounded in size and only affects performance.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE without a normalizer or a prefix space"
            )
        self._definition = definition
        self._known = pa.record_batch(
            dict.fromkeys(("piece", "ids"), pa.array([], pa.large_binary()))
        )
        self._last_used = np.zeros(0, np.int32)

    @property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the ``len(texts) + 1`` offsets that delimit the texts in it."""
        data = b"".join(texts)
        text_starts = counts_to_offsets([len(text) for text in texts])
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        pair_flags = byte_classes[:-1] << 1 & byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(pair_flags)] = pair_flags & _SOLID
        is_boundary[text_starts - 1] = False
        is_boundary[1 : len(pair_flags) + 1] |= (pair_flags & _STOP).astype(bool)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = _to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = _from_binary_array(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_starts)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. The vocabulary encodes each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, tokenizing cache misses. ``pieces`` must be distinct."""
        if len(self._last_used) > _CACHED_PIECES:
            recent_idx = np.argsort(self._last_used, kind="stable")[
                -_CACHED_PIECES * 3 // 4 :
            ]
            self._known, self._last_used = (
                self._known.take(recent_idx),
                self._last_used[recent_idx],
            )
        piece_idx = pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[hits]] = hits
        if len(misses := pieces.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
            new_entries = pa.record_batch(
                [misses, self._tokenize(misses)], schema=self._known.schema
            )
            self._known = pa.concat_batches([self._known, new_entries])
            self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._last_used[cache_idx] = self._last_used.max(initial=0) + 1
        return self._known["ids"].take(cache_idx)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces, concatenating them at safe split points because longer strings cost less per word."""
        data, starts = _from_binary_array(pieces)
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES) + b"\0", np.uint8)
        can_concat = (
            byte_classes[starts[:-1]] << 1 & byte_classes[starts[:-1] + 1] & _SOLID
        ).astype(bool) & (np.diff(starts) > 1)
        can_concat[::_PIECES_PER_RUN] = False
        runs = pairwise([*starts[:-1][~can_concat].tolist(), len(data)])
        ids = np.fromiter(
            chain.from_iterable(
                self._encode(data[start:end].decode()) for start, end in runs
            ),
            TOKEN_ID_DTYPE,
        )
        return _to_binary_array(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), starts)
            * TOKEN_ID_DTYPE.itemsize,
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class TiktokenTokenizer(SubwordTokenizer):
    """A faster variant backed by ``tiktoken``, which uses token ids as merge ranks.

    The ids are identical if the vocabulary is numbered in merge order, as is usual. Otherwise they
    are still a valid encoding of the text.
    """

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        printable_bytes = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
        byte_decoder = {
            256 + i: byte
            for i, byte in enumerate(
                sorted(set(range(256)).difference(printable_bytes))
            )
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        vocabulary = (
            (token, rank)
            for token, rank in self._tokenizer.get_vocab().items()
            if rank not in added_tokens
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
        }
        return tiktoken.Encoding(
            "ranked",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode(self, text: str) -> list[int]:
        """Encode text, using the base tokenizer for special tokens and for very long words, where ``tiktoken`` is quadratic."""
        if len(text) > _MAX_TIKTOKEN_TEXT_LENGTH or "<" in text:
            return super()._encode(text)
        return self._ranked.encode_ordinary(text)


def broadcast_tokenizer(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    tokenizer_cls: type[SubwordTokenizer] = SubwordTokenizer,
) -> Broadcast:
    """Broadcast a tokenizer to the executors, where workers reuse it and its cache across tasks.

    ``tokenizer_file`` is a local path or a URI. It defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    definition = (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return share(spark, tokenizer_cls(definition))


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _from_binary_array(array: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets of a binary array. Inverse of :func:`_to_binary_array`."""
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets
