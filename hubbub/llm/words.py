"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from hubbub.llm.arrays import counts_to_offsets, expand, mix64, find_true_runs

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
# The first two UTF-8 bytes of the Latin-1, general and CJK punctuation blocks.
_PUNCTUATION_PREFIXES = np.array([*range(0xC280, 0xC2C0), 0xE280, 0xE281, 0xE380])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, indexed consecutively across the batch.

    Words are split on ASCII whitespace, and also on punctuation if ``split_punctuation`` is set.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], split_punctuation: bool = False):
        self.data = b" ".join([*texts, b" " * 8])
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        is_word_byte = (
            self._alphanumeric()
            if split_punctuation
            else np.frombuffer(self.data.translate(_NOT_SPACE), bool)
        )
        self.starts, self.ends = find_true_runs(is_word_byte)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word. Words are read in 8-byte blocks, so most need a single read."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        run_idx, block_idx = expand((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail_blocks) + offset.view(np.uint64)))
        return mix64(hashes)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words that lies within a single text."""
        start_idx = np.flatnonzero(self.remaining >= size)
        return start_idx, self.stretch_hashes(start_idx, size)

    def stretch_hashes(
        self, start_idx: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash the word spans starting at ``start_idx``. Identical spans have the same hash regardless of position."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[start_idx + lengths] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Like :meth:`grams`, but a shorter non-empty text is one shingle."""
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        text_idx, offset = expand(counts)
        return self.stretch_hashes(
            self.bounds[text_idx] + offset, np.minimum(self.counts, size)[text_idx]
        ), counts_to_offsets(counts)

    def code_point_spans(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_starts[self.owner[word_idx]],
                self.starts[word_idx],
                self.ends[word_idx],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``target_bytes``, which must not contain a space."""
        is_match = np.frombuffer(
            self.data.translate(bytes(byte in target_bytes for byte in range(256))),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), self.text_starts))

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words of each text that are selected by ``mask``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    def _alphanumeric(self) -> np.ndarray:
        is_word_byte = np.frombuffer(self.data.translate(_ALPHANUMERIC), bool).copy()
        data = np.frombuffer(self.data, np.uint8)
        lead_idx = np.flatnonzero(data >= 0xC2)
        punct_idx = lead_idx[
            np.isin(
                data[lead_idx].astype(np.int64) << 8 | data[lead_idx + 1],
                _PUNCTUATION_PREFIXES,
            )
        ]
        is_word_byte[
            np.concatenate(
                [punct_idx, punct_idx + 1, punct_idx[data[punct_idx] >= 0xE0] + 2]
            )
        ] = False
        return is_word_byte
