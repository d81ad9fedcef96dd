"""Vectorized word tokenization and hashing of words and word n-grams."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from turnout.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    expand_group_indices,
    mix_hash,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _make_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII."""
    upper = string.ascii_uppercase if lower_case else ""
    replacements = " " * len(separators) + upper.lower()
    return bytes.maketrans((separators + upper).encode(), replacements.encode())


PRESERVE_CASE = _make_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _make_translation_table(string.whitespace, lower_case=True)
WITHOUT_PUNCTUATION = _make_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


class TokenizedTexts:
    """A batch of non-null texts split into words, indexed from 0 across the whole batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` begins at byte
    ``text_starts[i]`` and contains ``counts[i]`` words, starting at word index ``first[i]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = PRESERVE_CASE,
    ):
        data, self.text_starts = get_bytes_and_offsets(texts)
        self.data = data.translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(len(self)) * 2)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of byte ranges in ``data``, reading 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        sums = mix_hash(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        range_indices, block_indices = expand_group_indices((lengths - 1) // 8)
        offsets = 8 * (block_indices + 1)
        block_sizes = np.minimum(lengths[range_indices] - offsets, 8)
        block_hashes = mix_hash(
            blocks[starts[range_indices] + offsets] & _LOW_BYTE_MASKS[block_sizes]
        )
        np.add.at(
            sums, range_indices, mix_hash(block_hashes + offsets.astype(np.uint64))
        )
        return mix_hash(sums)

    def hash_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute 64-bit hashes of the n-grams of ``lengths`` words at word indices ``starts``."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and first word index of every ``n_words`` window within a single text."""
        rows, offsets = expand_group_indices(np.maximum(self.counts - n_words + 1, 0))
        return rows, self.first[rows] + offsets

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, inverse_powers
