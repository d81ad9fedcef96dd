"""Shingle sets and their parity sketches.

A set's sketch has one bit per 64-bit hash value, and each shingle flips the bit for its hash.
Shingles shared by two sets flip the same bits, so the Hamming distance between two sketches is at
most the size of the sets' symmetric difference. The bound still holds when the sketches are
XOR-folded to fewer bits.

If similar sets differ in at most ``d`` shingles, their sketches differ in at most ``d`` blocks
under any partitioning. By the pigeonhole principle, at least one of any ``d + 1`` blocks matches.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from turnout.llm.arrays import (
    expand_group_indices,
    mix_hash,
    counts_to_offsets,
    find_runs,
)
from turnout.llm.words import LOWER_CASE, TokenizedTexts


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and minimum Jaccard similarity in percent."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be 50 to 100"
            )

    def max_difference(self, sum_of_sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the largest symmetric difference size that meets the similarity threshold."""
        return sum_of_sizes * (100 - self.percent) // (100 + self.percent)

    def holds_for(self, left: bytes, right: bytes) -> bool:
        """Check the threshold exactly, on unhashed shingles. Both texts must contain words."""
        a, b = self._shingles(left), self._shingles(right)
        return len(a ^ b) <= self.max_difference(len(a) + len(b))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


class Signatures(NamedTuple):
    """Hashes of sketch blocks. Every field except ``values`` has one element per set and band."""

    rows: np.ndarray
    is_guest: np.ndarray
    n_needed: np.ndarray
    counts: np.ndarray
    values: np.ndarray


class ShingleSets:
    """The distinct shingle hashes of a batch of texts, grouped by text and sorted ascending."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig):
        self.similarity = similarity
        words = TokenizedTexts(texts, LOWER_CASE)
        lengths = np.minimum(words.counts, similarity.shingle_words)
        counts = np.where(lengths, words.counts - lengths + 1, 0)
        rows, positions = expand_group_indices(counts)
        hashes = words.hash_runs(words.first[rows] + positions, lengths[rows])
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        distinct_indices, _ = find_runs(rows, hashes)
        self.hashes = hashes[distinct_indices]
        self.rows = rows[distinct_indices]
        self.sizes = np.bincount(self.rows, minlength=len(counts))
        self._offsets = counts_to_offsets(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self._offsets[row] : self._offsets[row + 1]]

    def folded_sketches(self, bits_per_shingle: int = 16) -> np.ndarray:
        """Return the XOR-folded sketches as a uint64 matrix with one row per set."""
        width = int(self.sizes.mean()) * bits_per_shingle // 64 + 1
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        indices = self.rows * width + ((self.hashes >> 6) % width).astype(np.int64)
        np.bitwise_xor.at(sketches, indices, np.uint64(1) << (self.hashes & 63))
        return sketches.reshape(-1, width)

    def signatures(self) -> Signatures:
        """Compute the sketch block hashes of each non-empty set for its one or two size bands.

        Each band covers sizes up to a power of two, and two sets are compared in the larger set's
        band. A set is therefore replicated to the next band (``is_guest``) if it could have a match
        there. A band has twice as many blocks as the pigeonhole principle requires, so frequent
        blocks can be skipped. All-zero blocks are the most frequent, and are used only as padding
        to reach ``n_needed``.
        """
        max_match_size = self.sizes * 100 // self.similarity.percent
        primary_band = np.int64(1) << np.frexp(self.sizes - 1)[1]
        primary_rows = np.flatnonzero(self.sizes)
        replica_rows = np.flatnonzero(max_match_size > primary_band)
        rows = np.append(primary_rows, replica_rows)
        is_replica = np.arange(len(rows)) >= len(primary_rows)
        bands = primary_band[rows] << is_replica
        sizes = self.sizes[rows]
        max_size_in_band = np.minimum(max_match_size[rows], bands)
        n_needed = self.similarity.max_difference(sizes + max_size_in_band) + 1
        n_blocks = 2 * (self.similarity.max_difference(2 * bands) + 1)

        sketch_ids, positions = expand_group_indices(sizes)
        hashes = self.hashes[self._offsets[rows][sketch_ids] + positions]
        block_ids = ((hashes >> 32) * n_blocks.astype(np.uint64)[sketch_ids]) >> 32
        starts, _ = find_runs(sketch_ids, block_ids)
        block_hashes = np.bitwise_xor.reduceat(mix_hash(hashes), starts)
        sketch_ids = sketch_ids[starts]
        block_ids = block_ids[starts]
        counts = np.bincount(sketch_ids, minlength=len(rows))

        ends = np.cumsum(counts)
        n_zero_blocks = np.maximum(n_needed - counts, 0)
        zero_block_ids = []
        for sketch_id in np.flatnonzero(n_zero_blocks):
            used_blocks = set(
                block_ids[
                    ends[sketch_id] - counts[sketch_id] : ends[sketch_id]
                ].tolist()
            )
            zero_block_ids += sorted(set(range(n_needed[sketch_id])) - used_blocks)[
                : n_zero_blocks[sketch_id]
            ]
        block_hashes = np.insert(
            block_hashes,
            np.repeat(ends, n_zero_blocks),
            np.array(zero_block_ids, np.uint64),
        )
        counts += n_zero_blocks
        values = mix_hash(block_hashes ^ np.repeat(mix_hash(bands), counts))
        return Signatures(rows, is_replica, n_needed, counts, values)
