"""Word shingling and MinHash signatures for tensored LSH banding."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gapcast.errors import SettingsError
from gapcast.llm.ragged import lengths_to_offsets, chunk_ranges, ranges, run_start_mask
from gapcast.llm.words import Words, ngram_hashes, mix64

_SHINGLES_PER_CHUNK = 1 << 15


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    A text with fewer than ``n_words`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    counts = np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    last_word_idx = ranges(np.cumsum(words.lengths) - counts, counts)
    shingles = ngram_hashes(words.hashes(), words.lengths, n_words)[last_word_idx]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


@dataclass(frozen=True)
class TensoredBands:
    """LSH scheme with ``collections`` collections of ``rows`` minhashes. Each pair of collections keys one hash table.

    The defaults build 276 tables with 6-minhash keys from only 72 minhashes, where independent bands
    would need 1,656. Their false negative rate is below one in a million at a Jaccard similarity of 0.8.
    """

    collections: int = 24
    rows: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.collections < 2 or self.rows < 1:
            raise SettingsError(
                "Tensored banding needs at least two collections of at least one minhash"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets match in fewer than two collections, and so collide in no table."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.collections - 1) * (
            1 - match_prob + self.collections * match_prob
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each collection's index and minhashes, returning one row per set. All empty sets get the same row."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.collections * self.rows, dtype=np.uint64
        )
        sizes = np.diff(offsets)
        non_empty = np.flatnonzero(sizes)
        minhashes = np.zeros((len(multipliers), len(sizes)), np.uint64)
        for start, stop in chunk_ranges(sizes[non_empty], _SHINGLES_PER_CHUNK):
            set_idx = non_empty[start:stop]
            chunk, starts = (
                shingles[offsets[set_idx[0]] : offsets[set_idx[-1] + 1]],
                offsets[set_idx] - offsets[set_idx[0]],
            )
            minhashes[:, set_idx] = [
                np.minimum.reduceat(chunk * multiplier, starts)
                for multiplier in multipliers | 1
            ]
        keys = np.arange(1, self.collections + 1, dtype=np.uint64)[:, None]
        for row in minhashes.reshape(self.rows, self.collections, -1):
            keys = mix64(mix64(keys) + row)
        return keys.T.view(np.int64)
