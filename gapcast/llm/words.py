"""Word splitting and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName
from gapcast.llm.ragged import byte_lengths, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes ``vocabulary``, so each distinct word is processed once per batch."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased vocabulary entry."""
        lowercased = (
            pc.ascii_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word, left-padding each text with start markers."""
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    combined_hashes = word_hashes
    shifted_hashes = word_hashes
    for _ in range(n - 1):
        shifted_hashes = np.roll(shifted_hashes, 1)
        shifted_hashes[text_starts] = 0
        combined_hashes = combined_hashes * _GOLDEN + shifted_hashes
    return mix64(combined_hashes)
