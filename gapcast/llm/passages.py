"""Splits texts into passages and encodes each passage as a feature vector."""

import string

import numpy as np
import pyarrow as pa

from gapcast.llm.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_start_mask,
)
from gapcast.llm.words import Words

_WORD_BUCKETS = 64
_IDENTITY_SCALE = 0.02
_LENGTH_LIMITS = (1, 3, 6, 12)
# ASCII character classes for word shape features. Two more classes cover all other ASCII and non-ASCII bytes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                2 + class_idx
                for class_idx, chars in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in chars
            ),
            byte // 128,
        )
        for byte in range(256)
    ]
)


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text with no words yields
    one row of zeros. The features are passage length, repetition rates, mean word shape and a hashed bag of words.
    """
    words = Words.of(texts)
    counts = np.maximum(1, -(-words.lengths // passage_words))
    text_idx = parent_indices(words.lengths)
    n_passages = int(counts.sum())
    passage_idx = (
        lengths_to_offsets(counts)[text_idx]
        + ranges(0, words.lengths) * counts[text_idx] // words.lengths[text_idx]
    )

    def sum_by_passage(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, n_passages)

    word_keys = passage_idx << 32 | words.codes
    repeat_counts = [
        sum_by_passage(keys[~run_start_mask(keys)] >> 32)
        for keys in (word_keys, np.sort(word_keys))
    ]
    shape_sums = [
        sum_by_passage(passage_idx, feature[words.codes])
        for feature in _word_shape_features(words.vocabulary)
    ]
    buckets = (words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.int64)[words.codes]
    bucket_counts = np.bincount(
        passage_idx * _WORD_BUCKETS + buckets, minlength=n_passages * _WORD_BUCKETS
    )
    word_counts = sum_by_passage(passage_idx)[:, None]
    means = np.column_stack([*repeat_counts, *shape_sums]) / np.maximum(word_counts, 1)
    # Scaled down so that, on a small sample, the model learns that low-quality text repeats words, not which words.
    bag_of_words = _IDENTITY_SCALE * np.log1p(
        bucket_counts.reshape(-1, _WORD_BUCKETS), dtype=np.float32
    )
    return (
        np.column_stack([word_counts / passage_words, means, bag_of_words]).astype(
            np.float32
        ),
        counts,
    )


def _word_shape_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each word's fraction of bytes per character class, and whether it is within each length limit."""
    data, offsets = flatten_bytes(vocabulary)
    lengths = np.diff(offsets)
    counts = np.bincount(
        _CLASS_OF_BYTE[data] * len(lengths) + parent_indices(lengths),
        minlength=_N_CLASSES * len(lengths),
    )
    class_fractions = counts.reshape(_N_CLASSES, len(lengths)) / np.maximum(lengths, 1)
    return [
        *class_fractions,
        *((lengths <= limit).astype(float) for limit in _LENGTH_LIMITS),
    ]
