"""Tokenizes documents into chunks of token ids using a ``tokenizers`` vocabulary file."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapcast.errors import SettingsError
from gapcast.llm.ragged import (
    rebatch_by_bytes,
    byte_lengths,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    to_binary_array,
    chunk_ranges,
    ranges,
)
from gapcast.llm.words import Words
from gapcast.session import ship_package

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SPACING_PROBE = " One  two,\tthree\n\nit 's\r\n4 5\x0bé\x0c. "
_SEPARATOR = "\x01"
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 14


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``max_tokens``; only the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 values). The tokenizer file is read on the driver and broadcast to the executors.

    Every row is a document, even if its integer id is null or duplicated. Null or empty text yields only
    ``eos_id``, and text is never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    if max_tokens < 1:
        raise SettingsError("A piece needs room for at least one token")
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(definition.value)
        for batch in rebatch_by_bytes(batches, "text", 1 << 22):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_indices = parent_indices(chunk_counts)
            chunk_indices = ranges(0, chunk_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
            }
            columns |= {
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return (
        docs.select(F.col(id_col).cast("long"), text_col)
        .toDF("doc_id", "text")
        .mapInArrow(tokenize_batches, _PIECE_SCHEMA)
    )


class Encoder:
    """Encodes batches of texts. If the tokenizer splits on whitespace and discards it, ids are cached per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array(_SPACING_PROBE.split())
        self._word_ids = self._ids_of(_SPACING_PROBE.split())
        self._separator_ids = self._ids_of([_SEPARATOR])[0].as_py()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        ignores_whitespace = (
            self._word_ids.flatten() == self._ids_of([_SPACING_PROBE]).flatten()
        )
        self.by_word = ignores_whitespace and all(
            content.split() == [content] for content in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if not self.by_word:
            ids = pa.concat_arrays(
                [self._ids_of([text or ""]) for text in texts.to_pylist()]
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words.of(texts)
        ids = self._ids_of_words(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            lengths_to_offsets(words.lengths)
        ].astype(np.int64)

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = (
            uncached_words[start:stop]
            for start, stop in chunk_ranges(
                byte_lengths(uncached_words), _BYTES_PER_CALL
            )
        )
        ids = pa.concat_arrays([self._word_ids, *map(self._ids_of_joined, batches)])
        if self._words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _ids_of_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text for speed, falling back to per-word encoding if a word yields the separator id."""
        ids = (
            self._ids_of(
                [f" {_SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])]
            )
            .flatten()
            .to_numpy()
        )
        word_ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(word_ends) != len(words):
            return self._ids_of(words.to_pylist())
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _ids_of(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, which is reused across tasks along with its word cache."""
    return Encoder(definition)
