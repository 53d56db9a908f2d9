"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus itself.

The model is never collected. For each order, documents are exploded into n-grams, which are
hash-partitioned. Each partition aggregates its shard of the count table and joins it to the
n-grams. The counts are then joined back to the documents, and word scores are summed per document.

One row per n-gram would shuffle many times the corpus size, so documents are batched into *blocks* of a few
megabytes. Each row packs the distinct n-grams for one block and partition into a binary column.
This also limits skew: a frequent n-gram has one entry per block. Counts are returned in the same order, without keys.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.llm.ragged import (
    rebatch_by_bytes,
    flatten_bytes,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    to_binary_array,
    run_start_mask,
    run_lengths,
)
from gapcast.llm.scratch import Scratch
from gapcast.llm.words import Words, ngram_hashes

_BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary, codes binary"
_NGRAM_SCHEMA = "partition long, block long, hashes binary, counts binary"
_COUNT_SCHEMA = "partition long, block long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, log10_score double, matches array<long>"


@dataclass(frozen=True)
class StupidBackoff:
    """Scores a word as the relative frequency of its longest known n-gram, times ``discount`` per backoff step.

    The context of a text's first words is padded with start tokens. An out-of-vocabulary word backs off
    ``order`` times and gets a frequency of ``1 / (training words + 1)``.
    """

    order: int = 3
    discount: float = 0.4

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise SettingsError(
                "The order must be at least 1, and the discount above 0 and at most 1"
            )


def score_documents(
    docs: DataFrame,
    model: StupidBackoff = StupidBackoff(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    train_col: str | None = None,
    ngrams_per_partition: int = 1_000_000,
) -> DataFrame:
    """Score each document using leave-one-out counts, taken only from rows where ``train_col`` is true if it is set.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over the words), ``perplexity`` and
    ``matches``, whose entry n is the number of words scored by an n-gram; entry 0 counts unknown words.
    Texts are scored in full. Words are ASCII-lowercased, and n-grams are compared by 64-bit hash.

    Every row is a separate document, even if its integer id is null or duplicated, so duplicates contribute to each
    other's counts. Text that is null or has no words scores 0 with a null perplexity. A null in ``train_col``
    is treated as false. Other columns are ignored, and empty input produces empty output.
    """
    is_train = F.coalesce(train_col, F.lit(False)) if train_col else F.lit(True)
    texts = docs.select(F.col(id_col).cast("long"), text_col, is_train).toDF(
        "doc_id", "text", "trains"
    )
    with Scratch(docs.sparkSession, "backoff") as scratch:
        blocks = texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = scratch.store(blocks)
        corpus_size = _CorpusSize.of(blocks)
        partitions = max(1, math.ceil(corpus_size.words / ngrams_per_partition))

        def count_ngrams(n: int) -> DataFrame:
            ngrams = blocks.mapInArrow(
                partial(_explode_ngrams, n, partitions), _NGRAM_SCHEMA
            )
            joined = ngrams.groupBy("partition").applyInArrow(
                _join_counts, _COUNT_SCHEMA
            )
            return scratch.store(joined).withColumn("n", F.lit(n))

        counts = reduce(DataFrame.union, map(count_ngrams, range(1, model.order + 1)))
        cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
        scores = scratch.keep(
            cogrouped.applyInArrow(
                lambda block, block_counts: _score(
                    model, corpus_size, block, block_counts
                ),
                _SCORE_SCHEMA,
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _CorpusSize:
    words: int
    training_words: int
    training_texts: int

    @classmethod
    def of(cls, blocks: DataFrame) -> "_CorpusSize":
        texts = blocks.select(F.inline(F.arrays_zip("lengths", "trains")))
        sums = texts.selectExpr(
            "sum(lengths)",
            "sum(if(trains, lengths, 0))",
            "count_if(trains AND lengths > 0)",
        )
        return cls(*(value or 0 for value in sums.first()))


class _Block:
    """A block of documents deserialized from one stored row."""

    def __init__(self, row: Mapping) -> None:
        self.lengths = np.array(row["lengths"], np.int64)
        self.trains = np.array(row["trains"], bool)
        self.text_of_word = parent_indices(self.lengths)
        self._hashes = np.frombuffer(row["vocabulary"], np.uint64)[
            _decompress_rows([row["codes"]])
        ]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, and the index of the n-gram ending at each word."""
        return np.unique(
            ngram_hashes(self._hashes, self.lengths, n), return_inverse=True
        )


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        words = Words.of(batch["text"])
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": pa.array(words.lengths),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(batch)], values)
            for name, values in doc_columns.items()
        }
        codes = _compress_rows(words.codes, np.array([0, len(words.codes)]))
        yield pa.record_batch(
            columns
            | {"vocabulary": [words.vocabulary_hashes().tobytes()], "codes": codes}
        )


def _explode_ngrams(
    n: int, partitions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row of n-gram counts per block and partition. Partitions are hash ranges, so they follow hash order."""
    for batch in rebatch_by_bytes(batches, "codes"):
        for row in batch.to_pylist():
            block = _Block(row)
            hashes, ngram_idx = block.ngrams(n)
            counts = np.bincount(
                ngram_idx[block.trains[block.text_of_word]], minlength=len(hashes)
            )
            partition = ((hashes >> 32) * partitions >> 32).astype(np.int64)
            offsets = lengths_to_offsets(run_lengths(partition))
            keys = {
                "partition": partition[run_start_mask(partition)],
                "block": np.full(len(offsets) - 1, row["block"]),
            }
            packed = {
                "hashes": to_binary_array(hashes, offsets),
                "counts": to_binary_array(counts.astype(np.uint32), offsets),
            }
            yield pa.record_batch(keys | packed)


def _join_counts(ngrams: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and join the totals back to each block's n-grams."""
    hashes, byte_offsets = flatten_bytes(ngrams["hashes"].combine_chunks())
    counts, _ = flatten_bytes(ngrams["counts"].combine_chunks())
    _, ngram_idx = np.unique(hashes.view(np.uint64), return_inverse=True)
    totals = np.bincount(ngram_idx, counts.view(np.uint32))
    return ngrams.select(["partition", "block"]).append_column(
        "counts", _compress_rows(totals[ngram_idx], byte_offsets // 8)
    )


def _score(
    model: StupidBackoff,
    corpus_size: _CorpusSize,
    block_table: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    (row,) = block_table.to_pylist()
    block = _Block(row)
    doc_idx = block.text_of_word
    n_docs = len(block.lengths)
    is_first_word = run_start_mask(doc_idx)
    is_train = block.trains[doc_idx]
    counts = counts.sort_by([("n", "ascending"), ("partition", "ascending")])
    totals = _decompress_rows(counts["counts"].to_pylist())

    context_counts = corpus_size.training_words - block.lengths[doc_idx] * is_train
    frequency = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_idx), np.int64)
    for n in range(1, model.order + 1):
        hashes, ngram_idx = block.ngrams(n)
        _, pair_idx, in_doc_counts = np.unique(
            ngram_idx * n_docs + doc_idx, return_inverse=True, return_counts=True
        )
        leave_one_out_counts = totals[ngram_idx] - in_doc_counts[pair_idx] * is_train
        totals = totals[len(hashes) :]
        is_known = leave_one_out_counts > 0
        frequency[is_known], matched_order[is_known] = (
            leave_one_out_counts[is_known] / context_counts[is_known],
            n,
        )
        context_counts = np.where(
            is_first_word,
            corpus_size.training_texts - is_train,
            np.roll(leave_one_out_counts, 1),
        )

    scores = np.log10(frequency) + (model.order - matched_order) * math.log10(
        model.discount
    )
    matches = np.bincount(
        doc_idx * (model.order + 1) + matched_order,
        minlength=n_docs * (model.order + 1),
    )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": block.lengths,
            "log10_score": np.bincount(doc_idx, scores, n_docs).astype(np.float64),
            "matches": matrix_to_list_array(matches.reshape(n_docs, -1)),
        }
    )


def _compress_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Byte-shuffle and Zstandard-compress each row's integers, so that small values take well under a byte each."""
    byte_planes = values.astype(np.int64).view(np.uint8).reshape(-1, 8).T
    compress = zstandard.ZstdCompressor(1).compress
    return pa.array(
        [
            compress(byte_planes[:, start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )


def _decompress_rows(rows: Iterable[bytes]) -> np.ndarray:
    """Decompress the rows and concatenate their integers into one array."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(row, np.uint8).reshape(8, -1)
        for row in (b"", *map(decompress, rows))
    ]
    return np.hstack(byte_planes).T.ravel().view(np.int64)
