"""Suffix-array deduplication: finds and removes every long byte string that occurs more than once in a corpus.

The suffix array is sparse and sharded. Only suffixes at content-defined anchors are sorted, and only
among those that begin with the same anchor (see ``anchors`` and ``suffix_sort``). A round has three steps:

1. Count the anchors. Text with a unique anchor cannot be repeated, so it is never extracted.
2. Extract the pieces around the remaining anchors and shuffle them by anchor.
3. Sort each anchor's suffixes and compare adjacent ones to find repeats.

A hot anchor with more pieces than fit in one group is salted across several. Each group forwards its deduplicated
windows to another round with finer anchors, so even a passage in a third of all documents causes no task skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.functions.columns import ColumnOrName
from gapcast.llm.anchors import Anchoring, Stretches
from gapcast.llm.ragged import rebatch_by_bytes, rebatch_by_key, flatten_bytes
from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import left_join_columns, join_salted
from gapcast.operators.skew import join_by_group
from gapcast.session import get_shuffle_partitions

_MAX_UNSPLIT_PIECES = 128
_POSITION_COLUMNS = ("start", "length", "anchor", "echo")
_PIECE_SCHEMA = "doc_id long, stretch long, key long, start long, length long, anchor long, echo long"
_SEARCH_RESULT_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, bytes binary"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def with_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_size: int = 2048
) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte ranges covered by duplicate substrings of at least ``min_bytes``.

    Ranges are sorted structs of ``start`` (0-based) and ``end`` (exclusive). All occurrences count,
    including overlapping ones within a document, and no match crosses documents. ``group_size`` is the
    approximate maximum number of pieces sorted together; it does not affect the result.

    Every row is treated as a document and returned with all its columns, even if its integer id is null or
    duplicated, so duplicate rows match each other. Null, empty and short texts have no repeats. Long texts
    are not truncated. An existing ``repeats`` column is replaced.
    """
    if min_bytes < 1 or group_size < 2:
        raise SettingsError("min_bytes must be at least 1 and group_size at least 2")
    doc_id = docs[id_col].cast("long").alias("doc_id")
    text_hash = F.xxhash64(docs[text_col]).alias("text_hash")
    segments = docs.select(
        doc_id,
        text_hash,
        F.lit(0).cast("long").alias("start"),
        _to_utf8(text_col).alias("bytes"),
    )
    segments = segments.where(F.length("bytes") >= min_bytes)
    anchoring = Anchoring(min_bytes, max(1, 2 * min_bytes // 3), seed=0)
    spans_by_round = []
    with Scratch(docs.sparkSession, "repeats") as scratch:
        while not spans_by_round or not segments.isEmpty():
            round_results = scratch.store(
                _run_search_round(segments, anchoring, group_size, scratch)
            )
            spans_by_round.append(round_results.where(F.isnull("bytes")))
            segments, anchoring = (
                round_results.where(F.isnotnull("bytes")).drop("end"),
                anchoring.finer(),
            )
        spans = scratch.keep(
            _merge_spans(reduce(DataFrame.unionByName, spans_by_round))
        )
    annotated = left_join_columns(docs, F.struct(doc_id, text_hash), spans)
    return annotated.withColumn(
        "repeats", F.coalesce("repeats", F.array().cast(_SPANS_TYPE))
    )


def strip_repeated_bytes(text: ColumnOrName, repeats: ColumnOrName) -> Column:
    """Remove the byte ranges in ``repeats`` from ``text``. The result may not be valid UTF-8."""
    return _remove_spans(text, repeats, lambda data, place, step: place).cast("binary")


def strip_repeated_text(text: ColumnOrName, repeats: ColumnOrName) -> Column:
    """Remove every character that overlaps a byte range in ``repeats``. A null text stays null."""
    return F.when(
        F.isnotnull(text), _remove_spans(text, repeats, _next_character_boundary)
    )


def _to_utf8(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _next_character_boundary(data: Column, place: Column, step: int) -> Column:
    candidates = [place + step * distance for distance in range(3)]
    boundaries = [
        F.when(~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset)
        for offset in candidates
    ]
    return F.coalesce(*boundaries, place + 3 * step)


def _remove_spans(
    text: ColumnOrName,
    repeats: ColumnOrName,
    align_offset: Callable[[Column, Column, int], Column],
) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = F.transform(
            repeats, lambda span: align_offset(data, span["start"].cast("int"), -1)
        )
        ends = F.transform(
            repeats, lambda span: align_offset(data, span["end"].cast("int"), 1)
        )
        gaps = F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(data)),
            lambda gap_start, gap_end: F.substring(
                data, gap_start + 1, gap_end - gap_start
            ).cast("string"),
        )
        return F.array_join(gaps, "")

    return _bind_once(_to_utf8(text), concat_gaps)


def _bind_once(data: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``data`` bound to a lambda variable.

    Spark copies a binary column each time a lambda reads it, but does not copy an enclosing lambda's variable.
    """
    return F.transform(F.array(data), func)[0]


def _run_search_round(
    segments: DataFrame, anchoring: Anchoring, group_size: int, scratch: Scratch
) -> DataFrame:
    """Run one search round. Output rows with null ``bytes`` are repeated ranges; the rest are segments for the next round."""
    keyed_segments = segments.withColumn(
        "stretch", F.xxhash64("text_hash", "start", F.length("bytes"))
    )
    pieces = keyed_segments.select("doc_id", "stretch", "bytes").mapInArrow(
        partial(_extract_pieces, anchoring), _PIECE_SCHEMA
    )
    anchor_counts = pieces.groupBy("key").agg(
        F.count("*").alias("copies"), F.max("echo").alias("longest_echo")
    )
    repeated_anchors = scratch.store(
        anchor_counts.where("copies > 1 OR longest_echo > 0").select("key", "copies")
    )

    # Later rounds have few pieces, so scale the group size down to keep any one group from dominating its task.
    pieces_per_task = (
        repeated_anchors.agg(F.sum("copies")).first()[0] or 0
    ) // get_shuffle_partitions(scratch.spark)
    n_salts = F.ceil(
        F.col("copies")
        / min(group_size, max(pieces_per_task // 2, _MAX_UNSPLIT_PIECES))
    )
    salted_key = F.xxhash64(
        "key", F.pmod(F.xxhash64("doc_id", "stretch", "start"), n_salts)
    )
    slice_spec = F.struct(
        salted_key.alias("group"), (n_salts > 1).alias("partial"), *_POSITION_COLUMNS
    )
    candidates = join_salted(
        pieces, repeated_anchors, "key", "copies", "doc_id", "stretch", "start"
    )
    slice_specs = scratch.store(
        candidates.groupBy("doc_id", "stretch").agg(
            F.collect_set(slice_spec).alias("cuts")
        )
    )

    def slice_piece(data: Column, piece: Column) -> Column:
        content = F.substring(
            data, (piece["start"] + 1).cast("int"), piece["length"].cast("int")
        )
        fields = [
            piece[name].alias(name) for name in ("group", "partial", "anchor", "echo")
        ]
        return F.struct(
            *fields,
            (F.col("start") + piece["start"]).alias("start"),
            content.alias("bytes")
        )

    slices = _bind_once(
        "bytes",
        lambda data: F.transform("cuts", lambda piece: slice_piece(data, piece)),
    )
    return (
        join_by_group(keyed_segments, slice_specs, ["doc_id", "stretch"])
        .select("doc_id", "text_hash", F.inline(slices))
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_sort_groups, anchoring), _SEARCH_RESULT_SCHEMA)
    )


def _extract_pieces(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "bytes"):
        pieces = anchoring.pieces(*flatten_bytes(batch["bytes"]))
        id_columns = {
            name: batch[name].take(pieces.text) for name in ("doc_id", "stretch")
        }
        yield pa.record_batch(
            id_columns
            | {name: getattr(pieces, name) for name in ("key", *_POSITION_COLUMNS)}
        )


def _sort_groups(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(rebatch_by_bytes(batches, "bytes", 1 << 20), "group"):
        data, offsets = flatten_bytes(batch["bytes"])
        anchors, groups, is_partial, periodic_lengths, starts = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("anchor", "group", "partial", "echo", "start")
        )
        repeated, unresolved = anchoring.repeats(
            data, offsets, anchors, groups, is_partial
        )
        periodic = Stretches(
            np.arange(len(batch)), offsets[:-1], offsets[:-1] + periodic_lengths
        ).where(periodic_lengths > 0)
        contents = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(unresolved.start, unresolved.end)
            ],
            "binary",
        )
        for spans, content in (
            (repeated, None),
            (periodic, None),
            (unresolved, contents),
        ):
            shift = (starts - offsets[:-1])[spans.piece]
            columns = {
                name: batch[name].take(spans.piece) for name in ("doc_id", "text_hash")
            }
            columns |= {"start": spans.start + shift, "end": spans.end + shift}
            yield pa.record_batch(
                columns
                | {
                    "bytes": (
                        pa.nulls(len(shift), "binary") if content is None else content
                    )
                }
            )


def _merge_spans(repeated_spans: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent spans of each document.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """
    endpoints = repeated_spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    merged_spans = F.arrays_zip(starts, ends).cast(_SPANS_TYPE)
    return endpoints.select(
        F.struct("doc_id", "text_hash").alias("key"), merged_spans.alias("repeats")
    )
