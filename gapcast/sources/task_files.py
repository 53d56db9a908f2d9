"""Lists, hashes, writes and copies files referenced by a DataFrame, on executors and with bounded memory."""

import hashlib
import io
import posixpath
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.session import ship_package
from gapcast.sources.files import Location

CHUNK_BYTES = 8 << 20
# Larger files are hashed as a stream, because Spark would hold them in memory as one value.
MAX_VALUE_BYTES = 256 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified, unescaped Hadoop path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    authority, _, path = path.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def _read_chunks(uri: str) -> Iterator[bytes]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(lambda: stream.read(CHUNK_BYTES), b"")


def _with_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_header(uri: str) -> str:
        filesystem, path = _resolve_filesystem(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path, compression=None)
        ) as reader:
            return next(
                filter(None, (line.rstrip(b"\r\n") for line in reader)), b""
            ).decode("utf-8-sig", "replace")

    for batch in batches:
        yield batch.append_column(
            "header", pa.array(map(read_header, batch["path"].to_pylist()), pa.string())
        )


def read_first_lines(folder: Location, pattern: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``header`` (first non-empty line) of each file matching ``pattern``."""
    ship_package(folder.spark)
    files = folder.spark.read.load(
        folder.path, format="binaryFile", pathGlobFilter=pattern
    ).select("path", "length")
    return files.mapInArrow(
        _with_first_lines, "path string, length long, header string"
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["path"].to_pylist():
            digest = hashlib.sha256()
            for chunk in _read_chunks(uri):
                digest.update(chunk)
            yield pa.record_batch({"digest": [digest.hexdigest()]})


def content_hash(
    source: Location, pattern: str = "*", largest_value_bytes: int = MAX_VALUE_BYTES
) -> str:
    """Return the SHA-256 of a file or, for a folder, a hash of its file hashes that ignores file names."""
    files = source.spark.read.load(
        source.path,
        format="binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    is_small = F.col("length") <= largest_value_bytes
    digests = files.where(is_small).select(F.sha2("content", 256).alias("digest"))
    if source.size() > largest_value_bytes:
        ship_package(source.spark)
        digests = digests.union(
            files.where(~is_small)
            .select("path")
            .mapInArrow(_compute_digests, "digest string")
        )

    def combine_digests() -> Column:
        concatenated = F.concat_ws("", F.sort_array(F.collect_list("digest")))
        return (
            F.when(F.count("*") == 1, concatenated)
            .otherwise(F.sha2(concatenated, 256))
            .alias("digest")
        )

    return (
        digests.groupBy(F.substring("digest", 1, 3))
        .agg(combine_digests())
        .agg(combine_digests())
        .first()
        .digest
    )


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        if entry.base_name.startswith(("_", ".")):
            continue
        if entry.is_file or entry.extension in ("parquet", "csv"):
            yield entry.base_name
        elif "=" not in entry.base_name:
            yield from (
                f"{entry.base_name}/{name}" for name in _entries(filesystem, entry.path)
            )


def list_relative_paths(folder: Column) -> Column:
    """List the relative file paths under each folder. A table is listed as one entry, without its part files."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<string>")
    def list_folders(uris: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(_entries(*_resolve_filesystem(uri))) for uri in uris.to_pylist()],
            pa.list_(pa.string()),
        )

    return list_folders.asNondeterministic()(folder)


def file_text(path: Column) -> Column:
    """Read each small file as text, returning null for missing files."""
    ship_package(SparkSession.active())

    def read_text(uri: str) -> str | None:
        with suppress(FileNotFoundError):
            return b"".join(_read_chunks(uri)).decode()
        return None

    @F.arrow_udf("string")
    def read_files(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_text, uris.to_pylist()), pa.string())

    return read_files.asNondeterministic()(path)


def _write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            filesystem, path = _resolve_filesystem(file["target"])
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as stream:
                for chunk in (
                    _read_chunks(file["source"])
                    if file.get("source")
                    else [file["text"].encode()]
                ):
                    stream.write(chunk)
        yield pa.record_batch({"n_files": [len(batch)]})


def write_files(files: DataFrame) -> int:
    """Write each ``target`` from its ``text`` or by copying its ``source``. Return the number of files written.

    Writes are idempotent, so tasks can be retried safely after an executor is lost.
    """
    ship_package(files.sparkSession)
    # Row size does not reflect the I/O cost, so prevent adaptive query execution from coalescing partitions.
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "target"
    )
    counts_df = repartitioned_df.mapInArrow(_write_batches, "n_files long")
    return counts_df.agg(F.sum("n_files")).first()[0] or 0
