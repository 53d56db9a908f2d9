"""A merge-on-read Parquet table with one row per key and atomic batch upserts.

Late-arriving rows can fall anywhere in years of history, so rewriting the partitions that a batch
touches would rewrite most of the table. Instead, batches are appended as is, deduplicated by key on
read, and compacted as they accumulate. A numbered commit record lists the folders that make up the
table; until it is written, readers see the previous snapshot. Concurrent writers are not supported.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapcast.errors import DataError
from gapcast.operators.skew import join_by_group, latest_per_key
from gapcast.sources.files import Journal, Location

RowFilter = Callable[[DataFrame], DataFrame]
COMMIT_NO = "commit_no"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def semi_join_filter(keys_df: DataFrame, *keys: str) -> RowFilter:
    """Return a filter that keeps the rows whose ``keys`` occur in ``keys_df``."""
    return lambda df: join_by_group(
        df, keys_df.select(*keys).distinct(), keys, "left_semi"
    )


class KeyedTable:
    """A table deduplicated on ``keys``, keeping the highest ``version`` or, by default, the last upserted row.

    Files are sorted by the keys, so filters on the first key skip most of the data. Files are also
    partitioned by the optional ``partitions``, which must be functions of the keys.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        version: str | None = None,
        max_folders: int = 12,
        partitions: Mapping[str, Column] | None = None,
    ) -> None:
        self.location = location
        self.keys = list(keys)
        self.max_folders = max_folders
        self._version = version or COMMIT_NO
        self._partitions = dict(partitions or {})
        self._commits = Journal(location / "commits")

    def exists(self) -> bool:
        return len(self._commits) > 0

    def read(
        self, row_filter: RowFilter | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``row_filter`` filters by key or partition before deduplication.

        Before the first upsert, return an empty DataFrame with the schema of ``like``, if given.
        """
        if like is not None and not self.exists():
            return like.limit(0)
        return self._resolved(*self._contents(), row_filter).drop(COMMIT_NO)

    def versions(self) -> DataFrame:
        """Read all stored row versions, with their partition columns and ``COMMIT_NO``, without a shuffle."""
        return self._scanned(*self._contents())

    def last_upserted(self) -> DataFrame:
        commit = self._commits.last()
        return self._resolved(
            [commit["batch"]], StructType.fromJson(commit["schema"])
        ).drop(COMMIT_NO)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys. Replaying a batch is idempotent."""
        last_commit = self._commits.last() or {"number": 0, "folders": []}
        df = df.withColumn(COMMIT_NO, F.lit(last_commit["number"] + 1))
        if (
            last_commit["folders"]
            and StructType.fromJson(last_commit["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise DataError(
                f"{self.location} was created with other columns than {df.dtypes}"
            )
        folders = [*last_commit["folders"], batch_folder := self._write(df)]
        if len(folders) > self.max_folders:
            folders = self._folded(folders, df.schema)
        metadata = {
            "schema": df.schema.jsonValue(),
            "partitions": list(self._partitions),
        }
        self._commits.append(
            {"folders": folders, "batch": batch_folder, **metadata},
            last_commit["number"] + 1,
        )

    def unused_folders(self) -> list[Location]:
        """List folders orphaned by compaction or failed writes, for cleanup once no reader needs them."""
        referenced = (self._commits.last() or {"folders": []})["folders"]
        return [
            self.location / "data" / name
            for name in (self.location / "data").names()
            if name not in referenced
        ]

    def _write(self, df: DataFrame) -> str:
        name = uuid.uuid4().hex
        if self._partitions:
            df = df.withColumns(self._partitions).hint("rebalance", *self._partitions)
        writer = df.sortWithinPartitions(
            *self._partitions, *self.keys
        ).write.partitionBy(*self._partitions)
        writer.parquet((self.location / "data" / name).path)
        return name

    def _contents(self) -> tuple[list[str], StructType]:
        commit = self._commits.last()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.location} yet")
        if commit.get("partitions", []) != list(self._partitions):
            raise DataError(
                f"{self.location} was created with other partitions than {list(self._partitions)}"
            )
        return commit["folders"], StructType.fromJson(commit["schema"])

    def _scanned(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [(self.location / "data" / name).path for name in folders]
        read_schema = reduce(
            lambda acc, name: acc.add(name, "long"),
            self._partitions,
            StructType(list(schema)),
        )
        read_parquet = self.location.spark.read.schema(read_schema).parquet
        # Spark's partition discovery supports only one root path per read.
        return (
            reduce(DataFrame.union, map(read_parquet, paths))
            if self._partitions
            else read_parquet(*paths)
        )

    def _resolved(
        self,
        folders: Sequence[str],
        schema: StructType,
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        if row_filter is None and len(folders) > 1 and self._version == COMMIT_NO:
            return self._overlaid(folders, schema)
        df = self._scanned(folders, schema)
        df = (row_filter(df) if row_filter else df).drop(*self._partitions)
        return (
            df
            if len(folders) == 1
            else latest_per_key(df, self.keys, self._version, ranked=True)
        )

    def _overlaid(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Return the latest row per key, shuffling only possibly superseded rows and the latest batch's keys."""
        *older_batches, latest_batch = batches = [
            self._scanned([name], schema) for name in folders
        ]
        older_df = reduce(DataFrame.union, older_batches)
        is_shared = self._shared_partitions(batches)
        tombstones = latest_batch.where(is_shared).select(
            *self.keys, COMMIT_NO, F.lit(True).alias("_replaced")
        )
        candidates = (
            older_df.where(is_shared)
            .drop(*self._partitions)
            .unionByName(tombstones, allowMissingColumns=True)
        )
        deduplicated_df = latest_per_key(
            candidates, self.keys, COMMIT_NO, ranked=True
        ).where(F.isnull("_replaced"))
        passthrough_df = (
            older_df.where(~is_shared).union(latest_batch).drop(*self._partitions)
        )
        return deduplicated_df.drop("_replaced").union(passthrough_df)

    def _shared_partitions(self, batches: Sequence[DataFrame]) -> Column:
        """Build a predicate for partitions with files in multiple batches. Only these can contain duplicate keys."""

        def parse_partition(path: str) -> str:
            return "/".join(
                part.rpartition("=")[2]
                for part in path.split("/")[-1 - len(self._partitions) : -1]
            )

        batch_counts = Counter(
            name
            for batch in batches
            for name in set(map(parse_partition, batch.inputFiles()))
        )
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self._partitions
        )
        return F.concat_ws("/", *values).isin(
            [name for name, count in batch_counts.items() if count > 1]
        )

    def _folded(self, folders: list[str], schema: StructType) -> list[str]:
        """Compact the newer folders, skipping older ones that are larger than all newer folders combined."""
        sizes = [(self.location / "data" / name).size() for name in folders]
        start = 0
        while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted_df = self._resolved(folders[start:], schema)
        return [
            *folders[:start],
            self._write(compacted_df.repartitionByRange(*self.keys)),
        ]
