"""Incrementally update the stored panel and feature tables with late-arriving, resent and corrected rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.functions.columns import all_of, any_of, alias_columns
from gapcast.layout import ROW_COLUMNS, SITE_DAY_KEY, PanelLayout
from gapcast.operators.features import infer_last_readings, lookback_days, with_features
from gapcast.operators.panel import deduplicate_site_days
from gapcast.operators.skew import join_by_group, latest_per_key
from gapcast.session import materialize
from gapcast.sources.files import Journal, Location
from gapcast.sources.keyed_table import COMMIT_NO, KeyedTable, semi_join_filter
from gapcast.sources.sinks import observed

log = logging.getLogger(__name__)

# The date leads the key so that lookups for a batch's dates can skip the files of all other dates.
DAY_KEY = ("obs_date", "site")
MIN_DATE_RANGE_DAYS = 14


class StoredPanel:
    """A panel with one row per site and day. Keeps the highest ``row_id`` regardless of batch order."""

    def __init__(self, location: Location, layout: PanelLayout) -> None:
        self.layout = layout
        self.table = KeyedTable(location / "panel", DAY_KEY, version="row_id")
        self.quarantine = KeyedTable(location / "quarantine", ["row_id"])
        self.reports = Journal(location / "reports")

    def merge(self, batch: DataFrame) -> dict[str, int]:
        """Upsert a batch, then record and return the inserted, replaced, ignored and quarantined row counts."""
        n_rows, n_dated, min_date, max_date = batch.agg(
            F.count("*"), F.count("obs_date"), F.min("obs_date"), F.max("obs_date")
        ).first()
        if n_dated < n_rows:
            undated_df = batch.where(F.col("obs_date").isNull()).dropDuplicates(
                ["row_id"]
            )
            self.quarantine.upsert(undated_df.withColumn("reason", F.lit("undated")))

        incoming_df = deduplicate_site_days(batch, self.layout)
        stored_df = self.table.read(
            lambda df: df.where(F.col("obs_date").between(min_date, max_date)),
            like=incoming_df,
        )
        stored_ids = stored_df.select(*SITE_DAY_KEY, F.col("row_id").alias("stored_id"))
        upsert_conditions = {
            "n_inserted": F.col("stored_id").isNull(),
            "n_replaced": F.col("row_id") > F.col("stored_id"),
        }
        upserts, observation = observed(
            join_by_group(incoming_df, stored_ids, SITE_DAY_KEY, "left").where(
                any_of(upsert_conditions.values())
            ),
            **{
                name: F.count_if(condition)
                for name, condition in upsert_conditions.items()
            },
        )
        self.table.upsert(upserts.drop("stored_id"))

        report = observation.get | {
            "n_ignored": n_dated - sum(observation.get.values()),
            "n_quarantined": n_rows - n_dated,
        }
        log.info("Merged a batch into %s: %s", self.table.location, report)
        self.reports.append(report)
        return report


class StoredFeatures:
    """An incrementally updated feature table. It stores the sensor columns, so no separate history is needed.

    The table is partitioned by periods of ``period_days`` and by ``site_buckets``, and an update reads only
    the partitions around its changes. Tune both so that each partition holds a few hundred megabytes.

    This also holds for features with unbounded lookback, since a site's prior state can be inferred from one
    earlier row. To locate that row, a small index stores each site's last date in every time bin (``stretch``).
    """

    def __init__(
        self,
        location: Location,
        features: Sequence[str],
        layout: PanelLayout,
        period_days: int = 183,
        site_buckets: int = 4,
    ) -> None:
        self.features = list(features)
        self.layout = layout
        self.period_days = period_days
        self.site_buckets = site_buckets
        self.lookback = max(
            (lookback_days([name], layout) or 0 for name in features), default=0
        )
        self.stretch_days = max(self.lookback, MIN_DATE_RANGE_DAYS)
        self._implied = infer_last_readings(self.features, layout)
        self.table = KeyedTable(
            location, DAY_KEY, partitions=self._partition_of(F.col("obs_date"))
        )
        self.index = KeyedTable(location / "last_days", ["site"])

    def read(self) -> DataFrame:
        return self.table.read().select(*ROW_COLUMNS, *self.features)

    def update(self, batch: DataFrame) -> None:
        """Recompute the days a batch can affect, in a single commit. An interrupted update must be rerun.

        Other sites and days before a site's first change are not rewritten. With a bounded lookback,
        neither are days beyond the lookback window. With an unbounded lookback, a row resent with the
        same values is not treated as a change: only its ``row_id`` is updated. Updates are idempotent.
        """
        input_columns = dict.fromkeys(
            [
                *ROW_COLUMNS,
                *self.layout.sensors,
                *(n for n in self.features if n in batch.columns),
            ]
        )
        changes = deduplicate_site_days(batch, self.layout, ranked=True).select(
            *input_columns
        )
        if not self.table.exists():
            upserts = with_features(changes, self.features, self.layout)
        elif self._implied:
            compared_df = materialize(self._compared_with_stored(materialize(changes)))
            changes = compared_df.drop("resent")
            date_ranges = materialize(
                self._open_ended_reaches(compared_df.where(F.isnull("resent")))
            )
            upserts = self._revised(changes, date_ranges).unionByName(
                self._resent_out_of_reach(compared_df, date_ranges)
            )
        else:
            upserts = self._revised_within_lookback(materialize(changes))
        self.table.upsert(upserts)
        if self._implied:
            self._index_days(self.table.last_upserted().select(*SITE_DAY_KEY))

    def _compared_with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Drop stale incoming rows. If only ``row_id`` changed, ``resent`` holds the stored row with the new ID.

        A row already stored under the same ID counts as a change, so a retried update rewrites all its rows.
        """
        partition_filter = self._partitions_within(
            incoming_df.selectExpr("site", "obs_date AS from_day", "obs_date AS to_day")
        )
        stored_df = self.table.read(
            lambda df: semi_join_filter(incoming_df, *SITE_DAY_KEY)(
                df.where(partition_filter)
            )
        )
        joined_df = join_by_group(
            incoming_df,
            stored_df.select(*SITE_DAY_KEY, F.struct("*").alias("resent")),
            SITE_DAY_KEY,
            "left",
        )
        stored_row = F.col("resent")
        row_id = F.col("row_id")
        is_unchanged = all_of(
            F.col(name).eqNullSafe(stored_row[name])
            for name in incoming_df.columns
            if name != "row_id"
        )
        resent_row = F.when(
            (row_id > stored_row["row_id"]) & is_unchanged,
            stored_row.withField("row_id", row_id),
        )
        return joined_df.where(
            F.coalesce(row_id >= stored_row["row_id"], F.lit(True))
        ).withColumn("resent", resent_row)

    @staticmethod
    def _resent_out_of_reach(
        compared_df: DataFrame, date_ranges: DataFrame
    ) -> DataFrame:
        resent_df = join_by_group(
            compared_df.where(F.isnotnull("resent")), date_ranges, ["site"], "left"
        )
        return resent_df.where(
            "first_change IS NULL OR obs_date < first_change"
        ).select("resent.*")

    def _revised(self, changes: DataFrame, date_ranges: DataFrame) -> DataFrame:
        partition_filter = self._partitions_within(date_ranges)

        def filter_to_ranges(df: DataFrame) -> DataFrame:
            return join_by_group(df, date_ranges, ["site"]).where(
                F.col("obs_date") >= F.col("from_day")
            )

        stored_df = self._with_implied_readings(
            self.table.read(lambda df: filter_to_ranges(df.where(partition_filter)))
        )
        columns = [*changes.columns, "implied", "first_change", "last_affected"]
        combined_df = stored_df.select(*columns).union(
            filter_to_ranges(changes).withColumn("implied", F.lit(0)).select(*columns)
        )
        # Each side already has one row per day, so deduplication can share the window functions' shuffle.
        latest_df = latest_per_key(
            combined_df.repartition("site"),
            [*SITE_DAY_KEY, "implied"],
            "row_id",
            ranked=True,
        )
        features_df = with_features(latest_df, self.features, self.layout)
        is_affected = F.col("obs_date").between(
            F.col("first_change"), F.col("last_affected")
        )
        return features_df.where(is_affected).drop(
            "implied", "first_change", "last_affected"
        )

    def _revised_within_lookback(self, changes: DataFrame) -> DataFrame:
        """Recompute features for the days whose lookback windows contain a change."""
        bounds = {
            "from_day": F.date_sub("obs_date", self.lookback),
            "to_day": F.date_add("obs_date", self.lookback),
        }
        date_ranges = changes.select("site", *alias_columns(bounds))
        time_bins = materialize(self._bounded_reaches(date_ranges))
        pruned_df = (
            self.table.versions()
            .where(self._partitions_within(date_ranges))
            .withColumn("stretch", self._stretch())
        )
        stored_df = join_by_group(
            pruned_df, time_bins, ["site", "stretch"], "left_semi"
        ).select(*changes.columns, COMMIT_NO)

        # Deduplication and the window functions share one shuffle. Rows per site are bounded by the date range:
        # each day appears at most once in the batch and once in each of the table's few folders.
        combined_df = stored_df.unionByName(
            changes, allowMissingColumns=True
        ).repartition("site")
        is_change = F.isnull(COMMIT_NO)
        combined_df = combined_df.withColumn(
            "_version", F.struct("row_id", is_change, COMMIT_NO)
        )
        latest_df = latest_per_key(
            combined_df, SITE_DAY_KEY, "_version", ranked=True
        ).drop("_version")

        cumulative_window = (
            Window.partitionBy("site")
            .orderBy("obs_date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        last_change = F.max(F.when(is_change, F.col("obs_date"))).over(
            cumulative_window
        )
        features_df = with_features(latest_df, self.features, self.layout).withColumn(
            "last_change", last_change
        )
        is_affected = F.datediff("obs_date", "last_change") <= self.lookback
        return features_df.where(is_affected & F.isnotnull("row_id")).drop(
            COMMIT_NO, "last_change"
        )

    def _bounded_reaches(self, date_ranges: DataFrame) -> DataFrame:
        """Return the time bins that overlap each site's date ranges."""
        time_bins = F.sequence(self._stretch("from_day"), self._stretch("to_day"))
        return date_ranges.select(
            "site", F.explode(time_bins).alias("stretch")
        ).distinct()

    def _open_ended_reaches(self, changes: DataFrame) -> DataFrame:
        """Return each site's read range, from a seed day before any affected window through all later days."""
        sites = changes.groupBy("site").agg(
            F.min("obs_date").alias("first_change"), F.max("obs_date").alias("last")
        )
        index_template = sites.select("site", F.array("last").alias("last_days"))
        sites = join_by_group(
            sites,
            self.index.read(semi_join_filter(changes, "site"), like=index_template),
            ["site"],
            "left",
        )
        start = F.date_sub("first_change", self.lookback)
        end = F.greatest("last", F.array_max("last_days"))
        seed_day = F.array_max(F.filter("last_days", lambda day: day < start))
        from_day = F.coalesce(seed_day, F.date_sub(start, self.stretch_days))
        bounds = {
            "seed_day": seed_day,
            "from_day": from_day,
            "to_day": end,
            "last_affected": end,
        }
        return sites.select("site", "first_change", *alias_columns(bounds))

    def _with_implied_readings(self, stored_df: DataFrame) -> DataFrame:
        """Add a synthetic row for each sensor's last reading before the seed day. Stored rows get ``implied`` = 0."""
        n_inferred = F.when(
            F.col("obs_date") == F.col("seed_day"), len(self._implied)
        ).otherwise(0)
        inferred_index = F.col("implied")
        day = F.when(F.col("implied") == 0, F.col("obs_date"))
        values = {
            sensor: F.when(inferred_index == 0, F.col(sensor))
            for sensor in self.layout.sensors
        }
        for sensor_index, (sensor, (reading_date, reading)) in enumerate(
            self._implied.items(), start=1
        ):
            day, values[sensor] = day.when(
                inferred_index == sensor_index, reading_date
            ), values[sensor].when(inferred_index == sensor_index, reading)
        exploded_df = stored_df.withColumn(
            "implied", F.explode(F.sequence(F.lit(0), n_inferred))
        )
        return exploded_df.withColumns(values | {"obs_date": day}).where(
            "implied = 0 OR obs_date < seed_day"
        )

    def _index_days(self, site_days: DataFrame) -> None:
        if self.index.exists():
            site_days = site_days.union(
                self.index.read(semi_join_filter(site_days, "site")).select(
                    "site", F.explode("last_days")
                )
            )
        last_day_per_bin = site_days.groupBy("site", self._stretch()).agg(
            F.max("obs_date").alias("last_day")
        )
        self.index.upsert(
            last_day_per_bin.groupBy("site").agg(
                F.collect_list("last_day").alias("last_days")
            )
        )

    def _stretch(self, date_column: str = "obs_date") -> Column:
        """Return the time bin of a date. Bins are at least as long as the longest rolling-window lookback."""
        return F.floor(F.unix_date(date_column) / self.stretch_days)

    def _partition_of(self, day: Column) -> dict[str, Column]:
        return {
            f"period_of_{self.period_days}": F.floor(
                F.unix_date(day) / self.period_days
            ),
            f"bucket_of_{self.site_buckets}": F.pmod(
                F.xxhash64("site"), F.lit(self.site_buckets)
            ),
        }

    def _partitions_within(self, date_ranges: DataFrame) -> Column:
        """Build a partition pruning filter for the date ranges. Collects at most periods * buckets partition IDs."""
        (first_period, bucket), (last_period, _) = (
            self._partition_of(F.col(bound)).values()
            for bound in ("from_day", "to_day")
        )
        partitions = date_ranges.select(
            F.explode(F.sequence(first_period, last_period)).alias("period"),
            bucket.alias("bucket"),
        )
        partition_ids = partitions.agg(
            F.collect_set(F.col("period") * self.site_buckets + F.col("bucket"))
        ).first()[0]
        period, bucket = map(F.col, self._partition_of(F.col("obs_date")))
        return (period * self.site_buckets + bucket).isin(partition_ids)
