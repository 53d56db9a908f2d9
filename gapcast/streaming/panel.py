"""Streaming jobs over panel rows: rolling features, latest readings per site, and nowcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.errors import require_choice, require_columns
from gapcast.functions.columns import lookup, stack_rows
from gapcast.layout import ROW_COLUMNS, SITE_DAY_KEY, PanelLayout
from gapcast.models.bundle import ModelBundle
from gapcast.operators.ensembles import STRATEGIES
from gapcast.operators.evaluation import prediction_column_names
from gapcast.operators.features import lookback_days, require_derivable
from gapcast.operators.panel import deduplicate_site_days, get_latest_days
from gapcast.operators.skew import join_by_group
from gapcast.plans.maintenance import DAY_KEY, StoredFeatures
from gapcast.plans.scoring import latest_rows
from gapcast.session import materialize
from gapcast.sources.files import Location
from gapcast.sources.keyed_table import KeyedTable, semi_join_filter
from gapcast.sources.sinks import observed
from gapcast.streaming.job import StreamingJob


class RollingFeatures(StreamingJob):
    """Maintains the same features as in training, recomputing the days affected by late or corrected rows."""

    def __init__(
        self, location: Location, features: Sequence[str], layout: PanelLayout
    ) -> None:
        super().__init__(location)
        self.store = StoredFeatures(location / "features", features, layout)

    def apply(self, batch_df: DataFrame) -> None:
        self.store.update(batch_df)

    def read(self) -> DataFrame:
        return self.store.read()


class SiteState(StreamingJob):
    """Tracks the latest reading and its staleness for each site and sensor.

    Each batch is merged with the stored state. A site's history is scanned for the previous reading
    only when a correction sets its latest reading to null.
    """

    def __init__(self, location: Location, layout: PanelLayout) -> None:
        super().__init__(location)
        self.layout = layout
        self.history = KeyedTable(location / "history", DAY_KEY, version="row_id")
        self.state = KeyedTable(location / "state", ["site", "sensor"])

    def _readings(self, panel_df: DataFrame) -> DataFrame:
        return panel_df.select(
            *SITE_DAY_KEY,
            stack_rows(
                "sensor", {name: {"reading": name} for name in self.layout.sensors}
            )
        )

    def _summarised(self, readings_df: DataFrame) -> DataFrame:
        reading_date = F.when(F.col("reading").isNotNull(), F.col("obs_date"))
        return readings_df.groupBy("site", "sensor").agg(
            F.max("obs_date").alias("latest_date"),
            F.max(reading_date).alias("last_date"),
            F.max_by("reading", reading_date).alias("last_reading"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = deduplicate_site_days(batch_df, self.layout).select(
            *ROW_COLUMNS, *self.layout.sensors
        )
        updates_df, observation = observed(updates_df, first_day=F.min("obs_date"))
        updates_df = materialize(updates_df)
        self.history.upsert(updates_df)
        affected_df = self.history.read(
            semi_join_filter(updates_df, *SITE_DAY_KEY)
        ).where(F.col("obs_date") >= observation.get["first_day"])
        if not self.state.exists():
            self.state.upsert(self._summarised(self._readings(affected_df)))
            return
        affected_df = materialize(affected_df)
        previous_df = self._earlier_readings(affected_df)
        self.state.upsert(
            self._summarised(self._readings(affected_df).unionByName(previous_df))
        )

    def _earlier_readings(self, affected_df: DataFrame) -> DataFrame:
        """Return the affected sites' readings from other days that could still be the latest."""
        sensors = self.layout.sensors
        null_flags_df = affected_df.select(
            *SITE_DAY_KEY, F.array(*map(F.isnull, sensors)).alias("blank")
        )
        state_df = self.state.read(semi_join_filter(affected_df, "site"))
        state_df = state_df.withColumnsRenamed(
            {"last_date": "obs_date", "last_reading": "reading"}
        )
        is_retracted = F.get(
            "blank",
            lookup("sensor", {name: index for index, name in enumerate(sensors)}),
        )
        state_df, observation = observed(
            join_by_group(state_df, null_flags_df, SITE_DAY_KEY, "left"),
            n_withdrawn=F.count_if(is_retracted),
        )
        state_df = materialize(state_df)

        unchanged_df = state_df.where(F.col("blank").isNull()).select(
            *SITE_DAY_KEY, "sensor", "reading"
        )
        latest_dates_df = state_df.select(
            "site", F.col("latest_date").alias("obs_date"), "sensor"
        )
        readings_df = unchanged_df.unionByName(
            latest_dates_df, allowMissingColumns=True
        )
        if observation.get["n_withdrawn"]:
            history_df = self.history.read(
                semi_join_filter(state_df.where(is_retracted), "site")
            )
            readings_df = readings_df.unionByName(self._readings(history_df))
        return readings_df

    def read(self) -> DataFrame:
        return self.state.read().withColumn(
            "days_since_obs", F.datediff("latest_date", "last_date")
        )


class Nowcast(StreamingJob):
    """Maintains the latest nowcast per site, recomputing it whenever one of its input days changes.

    Each site retains only the lookback window of the bundle's features, so the cost per batch does not
    grow over time. Features with an unbounded lookback come from a stored feature table instead,
    which each batch reads only from its changed days onward.
    """

    def __init__(self, location: Location, bundle: ModelBundle, strategy: str) -> None:
        super().__init__(location)
        require_choice("strategy", strategy, STRATEGIES)
        self.bundle = bundle
        self.strategy = strategy
        self.layout = bundle.layout
        self.lookback = lookback_days(bundle.inputs, self.layout)
        self.recent = KeyedTable(location / "recent_days", ["site"])
        self.history = StoredFeatures(location / "features", bundle.inputs, self.layout)
        self.nowcasts = KeyedTable(location / "nowcasts", ["site"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = stream_df.columns
        required_columns = [*ROW_COLUMNS, *self.layout.sensors]
        require_columns(columns, required_columns, "the stream")
        require_derivable(columns, self.bundle.inputs, self.layout)
        selected_columns = [
            name for name in columns if name in (*required_columns, *self.bundle.inputs)
        ]
        return stream_df.where(F.col("site").isNotNull()).select(*selected_columns)

    def apply(self, batch_df: DataFrame) -> None:
        if self.lookback is None:
            self.history.update(batch_df)
            latest_df = self._without_past_days(
                get_latest_days(self.history.table.last_upserted())
            )
        else:
            latest_df = latest_rows(
                self._merged_recent_days(batch_df), self.bundle.inputs, self.layout
            )
        scored_df = self.bundle.score(latest_df, self.strategy)
        has_references = self.bundle.transform.has_references()
        predictions = [
            F.when(has_references, F.col(name)).alias(name)
            for name in prediction_column_names(self.layout.targets)
        ]
        self.nowcasts.upsert(scored_df.select(*ROW_COLUMNS, *predictions))

    def _without_past_days(self, df: DataFrame) -> DataFrame:
        """Drop rows older than their site's nowcast. A resent old day is rewritten on its own and must not overwrite it."""
        nowcast_dates_df = self.nowcasts.read(
            semi_join_filter(df, "site"), like=df
        ).selectExpr("site", "obs_date AS nowcast_day")
        joined_df = join_by_group(df, nowcast_dates_df, ["site"], "left")
        return joined_df.where("nowcast_day IS NULL OR obs_date >= nowcast_day").drop(
            "nowcast_day"
        )

    def _merged_recent_days(self, batch_df: DataFrame) -> DataFrame:
        recent_df = batch_df
        if self.recent.exists():
            recent_df = recent_df.unionByName(
                self.recent.read(semi_join_filter(batch_df, "site")).select(
                    F.inline("days")
                )
            )
        recent_df = materialize(
            get_latest_days(
                deduplicate_site_days(recent_df, self.layout), self.lookback + 1
            )
        )
        self.recent.upsert(
            recent_df.groupBy("site").agg(
                F.collect_list(F.struct(*recent_df.columns)).alias("days")
            )
        )
        return recent_df

    def read(self) -> DataFrame:
        return self.nowcasts.read()
