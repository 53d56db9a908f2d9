"""Publish a panel as one dataset version per calendar year. Safe to retry after an interruption at any point."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.operators.catalog import METADATA_FILE
from gapcast.plans.degrade import PANEL_FILE
from gapcast.sources.files import Location
from gapcast.sources.versions import DatasetStore, write_version_metadata


@dataclass(frozen=True)
class YearlyPublisher:
    panel: DataFrame
    store: DatasetStore
    attempt: int = 1

    def _registered(self) -> list[tuple[Location, dict]]:
        folders = (self.store.base / version for version in self.store.versions())
        return [(folder, (folder / METADATA_FILE).read_record()) for folder in folders]

    def pending_years(self) -> list[int]:
        """Clean up after any interrupted attempt, then return the years that are not yet registered."""
        self.store.recover()
        self.store.check_consistent()
        years = self.panel.agg(F.collect_set(F.year("obs_date"))).first()[0]
        return sorted(
            set(years) - {metadata["obs_year"] for _, metadata in self._registered()}
        )

    def write(self, year: int) -> Location:
        """Write one year's rows to a staging folder that is not visible to readers."""
        staging = self.store.begin(
            "all", {"one_version_per": "year", "columns": self.panel.columns}
        )
        year_df = self.panel.where(
            F.col("obs_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        year_df.write.parquet((staging / PANEL_FILE).path)
        (staging / METADATA_FILE).write_record(
            {"obs_year": year, "attempt": self.attempt}
        )
        write_version_metadata(staging, "yearly_extract", year_df.schema, [])
        return staging

    def publish(self, year: int) -> None:
        self.store.commit(self.write(year), f"All rows observed in {year}")

    def run(self) -> None:
        for year in self.pending_years():
            self.publish(year)
        self.store.check_consistent()

    def overview(self) -> DataFrame:
        """Read back each registered version and summarize its contents."""
        reader = self.panel.sparkSession.read.schema(self.panel.schema)

        def add_version_columns(
            df: DataFrame, version_id: str, attempt: int
        ) -> DataFrame:
            return df.withColumns(
                {"version_id": F.lit(version_id), "attempt": F.lit(attempt)}
            )

        version_dfs = (
            add_version_columns(
                reader.parquet((folder / PANEL_FILE).path),
                folder.name,
                metadata["attempt"],
            )
            for folder, metadata in self._registered()
        )
        combined_df = reduce(
            DataFrame.union,
            version_dfs,
            add_version_columns(self.panel.limit(0), "", 0),
        )
        return combined_df.groupBy(
            F.year("obs_date").alias("obs_year"), "version_id"
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site").alias("n_sites"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.max("attempt").alias("attempt"),
        )
