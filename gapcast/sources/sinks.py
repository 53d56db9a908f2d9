"""Writers for job results. Existing output is never overwritten."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gapcast.sources.files import Location

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """Accepted rows, and quarantined rows with their rejection ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame


def write_table(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    df.write.partitionBy(*partition_by).parquet(target.path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(target.path).select(*df.columns)
    )


def write_with_quarantine(df: DataFrame, target: Location) -> QuarantineResult:
    """Write accepted rows (null ``reason``) and quarantined rows to separate partitions in a single pass."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    observed_df, observation = observed(
        df, n_rows=F.count("*"), n_quarantined=F.count("reason")
    )
    written_df = write_table(
        observed_df.withColumn("outcome", outcome), target, ["outcome"]
    )
    write_report(target, observation.get)
    return QuarantineResult(
        written_df.where(F.col("outcome") == "accepted").drop("outcome", "reason"),
        written_df.where(F.col("outcome") == "quarantined").drop("outcome"),
    )


def write_grouped_json(
    df: DataFrame, keys: Sequence[str], array_field: str, target: Location
) -> None:
    """Write one JSON line per key, nesting its rows in ``array_field``. Expects small groups, e.g. a row per fold."""
    details = F.struct(*(column for column in df.columns if column not in keys))
    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(details)).alias(array_field)
    )
    grouped_df.write.json(target.path, ignoreNullFields=False)


def observed(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach ``aggregates`` as observed metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        observation,
    )


def write_report(folder: Location, metrics: Mapping[str, Any]) -> None:
    """Log a job's figures and keep them beside its output as ``_report.json``."""
    log.info("%s: %s", folder, dict(metrics))
    (folder / "_report.json").write_record(dict(metrics))
