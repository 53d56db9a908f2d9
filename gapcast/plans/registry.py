"""Update a registry table from the dataset folders in storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.operators.catalog import find_unregistered_folders
from gapcast.session import materialize
from gapcast.sources.files import Location
from gapcast.sources.sinks import observed, write_report

_REGISTRY_COLUMNS = (
    "dataset_path",
    "base_key",
    "version_id",
    "description",
    "created_at",
)


def register_completed_folders(
    registry: DataFrame, folders: DataFrame, output: Location
) -> DataFrame:
    """Write the registry plus completed unregistered folders, flagged ``added``. List incomplete ones separately.

    The output is published atomically, and the input registry is not modified.
    """
    output.require_new()
    is_complete = F.col("reason").isNull()
    candidates, observation = observed(
        find_unregistered_folders(registry, folders),
        n_added=F.count_if(is_complete),
        n_unfinished=F.count("reason"),
    )
    candidates = materialize(candidates)
    merged_df = registry.select(*_REGISTRY_COLUMNS, F.lit(False).alias("added")).union(
        candidates.where(is_complete).select(*_REGISTRY_COLUMNS, F.lit(True))
    )
    with output.drafted() as staging:
        merged_df.write.parquet((staging / "registry").path)
        candidates.where(~is_complete).select("dataset_path", "reason").write.parquet(
            (staging / "unfinished").path
        )
        write_report(staging, observation.get)
    return output.spark.read.schema(merged_df.schema).parquet(
        (output / "registry").path
    )
