"""Queries on the catalog of dataset versions and training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.operators import catalog, lineage
from gapcast.plans.packaging import package_runs
from gapcast.plans.registry import register_completed_folders
from gapcast.queries.defaults import LAYOUT
from gapcast.session import new_work_folder
from gapcast.sources.catalog import RunCatalog
from gapcast.sources.sinks import write_table
from gapcast.sources.tables import load_table


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def registry_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's registered versions with its folders in storage."""
    return catalog.compare_versions(
        *_load_tables(spark, data_dir, "dataset_registry", "dataset_folders")
    )


def resolve_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's latest version and the path of its single data file."""
    return catalog.get_latest_versions(
        *_load_tables(spark, data_dir, "dataset_registry", "dataset_folders")
    )


def register_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with completed but unregistered folders added."""
    tables = _load_tables(spark, data_dir, "dataset_registry", "dataset_folders")
    return register_completed_folders(*tables, new_work_folder(spark, "registry"))


def check_run_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run is reproducible: its dataset must be stored, registered and complete."""
    return catalog.run_dataset_status(
        *_load_tables(
            spark, data_dir, "training_runs", "dataset_folders", "dataset_registry"
        )
    )


def check_model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the input columns of every model in a run match the run's feature settings."""
    return catalog.model_input_report(
        load_table(spark, data_dir, "training_runs"), LAYOUT
    )


def config_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each version's config and identify duplicate builds."""
    return catalog.find_duplicate_configs(
        load_table(spark, data_dir, "dataset_folders")
    )


def lineage_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version's lineage upstream to a raw file or to an input with no recorded lineage."""
    folders, files = _load_tables(spark, data_dir, "dataset_folders", "insitu_files")
    hashes = files.select("file_name", F.sha2("file_text", 256).alias("content_hash"))
    return write_table(
        lineage.trace_lineage(folders, hashes), new_work_folder(spark, "lineage")
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw input, count the downstream versions and runs that a correction would invalidate."""
    return lineage.correction_impact(
        *_load_tables(spark, data_dir, "dataset_folders", "training_runs")
    )


def package_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package each completed run into a bundle and report why the other runs cannot be packaged."""
    runs = RunCatalog(
        *_load_tables(
            spark, data_dir, "training_runs", "validation_scores", "dataset_folders"
        )
    )
    return package_runs(runs, new_work_folder(spark, "bundles")).select(
        "run_id",
        "status",
        "n_folds",
        "bundle_files",
        "n_scores",
        "dataset_version",
        "provenance_available",
    )
