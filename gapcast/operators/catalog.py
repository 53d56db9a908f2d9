"""Consistency checks for the catalog: the dataset version registry, version folders and training runs.

``registry_df`` has one row per registered version, ``folders_df`` one row per version folder with its
``file_list``, and ``runs_df`` one row per training run. ``dataset_path`` is a unique key in the first two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import (
    all_of,
    any_of,
    with_pushdown_barrier,
    first_match,
    alias_columns,
)
from gapcast.functions.names import clean_name_column
from gapcast.layout import PanelLayout
from gapcast.operators.folds import FINAL_TEST, FOLD_SPLITS
from gapcast.operators.skew import join_by_group

# Metadata files for dataset versions and training runs, and their schema version.
SETTINGS_FILE = "config.yml"
COLUMNS_FILE = "feature_schema.yml"
METADATA_FILE = "metadata.yml"
LINEAGE_FILE = "provenance.yml"
RUN_SUMMARY_FILE = "run_summary.json"
MODEL_IO_FILE = "model_io_schema.yml"
SELECTION_FILE = "model_selection.yml"
SCHEMA_VERSION = 1

DATA_EXTENSIONS = (".parquet", ".csv")
_VERSION_KEY = ["base_key", "version_id"]


def contains_files(*names: str) -> Column:
    return all_of(F.array_contains("file_list", name) for name in names)


def _is_data_file(name: Column) -> Column:
    return any_of(name.endswith(extension) for extension in DATA_EXTENSIONS)


def compare_versions(registry_df: DataFrame, folders_df: DataFrame) -> DataFrame:
    """Reconcile registered and stored versions for each dataset, listing only the mismatches."""
    is_registered = F.col("is_registered")
    is_stored = F.col("is_stored")
    versions_df = (
        registry_df.select(*_VERSION_KEY, F.lit(True).alias("is_registered"))
        .unionByName(
            folders_df.select(*_VERSION_KEY, F.lit(False).alias("is_registered"))
        )
        .groupBy(*_VERSION_KEY)
        .agg(
            F.bool_or(is_registered).alias("is_registered"),
            F.bool_or(~is_registered).alias("is_stored"),
        )
    )
    return versions_df.groupBy("base_key").agg(
        F.count_if(is_registered).alias("n_registered"),
        F.count_if(is_stored).alias("n_stored"),
        F.sort_array(F.collect_list(F.when(~is_stored, F.col("version_id")))).alias(
            "missing_folders"
        ),
        F.sort_array(F.collect_list(F.when(~is_registered, F.col("version_id")))).alias(
            "unregistered"
        ),
        F.bool_and(is_registered & is_stored).alias("is_consistent"),
    )


def find_unregistered_folders(
    registry_df: DataFrame, folders_df: DataFrame
) -> DataFrame:
    """Build registry entries for unregistered folders, with a ``reason`` if a folder is incomplete."""
    unregistered_df = folders_df.join(registry_df, "dataset_path", "left_anti").join(
        registry_df, _VERSION_KEY, "left_anti"
    )
    error_conditions = {
        "no_settings": ~contains_files(SETTINGS_FILE),
        "no_column_list": ~contains_files(COLUMNS_FILE),
        "no_data_file": ~F.exists("file_list", _is_data_file),
    }
    return unregistered_df.select(
        "dataset_path",
        *_VERSION_KEY,
        F.lit(None).cast("string").alias("description"),
        F.col("written_at").alias("created_at"),
        first_match(error_conditions).alias("reason"),
    )


def get_latest_versions(registry_df: DataFrame, folders_df: DataFrame) -> DataFrame:
    """Return each dataset's latest version and its single data file, never falling back to an older version."""
    latest_df = (
        registry_df.groupBy("base_key")
        .agg(
            F.count("*").alias("n_versions"),
            F.max(F.struct("created_at", "version_id", "dataset_path")).alias("new"),
        )
        .select("base_key", "n_versions", "new.version_id", "new.dataset_path")
    )
    data_files = F.array_distinct(
        F.filter("file_list", lambda name: ~name.contains("/") & _is_data_file(name))
    )
    error_conditions = {
        "missing_folder": F.col("files").isNull(),
        "no_data_file": F.array_size("files") == 0,
        "ambiguous": F.array_size("files") > 1,
    }
    data_file = F.when(
        F.array_size("files") == 1, F.concat_ws("/", "dataset_path", "files")
    )
    return latest_df.join(
        folders_df.select("dataset_path", data_files.alias("files")),
        "dataset_path",
        "left",
    ).select(
        *latest_df.columns,
        first_match(error_conditions, "ok").alias("status"),
        data_file.alias("data_file"),
    )


def find_duplicate_configs(folders_df: DataFrame) -> DataFrame:
    """For each version, count the versions with the same stage, input and config, and identify the earliest."""
    build_keys = ["stage", "input_path", "digest"]
    hashed_df = folders_df.withColumns(
        {
            "digest": F.sha2("config_json", 256),
            "config_hash": F.substring(F.sha1("config_json"), 1, 8),
        }
    )
    config_groups_df = (
        hashed_df.where(F.col("config_json").isNotNull())
        .groupBy(*build_keys)
        .agg(
            F.count("*").alias("n_twins"),
            F.min(F.struct("written_at", "dataset_path")).alias("first"),
        )
    )
    return join_by_group(hashed_df, config_groups_df, build_keys, "left").select(
        "dataset_path",
        "config_hash",
        F.coalesce("n_twins", F.lit(1)).alias("n_twins"),
        F.coalesce("first.dataset_path", "dataset_path").alias("original_path"),
    )


def run_dataset_status(
    runs_df: DataFrame, folders_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Report whether each run's dataset is still stored, is registered and has all files for every fold."""

    def get_split_stems(fold: Column, splits=FOLD_SPLITS) -> Column:
        return F.array(
            *(
                F.concat(fold, F.lit(f"/{split}_{part}"))
                for split in splits
                for part in "Xy"
            )
        )

    def find_missing(stems: Column, extension: str) -> Column:
        return F.filter(
            stems,
            lambda stem: ~F.array_contains(
                "file_list", F.concat(stem, F.lit(extension))
            ),
        )

    fold_paths = F.filter(
        "file_list", lambda name: name.startswith("fold_") & name.contains("/")
    )
    folds = F.sort_array(
        F.array_distinct(
            F.transform(fold_paths, lambda name: F.substring_index(name, "/", 1))
        )
    )
    fold_stems = F.flatten(F.transform("folds", lambda fold: get_split_stems(fold)))
    required_stems = F.concat(fold_stems, get_split_stems(F.lit(FINAL_TEST), ["test"]))
    inventory_df = (
        folders_df.withColumn("folds", folds)
        .withColumn("not_parquet", find_missing(required_stems, ".parquet"))
        .withColumn(
            "n_missing_files", F.size(find_missing(F.col("not_parquet"), ".csv"))
        )
        .withColumn("n_csv_files", F.size("not_parquet") - F.col("n_missing_files"))
        .join(
            registry_df.select("dataset_path", F.lit(True).alias("is_registered")),
            "dataset_path",
            "left",
        )
        .select(
            "dataset_path", "is_registered", "folds", "n_missing_files", "n_csv_files"
        )
    )
    error_conditions = {
        "not_stored": F.col("folds").isNull(),
        "not_registered": F.col("is_registered").isNull(),
        "no_folds": F.array_size("folds") == 0,
        "missing_files": F.col("n_missing_files") > 0,
    }
    return join_by_group(
        runs_df.select("run_id", "dataset_path"), inventory_df, ["dataset_path"], "left"
    ).select(
        "run_id",
        first_match(error_conditions, "ok").alias("status"),
        "folds",
        "n_missing_files",
        "n_csv_files",
    )


def expected_inputs(layout: PanelLayout) -> Column:
    """Build the equivalent of ``FeatureSelection.inputs`` from the feature config columns of a runs table."""

    def get_window_suffixes(days: Column) -> Column:
        return F.transform(
            "rolling_statistics",
            lambda statistic: F.concat_ws("_", statistic, days.cast("string")),
        )

    def get_rolling_features(sensor: Column) -> Column:
        suffixes = F.flatten(F.transform("rolling_windows", get_window_suffixes))
        return F.transform(suffixes, lambda suffix: F.concat_ws("_", sensor, suffix))

    included_features = F.concat(
        F.transform("include_features", clean_name_column),
        F.lit(list(layout.other_sensors)),
        F.flatten(F.transform(F.lit(list(layout.sensors)), get_rolling_features)),
    )
    return F.array_except(
        included_features, F.transform("exclude_features", clean_name_column)
    )


def model_input_report(runs_df: DataFrame, layout: PanelLayout) -> DataFrame:
    """Report whether the input columns of every model in a run exactly match the run's feature config."""
    inputs = F.col("models.input_columns")
    counts = {
        "n_models": F.size(inputs),
        "n_empty": F.size(F.filter(inputs, lambda columns: F.size(columns) == 0)),
        "n_variants": F.size(F.array_distinct(inputs)),
        "n_unexpected": F.size(
            F.filter(inputs, lambda columns: columns != F.col("expected"))
        ),
    }
    report_df = runs_df.withColumn(
        "expected", with_pushdown_barrier(expected_inputs(layout))
    ).select("run_id", *alias_columns(counts))
    is_consistent = (
        (F.col("n_models") > 0) & (F.col("n_empty") == 0) & (F.col("n_unexpected") == 0)
    )
    return report_df.withColumn("is_consistent", is_consistent)
