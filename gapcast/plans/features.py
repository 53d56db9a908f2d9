"""Publish a model-ready dataset with all candidate features for the gap days, split into year folds."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from gapcast.errors import require_columns
from gapcast.functions.names import clean_name
from gapcast.functions.numbers import finite_or_null, is_malformed_number, parse_number
from gapcast.functions.times import calendar_parts
from gapcast.layout import PanelLayout
from gapcast.operators.features import (
    SEASONAL_FEATURES,
    RollingSettings,
    history_feature_names,
    with_features,
)
from gapcast.operators.folds import FINAL_TEST_YEAR, YearFolds
from gapcast.operators.panel import (
    coverage_status,
    deduplicate_site_days,
    has_valid_targets,
    is_gap,
    is_sample,
    get_rejected_rows,
)
from gapcast.sources.feature_dataset import SAMPLES, FeatureDataset
from gapcast.sources.fold_files import FoldFiles
from gapcast.sources.panel import panel_types
from gapcast.sources.sinks import observed, write_report
from gapcast.sources.versions import DatasetOutput, PanelInput, write_version_metadata

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for the feature engineering job.

    If ``gaps_only`` is false, days on which the gap instrument reported are also included as samples.
    ``export_folds`` also writes each fold's splits to separate files, which copies each sample once per fold.
    """

    input: PanelInput
    output: DatasetOutput
    layout: PanelLayout = field(default_factory=PanelLayout)
    rolling: RollingSettings = field(default_factory=RollingSettings)
    final_test_year: int = FINAL_TEST_YEAR
    gaps_only: bool = True
    export_folds: bool = False

    def is_wanted(self) -> Column:
        return is_gap(self.layout) if self.gaps_only else F.lit(True)


def candidate_features(layout: PanelLayout, rolling: RollingSettings) -> list[str]:
    """Return the features stored in every dataset, from which experiments select their inputs."""
    return [
        *layout.other_sensors,
        *history_feature_names(layout, rolling),
        *SEASONAL_FEATURES,
    ]


def extra_features(
    panel: DataFrame, layout: PanelLayout, keys: Sequence[str] = ()
) -> list[str]:
    """Return the panel's numeric columns, excluding layout, calendar and key columns.

    A string column counts as numeric if it contains at least one number and no malformed values, as with CSV input.
    """
    reserved_columns = {
        *panel_types(layout),
        *calendar_parts("obs_date"),
        *map(clean_name, keys),
    }
    extra_columns = [
        column for column in panel.schema if column.name not in reserved_columns
    ]
    numeric_flags = {
        column.name: isinstance(column.dataType, NumericType)
        for column in extra_columns
    }
    if string_columns := [
        column.name
        for column in extra_columns
        if isinstance(column.dataType, StringType)
    ]:
        checks = (
            (F.count(parse_number(name)) > 0) & ~F.bool_or(is_malformed_number(name))
            for name in string_columns
        )
        numeric_flags.update(zip(string_columns, panel.agg(*checks).first()))
    return [name for name, is_numeric in numeric_flags.items() if is_numeric]


def build_training_samples(
    panel: DataFrame, features: Sequence[str], layout: PanelLayout
) -> DataFrame:
    """Deduplicate a raw panel, compute ``features`` over all days, and return the labelled gap days."""
    require_columns(panel.columns, layout.targets, "the panel")
    return with_features(deduplicate_site_days(panel, layout), features, layout).where(
        is_sample(layout)
    )


def publish_features(spark: SparkSession, settings: FeatureSettings) -> FeatureDataset:
    """Write and register a feature dataset split into year folds, along with its quarantined rows.

    Any additional numeric column in the panel also becomes a candidate feature.
    """
    source = settings.input.locate(spark)
    output = settings.output
    layout = settings.layout
    panel = settings.input.read(source, layout)
    require_columns(panel.columns, layout.targets, f"the panel at {source}")

    extra_columns = extra_features(
        panel, layout, [settings.input.date_column, settings.input.site_column]
    )
    panel = panel.withColumns(
        {name: finite_or_null(F.col(name).try_cast("double")) for name in extra_columns}
    )
    gap_sensors = () if settings.gaps_only else layout.gap_sensors
    features = list(
        dict.fromkeys(
            [
                *gap_sensors,
                *candidate_features(layout, settings.rolling),
                *extra_columns,
            ]
        )
    )
    is_valid_sample = settings.is_wanted() & has_valid_targets(layout)
    site_days, day_metrics = observed(
        with_features(deduplicate_site_days(panel, layout), features, layout),
        n_days=F.count("*"),
        n_incomplete=F.count_if(coverage_status(layout) == "incomplete"),
        n_samples=F.count_if(is_valid_sample),
        sample_years=F.sort_array(
            F.collect_set(F.when(is_valid_sample, F.year("obs_date")))
        ),
    )
    samples = site_days.where(is_valid_sample).withColumns(calendar_parts("obs_date"))
    rejected, quarantine_metrics = observed(
        get_rejected_rows(panel, layout, settings.is_wanted()),
        n_quarantined=F.count("*"),
    )

    with output.store(spark).publishing(
        output.label, asdict(settings), output.description
    ) as version:
        samples.write.parquet((version / SAMPLES).path, partitionBy="obs_year")
        year_folds = YearFolds.over(
            day_metrics.get["sample_years"], settings.final_test_year
        )
        rejected.write.parquet((version / QUARANTINE).path)
        dataset = FeatureDataset(
            version, layout, settings.rolling, year_folds, tuple(features)
        )
        dataset.save_metadata()
        if settings.export_folds:
            FoldFiles(version).add(
                dataset.samples(), features, layout.targets, year_folds
            )
        write_report(version, day_metrics.get | quarantine_metrics.get)
        write_version_metadata(
            version,
            "feature_engineering",
            samples.schema,
            [settings.input.lineage(source)],
        )
    return dataset
