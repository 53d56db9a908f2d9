"""Score raw panel rows with a model bundle, using the same feature code as training."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError, require_choice
from gapcast.functions.times import calendar_parts
from gapcast.layout import COORDINATE_COLUMNS, ROW_COLUMNS, PanelLayout
from gapcast.models.bundle import ModelBundle
from gapcast.operators.ensembles import STRATEGIES
from gapcast.operators.evaluation import all_predictions_finite, prediction_column_names
from gapcast.operators.features import lookback_days, with_features
from gapcast.operators.panel import (
    coverage_status,
    deduplicate_site_days,
    is_gap,
    get_latest_days,
)
from gapcast.session import materialize
from gapcast.sources.bundles import BundleInput
from gapcast.sources.csv_files import write_csv
from gapcast.sources.files import Location
from gapcast.sources.sinks import observed
from gapcast.sources.versions import PanelInput


@dataclass(frozen=True)
class ScoringSettings:
    """``mode`` selects each site's ``latest`` day, days from ``start_date`` (``from_date``), ``gaps``, or ``all`` days.

    Without ``output_path``, predictions are returned but not written. ``extra_features`` are included in the
    output even if no model uses them. ``keep_outputs`` adds the best fold's raw outputs, before the inverse transform.
    """

    bundle: BundleInput
    input: PanelInput
    mode: str = "latest"
    start_date: str | None = None
    strategy: str = "best_overall"
    output_path: str | None = None
    keep_model_inputs: bool = True
    extra_features: tuple[str, ...] = ()
    keep_outputs: bool = False

    def __post_init__(self) -> None:
        require_choice("mode", self.mode, ("latest", "from_date", "gaps", "all"))
        require_choice("strategy", self.strategy, STRATEGIES)
        if (self.mode == "from_date") != (self.start is not None):
            raise SettingsError(
                "start_date belongs to mode 'from_date', and that mode needs it"
            )

    @property
    def start(self) -> date | None:
        try:
            return (
                None
                if self.start_date is None
                else date.fromisoformat(str(self.start_date))
            )
        except ValueError as error:
            raise SettingsError(
                f"start_date {self.start_date!r} is no ISO date"
            ) from error


def latest_rows(
    panel: DataFrame, features: Sequence[str], layout: PanelLayout
) -> DataFrame:
    """Compute ``features`` for each named site's latest day. Rows outside the lookback window are dropped first."""
    deduplicated_df = deduplicate_site_days(panel, layout)
    lookback = lookback_days(features, layout)
    recent_df = (
        deduplicated_df
        if lookback is None
        else get_latest_days(deduplicated_df, lookback + 1)
    )
    return get_latest_days(with_features(recent_df, features, layout))


def build_features_from_date(
    panel: DataFrame, start_date: date, features: Sequence[str], layout: PanelLayout
) -> DataFrame:
    """Compute ``features`` for days on or after ``start_date``. Rows before the lookback window are not read."""
    lookback = lookback_days(features, layout)
    recent_df = (
        panel
        if lookback is None
        else panel.where(F.col("obs_date") >= start_date - timedelta(days=lookback))
    )
    return with_features(
        deduplicate_site_days(recent_df, layout), features, layout
    ).where(F.col("obs_date") >= start_date)


def all_rows(
    panel: DataFrame, features: Sequence[str], layout: PanelLayout
) -> DataFrame:
    return with_features(deduplicate_site_days(panel, layout), features, layout)


def gap_rows(
    panel: DataFrame, features: Sequence[str], layout: PanelLayout
) -> DataFrame:
    return all_rows(panel, features, layout).where(is_gap(layout))


def metadata_columns(df: DataFrame, layout: PanelLayout) -> list[str]:
    """Return the metadata columns present in ``df`` that identify a prediction's source row."""
    available_columns = df.columns
    return [
        n
        for n in (
            *ROW_COLUMNS,
            *COORDINATE_COLUMNS,
            *layout.gap_sensors,
            *calendar_parts("obs_date"),
        )
        if n in available_columns
    ]


def validate_predictions(
    predicted: DataFrame, targets: Sequence[str], should_validate: Column | None = None
) -> DataFrame:
    """Materialize predictions and fail on non-finite values, checking only ``should_validate`` rows if given."""
    is_invalid = ~all_predictions_finite(targets) & (
        F.lit(True) if should_validate is None else should_validate
    )
    observed_df, observation = observed(predicted, n_faulty=F.count_if(is_invalid))
    materialized_df = materialize(observed_df)
    _raise_if_non_finite(observation.get["n_faulty"])
    return materialized_df


@contextmanager
def holding_checked_predictions(
    predicted: DataFrame, targets: Sequence[str]
) -> Iterator[DataFrame]:
    """Context manager variant of ``validate_predictions`` that uses a columnar cache on executor disks."""
    cached_df = predicted.persist(StorageLevel.DISK_ONLY)
    try:
        _raise_if_non_finite(cached_df.where(~all_predictions_finite(targets)).count())
        yield cached_df
    finally:
        cached_df.unpersist()


def _raise_if_non_finite(n_non_finite: int) -> None:
    if n_non_finite:
        raise DataError(f"{n_non_finite} rows have predictions that are not finite")


def score_panel(
    spark: SparkSession, settings: ScoringSettings, compare_with: Sequence[str] = ()
) -> DataFrame:
    """Return the selected rows' metadata, model inputs and predictions. ``fold`` is set if a single fold was used.

    Rows missing the reference value for a log change are quarantined alongside the output. If ``compare_with``
    lists additional strategies, each row appears once per ``strategy``, but its features are computed only once.
    """
    output = settings.output_path and Location(spark, settings.output_path)
    if output:
        output.require_new()
    bundle = settings.bundle.load(spark)
    source = settings.input.locate(spark)
    layout = bundle.layout
    panel = settings.input.read(source, bundle.layout)
    features = [*bundle.inputs, *settings.extra_features]
    if settings.start:
        features_df = build_features_from_date(panel, settings.start, features, layout)
    else:
        features_df = {"latest": latest_rows, "gaps": gap_rows, "all": all_rows}[
            settings.mode
        ](panel, features, layout)

    features_df = features_df.withColumns(calendar_parts("obs_date"))
    extra_columns = features if settings.keep_model_inputs else settings.extra_features
    if settings.keep_outputs:
        features_df = bundle.with_best_outputs(features_df)
        extra_columns = [
            *extra_columns,
            *(f"{target}_output" for target in layout.targets),
        ]
    output_columns = dict.fromkeys(
        [
            *(["strategy"] if compare_with else []),
            *metadata_columns(features_df, layout),
            *extra_columns,
        ]
    )
    strategies = list(dict.fromkeys([settings.strategy, *compare_with]))
    scored_df = bundle.score_each(features_df, strategies).select(
        *output_columns,
        F.when(
            F.col("strategy") == "best_overall", bundle.selection.best_overall
        ).alias("fold"),
        *prediction_column_names(layout.targets),
        F.when(~bundle.transform.has_references(), "bad_reference").alias("reason"),
    )
    is_valid = F.col("reason").isNull()
    scored_df = validate_predictions(scored_df, layout.targets, is_valid)
    if settings.start and scored_df.isEmpty():
        raise DataError(f"{source} has no rows on or after {settings.start}")

    predictions = scored_df.where(is_valid).drop("reason")
    if output:
        with output.drafted() as staging:
            write_csv(predictions, staging / "predictions")
            if bundle.transform.references:
                scored_df.where(~is_valid).select(
                    *output_columns, "reason"
                ).write.parquet((staging / "quarantine").path)
            weights = bundle.weights(settings.strategy)
            resolved = {
                "input_path": source.qualified,
                "model_inputs": bundle.inputs,
                "fold_weights": weights,
            }
            if compare_with:
                resolved["compared_weights"] = {
                    strategy: bundle.weights(strategy) for strategy in compare_with
                }
            (staging / "settings.json").write_record(
                asdict(settings) | {"resolved": resolved}
            )
    return predictions


def fill_gaps(
    panel: DataFrame, bundle: ModelBundle, strategy: str = "best_overall"
) -> DataFrame:
    """Return each current row's gap sensors as ``<sensor>_filled``, imputing gap days with a nowcast.

    Most days are gaps, so all rows are scored in one pass and actual readings then take precedence.
    """
    layout = bundle.layout
    scored_df = bundle.score(
        with_features(deduplicate_site_days(panel, layout), bundle.inputs, layout),
        strategy,
    )
    is_imputed = is_gap(layout) & bundle.transform.has_references()
    return scored_df.select(
        *ROW_COLUMNS,
        F.when(is_imputed, "model").otherwise(coverage_status(layout)).alias("origin"),
        *(
            F.when(is_imputed, F.col(f"{target}_pred"))
            .otherwise(F.col(sensor))
            .alias(f"{sensor}_filled")
            for target, sensor in layout.sensor_of_target.items()
        ),
    )
