"""Model persistence: model files, packaged bundle folders, and model tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import DataError, require_columns
from gapcast.functions.names import clean_name
from gapcast.layout import PanelLayout
from gapcast.models.bundle import ModelBundle, Selection, require_target_models
from gapcast.models.learner import FoldResult, ModelSettings
from gapcast.models.predict import ModelSet, check_broadcast_size
from gapcast.models.trees import TreeModel
from gapcast.operators.catalog import SELECTION_FILE
from gapcast.operators.targets import TOTAL_OUTPUT, TargetSettings, TargetTransform
from gapcast.settings import from_mapping
from gapcast.sources.files import Location

MANIFEST_FILE = "manifest.json"

_TABLE_COLUMNS = (
    "fold",
    "target_name",
    "model_output",
    "val_rmse",
    "input_columns",
    "base_score",
    "nodes",
)


@dataclass(frozen=True)
class SavedModels:
    """One fold's models, with the target transform and layout needed to score a panel."""

    models: ModelSet
    transform: TargetTransform
    layout: PanelLayout


def save_models(
    folder: Location, fold: FoldResult, settings: ModelSettings, layout: PanelLayout
) -> dict[str, str]:
    """Write one file in multi-target mode, otherwise one per target. Return the file names by model name."""
    models = fold.models
    transform = settings.targets.transform(layout.targets)
    groups = (
        {"all_targets": layout.targets}
        if settings.mode == "multi_target"
        else {t: (t,) for t in models}
    )
    files = {name: f"model_{clean_name(name)}.json" for name in groups}
    for name, targets in groups.items():
        records = [
            {"target_name": target, "model_output": transform.output_name(target)}
            | {"params": fold.fits[target]["params"], **models[target].to_record()}
            for target in targets
        ]
        payload = {
            "layout": asdict(layout),
            "transform": asdict(settings.targets),
            "models": records,
        }
        (folder / files[name]).write_bytes(
            json.dumps(payload, separators=(",", ":")).encode()
        )
    return files


def load_models(
    files: Iterable[Location], transform_override: Mapping | None = None
) -> SavedModels:
    """Load one fold's models, using their saved target transform unless ``transform_override`` is given."""
    payloads = [file.read_record() for file in files]
    layout = from_mapping(PanelLayout, payloads[0]["layout"])
    transform = from_mapping(
        TargetSettings, transform_override or payloads[0]["transform"]
    ).transform(layout.targets)
    records = [record for payload in payloads for record in payload["models"]]
    _validate_outputs(records, transform)
    return SavedModels(
        {r["target_name"]: TreeModel.from_record(r) for r in records}, transform, layout
    )


def _validate_outputs(records: Sequence[Mapping], transform: TargetTransform) -> None:
    outputs = {(record["target_name"], record["model_output"]) for record in records}
    if unexpected := sorted(
        output for target, output in outputs if output != transform.output_name(target)
    ):
        raise DataError(
            f"Model outputs that do not belong to the target transform: {unexpected}"
        )


def read_bundle_folder(folder: Location) -> ModelBundle:
    """Load a model bundle from a folder written by the packaging job."""
    manifest = (folder / MANIFEST_FILE).read_record()
    files_by_fold = defaultdict(list)
    for fold, name in sorted(
        {(entry["fold"], entry["file"]) for entry in manifest.get("models", [])}
    ):
        files_by_fold[fold].append(folder / name)
    loaded = {
        fold: load_models(files, manifest.get("target_transform"))
        for fold, files in files_by_fold.items()
    }
    models = {fold: saved_models.models for fold, saved_models in loaded.items()}
    require_target_models(models, ())
    selection = from_mapping(
        Selection, (folder / SELECTION_FILE).read_record()["selection"]
    )
    first_fold = next(iter(loaded.values()))
    return ModelBundle(models, first_fold.transform, selection, first_fold.layout)


def read_bundle_table(
    models_df: DataFrame, name: str, layout: PanelLayout
) -> ModelBundle:
    """Load the bundle ``name`` from a table with one row per bundle, fold and target.

    The target transform is inferred from the output names. Folds are ranked and weighted by ``val_rmse``.
    """
    require_columns(
        models_df.columns, ("bundle", *_TABLE_COLUMNS), "the table of models"
    )
    bundle_df = models_df.where(F.col("bundle") == name).select(*_TABLE_COLUMNS)
    check_broadcast_size(bundle_df.agg(F.sum(F.size("nodes"))).first()[0] or 0)
    records = sorted(bundle_df.toArrow().to_pylist(), key=lambda record: record["fold"])

    models = defaultdict(dict)
    errors = defaultdict(dict)
    for record in records:
        models[record["fold"]][record["target_name"]] = TreeModel.from_record(record)
        errors[record["fold"]][record["target_name"]] = record["val_rmse"]
    require_target_models(models, layout.targets)

    transform = _infer_target_settings(records, layout).transform(layout.targets)
    _validate_outputs(records, transform)
    return ModelBundle(
        dict(models), transform, Selection.from_errors(errors, layout.targets), layout
    )


def _infer_target_settings(
    records: Sequence[Mapping], layout: PanelLayout
) -> TargetSettings:
    target_by_output = {
        record["model_output"]: record["target_name"] for record in records
    }
    delta_targets = [
        target
        for output, target in target_by_output.items()
        if output == f"{target}_log_delta"
    ]
    if delta_targets:
        return TargetSettings.change_from_last_reading(layout, delta_targets)
    return TargetSettings(remainder=target_by_output.get(TOTAL_OUTPUT))


@dataclass(frozen=True)
class BundleInput:
    """A bundle source: a packaged folder or, if ``name`` is set, a Parquet model table for the given ``layout``."""

    path: str
    name: str | None = None
    layout: PanelLayout = field(default_factory=PanelLayout)

    def load(self, spark: SparkSession) -> ModelBundle:
        if self.name is None:
            return read_bundle_folder(Location(spark, self.path))
        return read_bundle_table(spark.read.parquet(self.path), self.name, self.layout)
