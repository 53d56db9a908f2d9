"""Test the pipeline stages from raw panel to predictions, using a custom panel layout."""

import gzip
import hashlib
import json
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gapcast.errors import DataError
from gapcast.models import predict
from gapcast.operators.catalog import (
    compare_versions,
    model_input_report,
    run_dataset_status,
)
from gapcast.operators.lineage import correction_impact
from gapcast.plans.features import FeatureSettings, publish_features
from gapcast.plans.scoring import (
    ScoringSettings,
    holding_checked_predictions,
    score_panel,
)
from gapcast.sources.files import Location
from tests.builders import make_learnable_panel


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Location:
    folder = tmp_path_factory.mktemp("work flow")
    pq.write_table(make_learnable_panel(spark).toArrow(), folder / "raw.parquet")
    return Location(spark, folder)


def dataset_config(root: Location, name: str) -> dict[str, str]:
    return {"base_path": f"{root}/{name}", "registry_path": f"{root}/registry"}


def test_persisted_predictions_must_be_finite_and_are_unpersisted_on_exit(spark):
    with holding_checked_predictions(
        spark.range(3).selectExpr("double(id) AS y_pred"), ["y"]
    ) as persisted_df:
        assert persisted_df.storageLevel.useDisk
    invalid_df = spark.range(3).selectExpr(
        "array(1D, NULL, double('inf'))[int(id)] AS y_pred"
    )
    with pytest.raises(DataError, match="2 rows"), holding_checked_predictions(
        invalid_df, ["y"]
    ):
        pass
    assert not persisted_df.storageLevel.useDisk and not invalid_df.storageLevel.useDisk
