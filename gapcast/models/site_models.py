"""Per-site model training and inference. Spark groups rows by site; each site has at most one sample per day."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.models import histograms
from gapcast.models.blocks import Block
from gapcast.models.boosting import grow_in_task
from gapcast.models.params import BoostingParams
from gapcast.models.passes import Grower
from gapcast.models.trees import TreeModel, to_matrix
from gapcast.session import ship_package


def _quantile_edges(values: np.ndarray, max_bin: int) -> np.ndarray:
    non_missing = np.sort(values[~np.isnan(values)])
    distinct = np.unique(non_missing)
    if distinct.size <= max_bin:
        return distinct[1:]
    return np.unique(non_missing[np.arange(1, max_bin) * non_missing.size // max_bin])


def fit_site_models(
    samples_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    params: BoostingParams,
) -> DataFrame:
    """Fit models on each site's samples and return one row per site and target, with the ``model`` as JSON.

    There are no validation rows, so ``early_stopping_rounds`` has no effect.
    """
    ship_package(samples_df.sparkSession)

    def fit_site(table: pa.Table) -> pa.Table:
        table = table.sort_by("day_hash")
        features = to_matrix(table.select(inputs).columns)
        hashes = table["day_hash"].to_numpy().view(np.uint64)
        bin_edges = [_quantile_edges(values, params.max_bin) for values in features]
        labels = to_matrix(table.select(targets).columns)
        records = []
        block = Block(
            "", False, histograms.to_bins(features, bin_edges), labels, hashes, {}
        )
        for index, label in enumerate(labels):
            grower = Grower.starting(
                0,
                block.fold,
                index,
                np.arange(len(inputs)),
                params,
                label.mean(),
                np.ptp(label),
            )
            (fitted,) = grow_in_task([grower], [block])
            trees = tuple(
                histograms.with_real_thresholds(tree, bin_edges)
                for tree in fitted.trees
            )
            records.append(
                json.dumps(
                    TreeModel(tuple(inputs), fitted.base_score, trees).to_record()
                )
            )
        return pa.table(
            {
                "site": pa.repeat(table["site"][0], len(targets)),
                "target_name": targets,
                "model": records,
            }
        )

    value_cols = [F.col(name).cast("double") for name in (*inputs, *targets)]
    by_site = samples_df.select(
        "site", F.xxhash64("obs_date").alias("day_hash"), *value_cols
    ).groupBy("site")
    return by_site.applyInArrow(
        fit_site, "site string, target_name string, model string"
    )


def predict_with_site_models(
    df: DataFrame, models_df: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Add ``<target>_pred`` columns using each site's models. Predictions are null for sites without models.

    Total model size grows with the number of sites, so models are cogrouped with the rows rather than broadcast.
    """
    ship_package(df.sparkSession)

    def predict_site(site_rows: pa.Table, site_models: pa.Table) -> pa.Table:
        json_by_target = dict(
            zip(
                site_models["target_name"].to_pylist(), site_models["model"].to_pylist()
            )
        )
        for target in targets:
            outputs = pa.nulls(len(site_rows), pa.float64())
            if target in json_by_target:
                model = TreeModel.from_record(json.loads(json_by_target[target]))
                outputs = pa.array(
                    model.predict(
                        to_matrix(
                            [pc.cast(site_rows[n], "double") for n in model.inputs]
                        )
                    )
                )
            site_rows = site_rows.append_column(f"{target}_pred", outputs)
        return site_rows

    schema = df.withColumns(
        {f"{target}_pred": F.lit(None).cast("double") for target in targets}
    ).schema
    return (
        df.groupBy("site")
        .cogroup(models_df.groupBy("site"))
        .applyInArrow(predict_site, schema)
    )
