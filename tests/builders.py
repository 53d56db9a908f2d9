"""Test data builders and helpers for inspecting results and query plans."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from gapcast.layout import PanelLayout
from gapcast.models.bundle import ModelBundle, Selection
from gapcast.models.trees import TreeModel
from gapcast.operators.targets import PerTarget
from gapcast.sources.tables import literal_table

NAN, INF = float("nan"), float("inf")

#: One gap sensor, one other sensor and one target.
TINY_LAYOUT = PanelLayout(
    {"orbit": ("algae_seen",), "weather": ("warmth",)}, ("algae",), "orbit"
)
TINY_SCHEMA = "row_id bigint, site string, obs_date date, algae_seen double, warmth double, algae double"

#: Two targets, for testing per-target logic.
TWO_TARGET_LAYOUT = PanelLayout(
    {"orbit": ("green_seen", "blue_seen"), "weather": ("warmth", "light")},
    ("green", "blue"),
    "orbit",
)


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 1, 1) + timedelta(days=offset)


def table(spark, schema: str, *rows: tuple) -> DataFrame:
    columns = literal_table(spark, [], schema).columns
    return literal_table(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_tiny_panel(spark, *rows: tuple) -> DataFrame:
    """Build a panel from tuples of ``row_id``, site, day offset and up to three values."""
    return table(
        spark,
        TINY_SCHEMA,
        *(
            (row_id, site, day(offset), *values)
            for row_id, site, offset, *values in rows
        ),
    )


def make_learnable_panel(
    spark, years=(2020, 2021, 2022, 2023), sites=("north", "south", None)
) -> DataFrame:
    """Build a panel with 40 days per site and year, where ``green`` depends on ``warmth`` and ``blue`` on ``light``."""
    rng, rows = np.random.default_rng(7), []
    for site in sites:
        for obs_date in (
            date(year, 5, 1) + timedelta(days=n) for year in years for n in range(40)
        ):
            warmth, light, *noise = rng.random(4).tolist()
            targets = (1 + 10 * warmth + noise[0], 2 + 5 * light + noise[1])
            readings = targets if obs_date.day % 5 == 3 else (None, None)
            rows.append(
                (
                    len(rows),
                    site,
                    obs_date,
                    *readings,
                    warmth,
                    None if len(rows) % 9 == 0 else light,
                    *targets,
                )
            )
    value_schema = ", ".join(f"{name} double" for name in TWO_TARGET_LAYOUT.values)
    return table(
        spark, f"row_id bigint, site string, obs_date date, {value_schema}", *rows
    )


def make_step_bundle(feature: str) -> ModelBundle:
    """Build a model bundle that predicts 1 if ``feature`` is below 5 or missing, and 2 otherwise."""
    split = {
        "feature": feature,
        "threshold": 5.0,
        "if_below": 1,
        "if_not_below": 2,
        "if_missing": 1,
    }
    leaves = [{"leaf": 1.0}, {"leaf": 2.0}]
    nodes = [
        {"tree": 0, "node": n, "cover": 1.0} | node
        for n, node in enumerate([split, *leaves])
    ]
    model = TreeModel.from_record(
        {"input_columns": [feature], "base_score": 0.0, "nodes": nodes}
    )
    selection = Selection.from_errors({"f": {"algae": 1.0}}, TINY_LAYOUT.targets)
    return ModelBundle(
        {"f": {"algae": model}}, PerTarget(TINY_LAYOUT.targets), selection, TINY_LAYOUT
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Run the query and return the number of rows written by each shuffle that includes ``column``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts
