"""Mixes sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

The per-document sampling rates minimise the relative entropy to a uniform rate of 1, subject to each
source meeting its token target and no rate exceeding the cap. The solution is an exponential tilt,
``rate = min(cap, exp(tilt * size))``, with one Lagrange multiplier per source. Newton's method finds the
multipliers on the convex dual, whose gradient and curvature are Spark aggregations over the documents.
Finally, the rates are rounded to integer copy counts.

A long document contributes more tokens for the same entropy cost, so its rate deviates furthest
from 1: a downsampled source retains more of its short documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcast.errors import DataError, SettingsError
from gapcast.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    quoted,
)
from gapcast.functions.draws import uniform
from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import join_lookup
from gapcast.operators.skew import join_by_group, with_global_prefix_sum

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TokenBudget:
    """A budget of ``share`` times the total input tokens, with each document sampled at most ``max_copies`` times.

    Before rounding, the sampling rates meet each target within a relative error of ``tolerance``.
    """

    share: float = 1.0
    max_copies: int = 2
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.tolerance <= 0:
            raise SettingsError(
                "A budget needs a share of 0 or more, at least one copy and a positive tolerance"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = with_global_prefix_sum(
        sources, [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    budget: TokenBudget = TokenBudget(),
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add per-document ``size``, ``rate`` and ``copies`` columns, and per-source ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns; a source with no weight is not sampled. Targets are capped
    at ``max_copies`` times the source's size, and the excess is redistributed by weight. The sampled tokens are
    within half a document of each target, and the copy counts are deterministic for a given seed.

    A null source is its own group. A null size counts as 0, and such documents are not sampled. Rows with the
    same id (including null) and size are rounded the same way. Existing columns with the added names are
    overwritten, and empty input gives an empty result.
    """
    plan = _build_sampling_plan(
        docs,
        docs.drop(*_ADDED_COLUMNS).columns,
        weights,
        size,
        budget,
        id_col,
        source_col,
    )
    return plan.select("row.*", *_ADDED_COLUMNS)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    budget: TokenBudget = TokenBudget(),
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`with_copy_counts`."""
    plan = _build_sampling_plan(
        docs, docs.columns, weights, size, budget, id_col, source_col
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _build_sampling_plan(
    docs: DataFrame,
    columns: Sequence[str],
    weights: DataFrame,
    size: ColumnOrName,
    budget: TokenBudget,
    id_col: str,
    source_col: str,
) -> DataFrame:
    packed = docs.select(
        F.struct(*map(quoted, columns)).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        with_pushdown_barrier(F.greatest(as_column(size).cast("long"), F.lit(0))).alias(
            "size"
        ),
    ).withColumn("draw", uniform(budget.seed, "mixing", "id", "size"))
    with Scratch(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.store(packed.select("source", "size", "draw"))
        size_groups = scratch.store(
            doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
        )
        tilts = _solve_dual(
            size_groups,
            _allocate_targets(size_groups, weights, budget, scratch),
            budget,
            scratch,
        )
        cutoffs = _compute_priority_cutoffs(
            _with_sampling_rate(doc_sizes, tilts, budget), scratch
        )
        source_params = scratch.keep(
            scratch.store(join_by_group(tilts, cutoffs, ["source"], "left"))
        )
    should_round_up = F.coalesce(F.col("priority") <= F.col("cutoff"), F.lit(False))
    return _with_sampling_rate(packed, source_params, budget).withColumn(
        "copies", F.floor("rate") + should_round_up.cast("long")
    )


def _allocate_targets(
    size_groups: DataFrame, weights: DataFrame, budget: TokenBudget, scratch: Scratch
) -> DataFrame:
    """Allocate targets by water-filling: raise the tokens per unit weight until uncapped sources use up the budget."""
    totals = size_groups.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), F.max("size").alias("longest")
    )
    weighted = join_by_group(
        totals,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = scratch.store(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    capacity = F.col("source_size").cast("double") * budget.max_copies
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * tokens_per_weight > capacity
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, capacity)
            )
        tokens_per_weight = (
            budget.share * total_tokens - (capped_tokens or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(budget: TokenBudget) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(budget.max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_dual(
    size_groups: DataFrame, targets: DataFrame, budget: TokenBudget, scratch: Scratch
) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method, falling back to bisection if a step leaves the bracket.

    Documents with the same source and size have the same rate, so the sums run over pre-aggregated ``size_groups``.
    """
    ratio = F.try_divide("target", "source_size")
    infinity = F.lit(float("inf"))
    log_ratio = F.when(ratio >= budget.max_copies, infinity).otherwise(
        F.coalesce(F.ln(ratio), -infinity)
    )
    bounds = log_ratio, log_ratio / F.greatest("longest", F.lit(1))
    state = targets.withColumns(
        {"tilt": bounds[1], "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )

    expected_tokens = F.col("tokens") * _sampling_rate(budget)
    curvature = F.sum(
        F.when(
            _sampling_rate(budget) < budget.max_copies, expected_tokens * F.col("size")
        )
    ).alias("curvature")
    gradient = F.col("taken") - F.col("target")
    exceeds_tolerance = F.abs(gradient) > budget.tolerance * F.col("target")
    state_cols = ["source", "source_size", "target", "tilt", "low", "high"]
    for _ in range(_MAX_NEWTON_STEPS):
        sums = (
            join_by_group(size_groups, state, ["source"])
            .groupBy(*state_cols)
            .agg(F.sum(expected_tokens).alias("taken"), curvature)
        )
        state = scratch.store(sums)
        if state.where(exceeds_tolerance).isEmpty():
            return state.select("source", "source_size", "target", "tilt")
        low = F.when(gradient < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gradient > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gradient, "curvature")
        tilt = (
            F.when(~exceeds_tolerance, F.col("tilt"))
            .when((low < newton) & (newton < high), newton)
            .otherwise((low + high) / 2)
        )
        state = state.withColumns({"tilt": tilt, "low": low, "high": high}).select(
            *state_cols
        )
    raise DataError(
        f"The rates did not reach a tolerance of {budget.tolerance} in {_MAX_NEWTON_STEPS} steps"
    )


def _with_sampling_rate(
    df: DataFrame, source_params: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, the ``priority`` that determines which rows are rounded up.

    Uses Pareto sampling (Rosén, 1997): the probability of a negative priority equals the rate's fractional part.
    """

    def log_odds(probability: Column) -> Column:
        return F.ln(probability) - F.log1p(-probability)

    doc_rates = join_lookup(df, source_params, "source", "draw").withColumn(
        "rate", _sampling_rate(budget)
    )
    return doc_rates.withColumn(
        "priority", log_odds(F.col("draw")) - log_odds(F.col("rate") % 1)
    )


def _compute_priority_cutoffs(doc_rates: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the priority cutoff for rounding up that brings each source closest to its target.

    A source's n rows are bucketed by priority into about sqrt(n) blocks, and only the block in which the
    target is reached is sorted. This keeps every window partition at O(sqrt(n)) rows.
    """

    def compute_running_deficit(df: DataFrame, order_col: str) -> DataFrame:
        sums = df.groupBy("source", "missing", order_col).agg(
            F.sum("size").alias("size"), F.max("priority").alias("last")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")
        return sums.withColumn("missing", F.col("missing") - preceding_size)

    deficit = F.first("target") - F.sum(F.floor("rate") * F.col("size"))
    source_deficits = scratch.store(
        doc_rates.groupBy("source").agg(
            deficit.alias("missing"), F.count("priority").alias("rows")
        )
    )
    fractional = join_lookup(
        doc_rates.where(F.isnotnull("priority")), source_deficits, "source", "draw"
    )
    fractional = fractional.withColumn(
        "block", F.floor(F.atan("priority") * F.sqrt("rows") / 2)
    )
    blocks = scratch.store(compute_running_deficit(fractional, "block"))
    boundary_blocks = blocks.where("0 <= missing AND missing < size").select(
        "source", "block", "missing"
    )
    boundary_rows = compute_running_deficit(
        join_by_group(fractional.drop("missing"), boundary_blocks, ["source", "block"]),
        "priority",
    )
    rounded_up = blocks.where("size <= missing").unionByName(
        boundary_rows.where("size / 2 <= missing"), allowMissingColumns=True
    )
    return rounded_up.groupBy("source").agg(F.max("last").alias("cutoff"))
