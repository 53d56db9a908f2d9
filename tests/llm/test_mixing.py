import random
from collections import Counter

import numpy as np
import pytest

from gapcast.llm import queries
from gapcast.llm.mixing import TokenBudget, assign_cyclic_weights, mix, with_copy_counts
from gapcast.llm.words import word_count
from tests.llm.corpus import make_dataframe

DOCS = "doc_id long, source string, n long"
WEIGHTS = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sorted_sources = ["", "B", "a10", "a2", "z", "é", "\uffee", "😀", None]
    weights_df = assign_cyclic_weights(
        make_dataframe(
            spark, [(0, source, 1) for source in sorted_sources[::-1] * 2], DOCS
        ),
        (3, 1, 2),
    )
    assert dict(weights_df.collect()) == dict(zip(sorted_sources, (3, 1, 2) * 3))


def test_word_count_splits_on_ascii_whitespace(spark):
    docs_df = make_dataframe(
        spark, enumerate([None, "", " \t", "a\x0bb\x0cc\r\nd ", "a\u00a0b"])
    )
    assert [row[0] for row in docs_df.select(word_count("text")).collect()] == [
        0,
        0,
        0,
        4,
        1,
    ]


def test_sampling_rates_are_exponentially_tilted_and_meet_capped_targets(
    spark, either_look_up
):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3000
        + ["up"] * 1200
        + ["later"] * 500
        + [None] * 100
        + ["unweighted"] * 50
    )
    docs_df = make_dataframe(
        spark,
        [
            (doc_id, source, int(rng.lognormvariate(4, 1)))
            for doc_id, source in enumerate(sources)
        ],
        DOCS,
    )
    weights_df = make_dataframe(
        spark, [("hot", 2.0), ("up", 2.0), ("later", 1.5), (None, 5.0)], WEIGHTS
    )
    mixed_df = with_copy_counts(
        docs_df, weights_df, "n", TokenBudget(share=1.0, max_copies=2)
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    mixed_pdf = mixed_df.toPandas().fillna({"source": "null"})
    source_sizes = mixed_pdf.groupby("source").n.sum()
    uncapped_target = (
        source_sizes.sum() - 2 * source_sizes["null"] - 2 * source_sizes["later"]
    ) / 2
    targets = {"hot": uncapped_target, "up": uncapped_target, "unweighted": 0} | (
        2 * source_sizes[["null", "later"]]
    ).to_dict()
    for source, rows in mixed_pdf.groupby("source"):
        assert set(rows.source_size) == {source_sizes[source]} and list(
            set(rows.target)
        ) == [pytest.approx(targets[source])]
        assert (rows.rate * rows.n).sum() == pytest.approx(targets[source], rel=1e-6)
        assert abs((rows.copies * rows.n).sum() - targets[source]) <= rows.n.max() / 2
        assert ((rows.copies - rows.rate).abs() < 1).all() and rows.copies.max() <= 2
    for source in ("hot", "up"):
        uncapped_pdf = mixed_pdf[
            (mixed_pdf.source == source) & (mixed_pdf.rate < 2) & (mixed_pdf.n > 0)
        ]
        assert np.ptp(np.log(uncapped_pdf.rate) / uncapped_pdf.n) < 1e-12
        assert uncapped_pdf.copies.mean() == pytest.approx(
            uncapped_pdf.rate.mean(), abs=0.05
        )

    repartitioned_df = with_copy_counts(
        docs_df.repartition(5), weights_df, "n", TokenBudget(share=1.0, max_copies=2)
    )
    assert dict(repartitioned_df.select("doc_id", "copies").collect()) == dict(
        zip(mixed_pdf.doc_id, mixed_pdf.copies)
    )


def test_mix_handles_edge_case_rows_and_column_name_collisions(spark, either_look_up):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 10**9),
        (2, "a", None),
        (3, None, 7),
        (4, "wordless", 0),
    ]
    docs_df = make_dataframe(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        f"{DOCS}, size int, copies int, `a.b` int",
    )
    sampled_df = mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), "n", TokenBudget(share=3)
    )
    assert sampled_df.columns == docs_df.columns
    assert Counter(map(tuple, sampled_df.collect())) == Counter(
        (*row, 1, 2, 3) for row in rows * 2 if row[2]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_dataframe(spark, [], DOCS)
    assert (
        with_copy_counts(docs_df, assign_cyclic_weights(docs_df, [1]), "n").collect()
        == []
    )


def test_source_mix_allocates_full_budget(spark, data_root):
    mixed_pdf = queries.source_mix(spark, data_root / "sf0.01").toPandas()
    sources_pdf = mixed_pdf.groupby(["source_size", "target"], as_index=False).agg(
        {"taken": "sum", "size": "max"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()
