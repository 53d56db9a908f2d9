import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gapcast.llm.components import connected_components
from gapcast.llm.minhash import TensoredBands, shingle_sets
from gapcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gapcast.llm.prefix_filter import pairs_across_components, build_prefix_entries
from gapcast.llm.scratch import Scratch
from tests.llm.corpus import (
    apply_random_edits,
    make_dataframe,
    random_text,
    tokenize_words,
)


def make_shingles(text: str | None, n: int) -> set:
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def cluster_by_brute_force(texts: dict[int, str | None], n: int) -> set[tuple]:
    shingles = {doc_id: make_shingles(text, n) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        if roots[left_id] != roots[right_id] and is_near_duplicate(
            shingles[left_id], shingles[right_id]
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


@pytest.mark.parametrize("n", [1, 2, 5])
def test_shingle_set_sizes_match_reference(n):
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "A b",
        "a\x0bB\x0ca b",
        "É é É",
        "a b c",
        "x " * 9,
        " p q r s t u ",
    ]
    _, offsets = shingle_sets(pa.array(texts), n)
    assert np.diff(offsets).tolist() == [len(make_shingles(text, n)) for text in texts]


def test_lsh_false_negative_rate_matches_miss_probability():
    bands = TensoredBands(collections=6)
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=(4000, 100), dtype=np.uint64)
    left_keys, right_keys = (
        bands.half_keys(side.ravel(), np.arange(4001) * 90)
        for side in (hashes[:, :90], hashes[:, 10:])
    )
    assert ((left_keys == right_keys).sum(axis=1) < 2).mean() == pytest.approx(
        bands.miss_probability(0.8), abs=0.015
    )
    assert TensoredBands().miss_probability(0.8) < 1e-6


@pytest.mark.parametrize("n", [2, 5])
def test_clusters_match_brute_force(spark, n):
    rng = random.Random(n)
    base_text = random_text(rng, 200)
    boilerplate = random_text(rng, 100)
    long_text = random_text(rng, 40_000)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 36 // n)) for _ in range(300)
    ] + [random_text(rng, 50)] * 300
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(8, 60))}" for _ in range(80)
    ] + [long_text, apply_random_edits(rng, long_text, 50)]
    texts.append(random_text(rng, 200))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 18 // n))
    texts += [
        None,
        None,
        "",
        "  ",
        "Two Words",
        "two\twords",
        "two",
        "Éa",
        "éa",
        "a b c d e",
        "a b c d e f",
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = cluster_near_duplicates(
        make_dataframe(spark, texts.items()), SimilaritySettings(n)
    ).collect()
    assert len(actual) == len(texts) and set(
        map(tuple, actual)
    ) == cluster_by_brute_force(texts, n)


def test_prefix_filter_keeps_all_similar_pairs_and_ignores_boilerplate(spark):
    rng = random.Random(0)
    shingles = [set(rng.sample(range(24), rng.randint(15, 22))) for _ in range(60)]
    shingles += [
        {*range(100, 160), *range(1000 * i, 1000 * i + 20)} for i in range(1, 41)
    ]
    shingles_df = make_dataframe(
        spark, enumerate(map(sorted, shingles)), "node long, shingles array<long>"
    )
    with Scratch(spark, "test") as scratch:
        entries_df = scratch.store(
            build_prefix_entries(shingles_df, 80, scratch).selectExpr(
                "*", "node AS component"
            )
        )
        candidate_pairs = {
            (row.low, row.high)
            for row in pairs_across_components(entries_df, scratch).collect()
        }
    similar_pairs = {
        (low, high)
        for low, high in combinations(range(100), 2)
        if is_near_duplicate(shingles[low], shingles[high])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and max(high for _, high in candidate_pairs) < 60
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 2000)]
    with Scratch(spark, "test") as scratch:
        roots = connected_components(
            make_dataframe(spark, edges, "high long, low long"), scratch
        ).collect()
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(1, 100)] + [
        (n, 1000) for n in range(1001, 2001)
    ]


def test_deduplication_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(1)
    text = random_text(rng, 200)
    rows = [
        (4, text),
        (4, text),
        (9, apply_random_edits(rng, text, 1)),
        (5, None),
        (6, ""),
        (None, text),
        (7, "a"),
        (7, "b"),
    ]
    docs_df = make_dataframe(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        "doc_id long, text string, kept int, row int, `a.b` int",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        4,
        5,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).collect() == []
