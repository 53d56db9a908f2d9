"""Near-duplicate detection by MinHash LSH with tensored banding. Every edge is verified on the full shingle sets.

1. Documents with identical shingle sets are merged into one *node*, identified by their smallest id.
2. Each node's minhash collections are paired to form bucket keys. A collection unique to one node
   cannot be part of a shared key, so most keys are never generated.
3. Each bucket member is compared with the bucket's smallest node (its *pivot*), and connected components are computed.
4. A bucket that still spans several components may contain more matches. Its members go through an exact
   prefix filter, which avoids enumerating all pairs, so bucket sizes never need to be capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.functions.columns import quoted
from gapcast.llm.components import connected_components
from gapcast.llm.minhash import TensoredBands, shingle_sets
from gapcast.llm.prefix_filter import (
    pairs_across_components,
    pairs_with_centres,
    build_prefix_entries,
)
from gapcast.llm.ragged import rebatch_by_bytes, to_list_array, matrix_to_list_array
from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import join_salted, prefilter_by_keys
from gapcast.operators.skew import latest_per_key

_SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, halves array<long>"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80
    bands: TensoredBands = TensoredBands()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "Shingles need at least one word, and percent must be from 1 to 100"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    nearness: SimilaritySettings = SimilaritySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` per document.

    Full texts are compared after ASCII lowercasing. A text that is null or has no words has no shingles and
    no matches. Rows with the same integer id are deduplicated, keeping the text with the highest hash. Rows
    with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    texts = texts.where(F.isnotnull("doc_id")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        raw_signatures = texts.mapInArrow(
            partial(_compute_signatures, nearness), _SIGNATURE_SCHEMA
        )
        signatures = scratch.store(
            latest_per_key(raw_signatures, ["doc_id"], "text_hash")
        )
        nodes = scratch.store(
            signatures.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("halves").alias("halves"),
            )
        )
        roots = _find_duplicate_components(texts, nodes, nearness, scratch)
        members = join_salted(
            signatures.drop("halves"),
            _with_component(nodes, roots),
            "digest",
            "copies",
            "doc_id",
        )
        clusters = members.selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, component) AS component_id",
        )
        return scratch.keep(clusters).withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    nearness: SimilaritySettings = SimilaritySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`cluster_near_duplicates` cluster. Rows with a null id are all kept."""
    canonical_ids = (
        cluster_near_duplicates(docs, nearness, id_col=id_col, text_col=text_col)
        .where("kept")
        .select("doc_id")
    )
    packed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.struct(*map(quoted, docs.columns)).alias("row"),
    )
    return (
        _select_one_row_per_doc(packed, canonical_ids)
        .select("row.*")
        .union(docs.where(F.isnull(id_col)))
    )


def _select_one_row_per_doc(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text_hash"))
    )
    return (
        df.join(doc_ids, "doc_id", "left_semi")
        .withColumn("choice", row_number)
        .where("choice = 1")
    )


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, nearness: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Return an edge ``(high, low)`` from each matched node to the smallest node in its component."""
    pairs = scratch.store(_pairs_with_pivots(nodes, scratch))
    node_ids = _edge_endpoints(pairs).toDF("doc_id")
    candidate_docs = _select_one_row_per_doc(
        prefilter_by_keys(texts, node_ids, "doc_id"), node_ids.distinct()
    ).select("doc_id", "text")
    shingles = scratch.store(
        candidate_docs.mapInArrow(
            partial(_compute_shingles, nearness), "node long, shingles array<long>"
        )
    )
    roots = connected_components(
        _verify_candidate_pairs(pairs, shingles, nearness.percent, scratch), scratch
    )

    node_ids = scratch.store(_find_unresolved_nodes(pairs, roots, scratch))
    unresolved = prefilter_by_keys(shingles, node_ids, "node").join(
        node_ids, "node", "left_semi"
    )
    prefix_entries = scratch.store(
        build_prefix_entries(scratch.store(unresolved), nearness.percent, scratch)
    )
    for generate_candidates in (pairs_with_centres, pairs_across_components):
        candidates = scratch.store(
            generate_candidates(
                scratch.store(_with_component(prefix_entries, roots)), scratch
            )
        )
        if not candidates.isEmpty():
            roots = connected_components(
                roots.union(
                    _verify_candidate_pairs(
                        candidates, shingles, nearness.percent, scratch
                    )
                ),
                scratch,
            )
    return roots


def _pairs_with_pivots(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each node with the pivot of each of its buckets. ``crowded`` flags pairs from buckets of more than two nodes."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = scratch.store(
        half_keys.groupBy("half").count().where("count > 1")
    )
    eligible = join_salted(
        half_keys, shared_half_keys, "half", "count", "node"
    ).groupBy("node")
    eligible = scratch.store(
        eligible.agg(F.sort_array(F.collect_list("half")).alias("halves")).where(
            "size(halves) > 1"
        )
    )

    first_halves = eligible.select(
        "node", "halves", F.posexplode("halves").alias("place", "first")
    )
    half_key_pairs = first_halves.select(
        "node", "first", F.explode(F.slice("halves", 1, F.col("place"))).alias("second")
    )
    keys = half_key_pairs.select(
        F.col("node").alias("high"), F.xxhash64("first", "second").alias("key")
    )
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("members"), F.min("high").alias("low")
    )
    bucket_members = join_salted(
        keys, scratch.store(buckets.where("members > 1")), "key", "members", "high"
    )
    return (
        bucket_members.where("high > low")
        .groupBy("high", "low")
        .agg((F.max("members") > 2).alias("crowded"))
    )


def _find_unresolved_nodes(
    pairs: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Group ``crowded`` pairs by pivot and return all nodes of the groups that still span multiple components."""
    large_bucket_pairs = pairs.where("crowded")
    component_bounds = F.min("component").alias("least"), F.max("component").alias(
        "most"
    )
    pivots = (
        _with_component(large_bucket_pairs, roots, "high")
        .groupBy("low")
        .agg(F.count("*").alias("count"), *component_bounds)
    )
    status_exprs = "low", "count", "least != component OR most != component AS failed"
    pivots = scratch.store(
        _with_component(pivots, roots, "low").selectExpr(*status_exprs)
    )
    return _edge_endpoints(
        join_salted(large_bucket_pairs, pivots, "low", "count", "high").where("failed")
    ).distinct()


def _edge_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("high", "low")).alias("node"))


def _with_component(
    df: DataFrame, roots: DataFrame, node_col: str = "node"
) -> DataFrame:
    joined = df.join(
        roots.select("high", "low").toDF(node_col, "component"), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    lookup = scratch.store(
        prefilter_by_keys(shingles, _edge_endpoints(pairs), "node").join(
            _edge_endpoints(pairs).groupBy("node").count(), "node"
        )
    )
    joined = pairs.select("high", "low")
    for side, other_side in (("high", "low"), ("low", "high")):
        joined = join_salted(
            joined, lookup.toDF(side, f"{side}_set", "count"), side, "count", other_side
        ).drop("count")
    return joined.mapInArrow(
        partial(_filter_by_jaccard, percent), "high long, low long"
    )


def _compute_signatures(
    nearness: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], nearness.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                "halves": matrix_to_list_array(
                    nearness.bands.half_keys(shingles, offsets)
                ),
            }
        )


def _compute_shingles(
    nearness: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], nearness.shingle_words)
        yield pa.record_batch(
            {
                "node": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _filter_by_jaccard(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    for batch in batches:
        shingle_arrays = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("high_set", "low_set")
        )
        yield batch.select(["high", "low"]).filter(
            np.fromiter(map(meets_threshold, *shingle_arrays), bool)
        )
