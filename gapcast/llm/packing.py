"""Packs document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared piece
lengths, since attention does not cross documents). Pieces are hash-partitioned into shards, so each
shard is a representative sample of the corpus. Each shard is packed in decreasing length order, which
leaves about one sequence in a thousand underfilled and never requires more than one shard at a time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapcast.errors import SettingsError, require_choice
from gapcast.functions.columns import quoted
from gapcast.llm.scratch import Scratch


def _residual_norm(
    weights: np.ndarray, residuals: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the weighted squared norm of each sequence's residual capacity after adding the piece."""
    return weights @ (residuals - demand[:, None]) ** 2


def _dot_product(
    weights: np.ndarray, residuals: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the weighted dot product of the piece's demand and each sequence's residual capacity."""
    return (weights * demand) @ residuals


# A piece is assigned to the lowest-scoring sequence among those with enough capacity in every dimension.
FIT_RULES: dict[str, Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]] = {
    "residual_norm": _residual_norm,
    "dot_product": _dot_product,
}


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence. ``attention`` defaults to the cost of a single full-length piece."""

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.vector) < 1:
            raise SettingsError("Every capacity must be at least 1")

    @property
    def vector(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: str = "residual_norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and token offset of each piece. Capacity dimensions are weighted by scarcity."""
    limits = np.array(capacity.vector, float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    weights = (demands.sum(axis=0) / limits**2) ** 2
    residuals = np.tile(limits[:, None], len(lengths))
    n_sequences = 0
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_idx]
        candidates = np.flatnonzero(
            (residuals[:, :n_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best_idx = candidates[
                FIT_RULES[rule](weights, residuals[:, candidates], demand).argmin()
            ]
        else:
            best_idx = n_sequences
            n_sequences = n_sequences + 1
        sequence_indices[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - residuals[0, best_idx],
        )
        residuals[:, best_idx] -= demand
    return sequence_indices, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = "residual_norm",
    shard_size: int = 4096,
    expected_pieces: float | None = None,
) -> DataFrame:
    """Pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset`` (contiguous from 0).

    All other columns are preserved. The input is checkpointed and counted unless ``expected_pieces`` is
    given; a rough estimate is enough, since it only determines the number of shards.

    Duplicate rows are packed separately, and ties in length are broken by input order. A null length is
    treated as 0, a piece longer than ``capacity.longest_piece`` gets its own sequence, and empty input
    produces empty output.
    """
    require_choice("fit rule", rule, FIT_RULES)
    payload = F.struct(
        *map(quoted, pieces.drop("sequence_id", "offset").columns)
    ).alias("piece")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    numbered = pieces.select(
        payload, length, F.monotonically_increasing_id().alias("number")
    )
    with Scratch(pieces.sparkSession, "packing") as scratch:
        if expected_pieces is None:
            numbered = scratch.keep(numbered)
            expected_pieces = numbered.count()
    n_shards = max(1, math.ceil(expected_pieces / shard_size))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        sequence_indices, offsets = best_fit(table["length"].to_numpy(), capacity, rule)
        sequence_ids = (table["shard"][0].as_py() << 32) + sequence_indices
        return pa.table(
            {"piece": table["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([numbered.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = numbered.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards))
    ).groupBy("shard")
    return sharded.applyInArrow(pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
