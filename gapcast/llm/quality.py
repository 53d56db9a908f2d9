"""A document quality classifier that uses gated attention pooling over all passages of a document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName
from gapcast.functions.draws import random_bits
from gapcast.llm.attention import GatedAttention, TrainingSettings
from gapcast.llm.passages import encode_passages
from gapcast.llm.ragged import (
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    to_binary_array,
)
from gapcast.llm.scratch import Scratch

_BAG_SCHEMA = "draw long, label double, passages long, features binary"


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention
    passage_words: int

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text has label 1, computed from the full text and independent of other rows.

        Texts that are null, empty or contain no words are scored as a single empty passage.
        """

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = (
                batch["text"]
                for batch in rebatch_by_bytes(
                    [pa.record_batch({"text": texts})], "text"
                )
            )
            scores = [
                self.network.forward(*encode_passages(chunk, self.passage_words)).scores
                for chunk in chunks
            ]
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    passage_words: int = 64,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
) -> QualityModel:
    """Fit on a random sample of whole labelled documents, capped at ``max_documents`` and ``max_passages`` in total.

    Only the sample's features (about 320 bytes per passage) are collected to the driver. Labels that are
    null, have a null id or match no document are ignored, and multiple labels for one id are averaged.
    Duplicate rows count once. Other columns are ignored. With no labelled documents, every score is 0.5.
    """
    texts = docs.select(id_col, text_col).toDF("id", "text")
    valid_labels = (
        labels.select(id_col, F.col(label_col).cast("double"))
        .toDF("id", "label")
        .dropna()
    )
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(
        random_bits(training.seed, "labelled sample", "id")
    ).limit(max_documents)
    sample_key = random_bits(training.seed, "passage budget", "id", "text").alias(
        "draw"
    )
    sample = texts.join(F.broadcast(sampled_labels), "id").select(
        sample_key, "label", "text"
    )

    with Scratch(docs.sparkSession, "quality") as scratch:
        bags = scratch.store(
            sample.mapInArrow(
                partial(_encode_bags, passage_words), _BAG_SCHEMA
            ).dropDuplicates(["draw"])
        )
        bag_sizes = (
            bags.select("draw", "passages")
            .orderBy("draw")
            .limit(max_documents)
            .toArrow()
        )
        selected_keys = bag_sizes.filter(
            _within_budget(bag_sizes["passages"].to_pylist(), max_passages)
        ).select(["draw"])
        broadcast_keys = F.broadcast(
            docs.sparkSession.createDataFrame(selected_keys, "draw long")
        )
        train_data = bags.join(broadcast_keys, "draw").toArrow().sort_by("draw")

    n_features = encode_passages(pa.array([""]), passage_words)[0].shape[1]
    instances = (
        flatten_bytes(train_data["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, n_features)
    )
    network = GatedAttention.fit(
        instances,
        train_data["passages"].to_numpy(),
        train_data["label"].to_numpy(),
        training,
    )
    return QualityModel(network, passage_words)


def _encode_bags(
    passage_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        features, counts = encode_passages(batch["text"], passage_words)
        feature_bytes = to_binary_array(
            features.ravel(), lengths_to_offsets(counts) * features.shape[1]
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "passages": counts,
                "features": feature_bytes,
            }
        )


def _within_budget(costs: Iterable[int], budget: int) -> pa.BooleanArray:
    mask = []
    for cost in costs:
        mask.append(cost <= budget)
        budget -= cost * mask[-1]
    return pa.array(mask, pa.bool_())
