import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gapcast.llm import queries
from gapcast.llm.attention import GatedAttention, TrainingSettings
from gapcast.llm.passages import encode_passages
from gapcast.llm.quality import fit_quality_model
from gapcast.sources.tables import load_table
from tests.llm.corpus import make_dataframe, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([4, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])
    model = GatedAttention.fit(
        instances,
        bag_sizes,
        labels,
        TrainingSettings(hidden=4, attention=3, steps=20, learning_rate=0.05),
    )

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - model.forward(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        ), name


def test_attention_identifies_key_instance_in_bag():
    rng = np.random.default_rng(1)
    bags = rng.normal(size=(600, 30, 6))
    labels = rng.integers(2, size=600)
    bags[labels == 0, 17, 0] += 7
    model = GatedAttention.fit(
        bags[:400].reshape(-1, 6),
        np.full(400, 30),
        labels[:400],
        TrainingSettings(steps=150),
    )
    held_out = model.forward(bags[400:].reshape(-1, 6), np.full(200, 30))
    assert ((held_out.scores > 0.5) == labels[400:]).mean() > 0.95
    assert (
        held_out.attention.reshape(200, 30)[labels[400:] == 0].argmax(axis=1) == 17
    ).mean() > 0.9


def test_passage_encoding_counts_each_word_once_and_is_batch_independent():
    texts = [None, "", "a a b", random_text(random.Random(0), 100_001), " "]
    features, counts = encode_passages(pa.array(texts), 64)
    assert (
        counts.tolist() == [1, 1, 1, 1563, 1] and features[:, 0].sum() * 64 == 100_004
    )
    np.testing.assert_array_equal(
        features,
        np.vstack([encode_passages(pa.array([t], "string"), 64)[0] for t in texts]),
    )


def test_quality_model_handles_edge_case_rows_and_small_sample_limits(spark):
    rng = random.Random(2)
    texts = {
        doc_id: random_text(rng, 90) if doc_id % 2 else "BUY!! NOW!! " * 40
        for doc_id in range(80)
    }
    rows = [
        *texts.items(),
        (0, texts[0]),
        (None, texts[1]),
        (80, None),
        (81, ""),
        (83, random_text(rng, 20_000)),
    ]
    docs_df = make_dataframe(
        spark,
        [(*row, 5, 6) for row in rows],
        "doc_id long, text string, quality int, label int",
    )
    labels_df = make_dataframe(
        spark,
        [(doc_id, doc_id % 2) for doc_id in [*range(90), 1]] + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        docs_df,
        labels_df,
        TrainingSettings(steps=100),
        max_documents=60,
        max_passages=100,
    )
    scores = dict(docs_df.select("text", model.score("text")).collect())
    assert all((scores[text] > 0.7) == doc_id % 2 for doc_id, text in texts.items())
    assert 0 <= scores[None] == scores[""] <= 1


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        make_dataframe(spark, [(1, "text")]).select(model.score("text")).first()[0]
        == 0.5
    )
    assert make_dataframe(spark, []).select(model.score("text")).collect() == []


def test_classifies_held_out_documents_accurately(spark, data_root):
    scored_df = queries.quality_scores(spark, data_root / "sf0.01")
    labelled_pdf = scored_df.join(
        load_table(spark, data_root / "sf0.01", "labels"), "doc_id", "left"
    ).toPandas()
    assert labelled_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labelled_pdf.doc_id
    ]
    acceptance_rates = (
        labelled_pdf[labelled_pdf.held_out].groupby("quality").predicted.mean()
    )
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.97
