import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, make_dataframe, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(random.Random(9), 60)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus to Parquet and return its directory and its texts by document ID.

    IDs below 100 are clean documents. Low-quality documents start at 100, exact and near
    duplicates at 200, and documents that contain ``PASSAGE`` at 300.
    """
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: random_text(rng, rng.randint(100, 300)) for doc_id in range(60)
    } | {60: random_text(rng, 9000)}
    texts |= {
        doc_id: f"{random_text(rng, 3).upper()}!! " * 50 for doc_id in range(100, 130)
    }
    texts |= {200: texts[0], 201: apply_random_edits(rng, texts[1], 1)}
    texts |= {
        doc_id: f"{random_text(rng, 90)} {PASSAGE} {random_text(rng, 90)}"
        for doc_id in range(300, 304)
    }
    docs = [
        dict(
            zip(
                corpus_pipeline.COLUMNS,
                (doc_id, text, "en", f"s{doc_id % 3}", len(text)),
            )
        )
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(not 100 <= doc_id < 200)} for doc_id in texts
    ]
    pq.write_table(pa.Table.from_pylist(docs), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir), texts


def test_each_stage_consumes_previous_stage_output(spark, corpus, monkeypatch):
    (corpus_dir, texts), stage_inputs = corpus, []

    def capture_input(stage):
        return lambda spark, docs_df, sf_dir: stage_inputs.append(
            docs_df.collect()
        ) or stage(spark, docs_df, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    _, filtered, deduplicated, stripped, mixed = stage_inputs

    assert {row.doc_id for row in filtered} == set(texts) - set(range(100, 200))
    assert (
        sorted(row.doc_id for row in deduplicated)
        == [*range(61), *range(300, 304)]
        == sorted(row.doc_id for row in stripped)
    )
    assert all(row.text == texts[row.doc_id] for row in stripped if row.doc_id < 300)
    assert all(
        PASSAGE[:40] not in row.text and row.n_chars == len(row.text) > 400
        for row in stripped
    )
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (stripped, mixed)
    ]
    assert set(mixed) <= set(stripped) and word_counts[1] == pytest.approx(
        1.5 * word_counts[0], abs=9000 / 2 + 300
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        piece.offset + piece.length <= 4096 and len(piece.ids) == 4 * piece.length
        for piece in pieces
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_good_quality, {None: 1, 1: 2, 4: 1}),
        (corpus_pipeline.drop_near_copies, {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        (corpus_pipeline.cut_repeated_passages, {None: 1, 1: 0, 2: 1, 3: 1, 4: 1}),
        (corpus_pipeline.mix_sources, {None: 2, 1: 4, 2: 0, 3: 0}),
        (corpus_pipeline.pack_sequences, {None: 1, 1: 2, 2: 1, 3: 1}),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, corpus, stage, expected
):
    corpus_dir, texts = corpus
    rows = [
        (None, texts[5], None, None, None),
        *[(1, texts[6], "en", "a", 1)] * 2,
        (2, None, "en", "a", None),
    ]
    rows += [(3, "", None, "a", 0), (4, texts[60], "en", "b", 9)]
    docs_df = make_dataframe(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        f"{DOCUMENTS_SCHEMA}, repeats int, size int, length int",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    counts = Counter(row.doc_id for row in result_df.collect())
    assert {doc_id: counts[doc_id] for doc_id in expected} == expected and counts[
        2
    ] == counts[3]
    assert (
        stage is corpus_pipeline.pack_sequences
        or result_df.dtypes == docs_df.dtypes[:5]
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
