import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapcast.llm import queries
from gapcast.llm.packing import (
    FIT_RULES,
    SequenceCapacity,
    best_fit,
    pack_pieces,
    assemble_sequences,
)
from gapcast.llm.tokens import Encoder, tokenize_documents
from gapcast.sources.tables import load_table
from tests.llm.corpus import make_dataframe, random_text


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lengths_by_sequence(placements) -> list[list[int]]:
    """Group piece lengths by sequence, asserting that each sequence's pieces are contiguous."""
    sequence_lengths = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequence_lengths[sequence_id])
        sequence_lengths[sequence_id].append(length)
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer_output(spark, name, by_word):
    texts = [
        None,
        "",
        " \n",
        "It's 42\u00a0ΟΔΟΣ İ e\u0301 \u0301x\x1c\x85y",
        "a<|endoftext|>b 😀 \x01",
    ]
    texts += [
        "same",
        "same",
        "a " * 63,
        "a " * 64,
        random_text(random.Random(0), 20_000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert Encoder(tokenizer.to_str()).by_word == by_word
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = {
            start: np.array(token_ids[start : start + 64], "<u4")
            for start in range(0, len(token_ids), 64)
        }
        expected += [
            (doc_id, start // 64, start, len(piece), piece.tobytes())
            for start, piece in pieces.items()
        ]
    docs_df = make_dataframe(
        spark,
        [(doc_id, text, 0) for doc_id, text in enumerate(texts)],
        "doc_id long, text string, ids int",
    )
    assert (
        sorted(
            map(
                tuple,
                tokenize_documents(docs_df, tokenizer_path(name), 64, 1).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("rule", FIT_RULES)
def test_best_fit_chooses_tightest_sequence_over_first_fit(rule):
    sequence_ids, offsets = best_fit(
        np.array([7, 5, 4, 1]), SequenceCapacity(tokens=10), rule
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 5, 9])


@pytest.mark.parametrize("rule", FIT_RULES)
@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(100),
        SequenceCapacity(100, documents=3),
        SequenceCapacity(100, attention=2500),
    ],
)
def test_best_fit_respects_capacities_with_near_optimal_sequence_count(rule, capacity):
    lengths = np.random.default_rng(0).integers(1, 51, 1000)
    bins = lengths_by_sequence(zip(*best_fit(lengths, capacity, rule), lengths))
    utilization = (
        np.array(
            [(sum(sizes), len(sizes), sum(n * n for n in sizes)) for sizes in bins]
        )
        / capacity.vector
    )
    assert utilization.max() <= 1 and len(bins) <= 1.12 * utilization.sum(axis=0).max()


def test_packing_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, 6)] * 40 + [(None, 3), (2, None), (3, 25)]
    schema = "doc_id long, length int, offset int, shard int, `a.b` int"
    pieces_df = make_dataframe(spark, [(*row, 7, 8, 9) for row in rows], schema)
    packed = pack_pieces(pieces_df, SequenceCapacity(20), shard_size=16).collect()
    assert {(row.shard, row["a.b"]) for row in packed} == {(8, 9)}
    bins = lengths_by_sequence(
        (row.sequence_id, row.offset, row.length or 0) for row in packed
    )
    assert sum(map(len, bins)) == len(rows) and [
        sizes for sizes in bins if sum(sizes) > 20
    ] == [[25]]
    assert (
        pack_pieces(queries.document_pieces(make_dataframe(spark, []))).collect() == []
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    pieces_df = make_dataframe(
        spark,
        [(1, 1, b"aaaa"), (2, 2, b"bbbbcccc")],
        "doc_id long, length long, ids binary",
    )
    assert [
        tuple(row)[1:] for row in assemble_sequences(pack_pieces(pieces_df)).collect()
    ] == [(b"bbbbccccaaaa", [2, 1], [0, 2])]


def test_packs_corpus_with_minimal_padding(spark, data_root):
    packed = queries.packed_pieces(spark, data_root / "sf0.01").collect()
    bins = lengths_by_sequence(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert (
        max(map(sum, bins)) <= 4096
        and len(bins) <= 1 + 1.005 * sum(map(sum, bins)) / 4096
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    docs = load_table(spark, data_root / "sf0.01", "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*tokenizer.encode(doc.text).ids, 1], "<u4")
        for doc in docs
    }
    assert sum(map(len, token_ids.values())) == sum(map(sum, bins))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in packed
    )
