import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapcast.llm import suffix_sort
from gapcast.llm.anchors import Anchoring
from gapcast.llm.ragged import lengths_to_offsets
from gapcast.llm.repeats import strip_repeated_bytes, strip_repeated_text, with_repeats
from gapcast.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.llm.corpus import apply_random_edits, make_dataframe, random_text


def repeat_masks_by_brute_force(texts: list[bytes], window: int) -> list[list[bool]]:
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def assert_matches_brute_force(docs_df, window: int, **options):
    annotated_df = with_repeats(docs_df, window, **options)
    rows = annotated_df.select(
        "text", "repeats", strip_repeated_bytes("text", "repeats").alias("rest")
    ).collect()
    assert len(rows) == docs_df.count()
    texts = [(row.text or "").encode() for row in rows]
    for row, text, mask in zip(rows, texts, repeat_masks_by_brute_force(texts, window)):
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), mask.__getitem__)
            if is_repeated
        ]
        assert [tuple(span) for span in row.repeats] == [
            (run[0], run[-1] + 1) for run in runs
        ]
        assert row.rest == bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def sorted_suffixes(text: bytes, starts: list[int]) -> list[bytes]:
    offsets = np.array(starts)
    predecessors, successors, _ = sort_suffixes(
        np.frombuffer(text, np.uint8),
        offsets,
        len(text) - offsets,
        np.zeros(len(offsets)),
    )
    return [text[start:] for start in offsets[[predecessors[0], *successors]]]


@settings(deadline=None)
@given(st.text("ab\0", min_size=2, max_size=80))
def test_suffixes_are_sorted(text):
    data = text.encode()
    assert sorted_suffixes(data, list(range(len(data)))) == sorted(
        data[i:] for i in range(len(data))
    )


def test_sorts_typical_text_using_only_prefix_hashes(monkeypatch):
    comparator_types = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: comparator_types.append(type(args[0]))
        or original_mergesort(*args),
    )
    text = (random_text(random.Random(0), 50) * 3).encode()
    assert sorted_suffixes(text, list(range(len(text)))) == sorted(
        text[i:] for i in range(len(text))
    )
    assert comparator_types == [PrefixHashes]


def test_verification_detects_hash_collision():
    # The Thue-Morse word and its complement have the same polynomial hash modulo 2**64 under every odd base.
    word = bytes(97 + i.bit_count() % 2 for i in range(2048))
    text = word + b"z" + bytes(195 - letter for letter in word) + b"c"
    assert (
        len(
            set(
                PrefixHashes(np.frombuffer(text, np.uint8), 0).of(
                    np.array([0, 2049]), 2048
                )
            )
        )
        == 1
    )
    assert sorted_suffixes(text, [0, 2049]) == [text, text[2049:]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=9, max_size=70), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(0, 2),
)
def test_anchored_suffix_sort_finds_all_repeated_windows(texts, spacing, seed):
    texts, anchoring = [text.encode() for text in texts], Anchoring(9, spacing, seed)
    pieces = anchoring.pieces(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
    )
    order = np.argsort(pieces.key)
    data = b"".join(
        texts[pieces.text[i]][pieces.start[i] :][: pieces.length[i]] for i in order
    )
    offsets = lengths_to_offsets(pieces.length[order])
    is_whole = np.zeros(len(order), bool)
    spans, _ = anchoring.repeats(
        np.frombuffer(data, np.uint8),
        offsets,
        pieces.anchor[order],
        pieces.key[order],
        is_whole,
    )

    masks = [np.zeros(len(text), bool) for text in texts]
    for text_index, start, repeat_length in zip(pieces.text, pieces.start, pieces.echo):
        masks[text_index][start : start + repeat_length] = True
    for piece_index, start, end in zip(spans.piece, spans.start, spans.end):
        shift = pieces.start[order[piece_index]] - offsets[piece_index]
        masks[pieces.text[order[piece_index]]][start + shift : end + shift] = True
    assert [mask.tolist() for mask in masks] == repeat_masks_by_brute_force(texts, 9)


def test_detects_duplicates_shared_passages_and_periodic_text(spark):
    rng = random.Random(1)
    base_text = random_text(rng, 400)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    at_threshold, below_threshold = (
        rng.randbytes(100).hex()[:length] for length in (200, 199)
    )
    texts = [
        base_text,
        base_text,
        apply_random_edits(rng, base_text, 6),
        "a" * 5000,
        "b" * 200,
        "c" * 201,
        "the " * 90 + "of " * 90,
        long_text,
    ]
    texts += [
        f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}" for _ in range(5)
    ] + [long_text[32_700:33_000]]
    texts += [
        f"{delimiter}{part}{delimiter}"
        for part in (at_threshold, below_threshold)
        for delimiter in "XY"
    ]
    texts += [at_threshold[:100], at_threshold[100:], random_text(rng, 300)]
    assert_matches_brute_force(make_dataframe(spark, enumerate(texts)), 200)


def test_detects_repeats_in_long_texts_differing_by_one_byte(spark):
    text = random.Random(4).randbytes(3_000_000).hex()
    docs_df = make_dataframe(spark, [(1, text), (2, f"{text[:1000]}!{text[1001:]}")])
    actual = [
        list(map(tuple, row.repeats))
        for row in with_repeats(docs_df).select("repeats").collect()
    ]
    assert actual == [[(0, 1000), (1001, len(text))]] * 2


@pytest.mark.parametrize("group_size", [6, 40])
def test_splitting_frequent_anchors_preserves_all_repeats(spark, group_size):
    rng = random.Random(2)
    shared_text = random_text(rng, 6)[:30]
    contexts = ["".join(rng.choices("abc", k=25)) for _ in range(240)]
    texts = [
        left + shared_text + right for left, right in zip(contexts[::2], contexts[1::2])
    ] + [random_text(rng, 20)] * 60
    assert_matches_brute_force(
        make_dataframe(spark, enumerate(texts)), 38, group_size=group_size
    )


def test_with_repeats_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(3)
    first, second, third = (random_text(rng, 80) for _ in range(3))
    rows = [
        (1, None),
        (2, ""),
        (3, first),
        (3, first),
        (3, second),
        (None, third),
        (None, third[:260]),
        (None, None),
    ]
    schema = "doc_id long, text string, key string, `a.b` int, repeats int, text_hash int, bytes int"
    docs_df = make_dataframe(spark, [(*row, "own", 1, 2, 3, 4) for row in rows], schema)
    assert_matches_brute_force(docs_df, 200)
    empty_df = with_repeats(docs_df.limit(0))
    assert empty_df.collect() == [] and empty_df.columns == [
        "doc_id",
        "text",
        "key",
        "a.b",
        "text_hash",
        "bytes",
        "repeats",
    ]


def test_strip_repeated_text_drops_partial_utf8_characters(spark):
    spans = [{"start": 2, "end": 5}, {"start": 12, "end": 14}]
    rows = [
        ("aéb😀c😀de", spans),
        ("😀", [{"start": 0, "end": 1}, {"start": 3, "end": 4}]),
        ("é", []),
        (None, []),
    ]
    docs_df = make_dataframe(
        spark, rows, "text string, repeats array<struct<start: long, end: long>>"
    )
    assert [
        row[0]
        for row in docs_df.select(strip_repeated_text("text", "repeats")).collect()
    ] == ["ace", "", "é", None]
