import math
import random
from collections import Counter

import pytest

from gapcast.llm.backoff import StupidBackoff, score_documents
from tests.llm.corpus import make_dataframe, tokenize_words


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count n-grams up to ``order``. The empty n-gram counts words; n-grams of only start tokens count documents."""
    words = tokenize_words(text)
    padded = [None] * order + words
    ngram_counts = Counter(
        tuple(padded[end - n : end])
        for n in range(1, order + 1)
        for end in range(order, len(padded) + 1)
    )
    return ngram_counts + Counter({(): len(words)}) if words else Counter()


def score_by_brute_force(
    text: str | None, corpus_counts: Counter, doc_counts: Counter, order: int
) -> tuple[float, list[int]]:
    def count_excluding_doc(ngram: list) -> int:
        return corpus_counts[tuple(ngram)] - doc_counts[tuple(ngram)]

    padded = [None] * order + tokenize_words(text)
    log10_score = 0.0
    matches = [0] * (order + 1)
    for end in range(order + 1, len(padded) + 1):
        n = next(
            (
                n
                for n in range(order, 0, -1)
                if count_excluding_doc(padded[end - n : end])
            ),
            0,
        )
        ngram = padded[end - n : end]
        log10_score += math.log10(
            0.4 ** (order - n)
            * (
                count_excluding_doc(ngram) / count_excluding_doc(ngram[:-1])
                if n
                else 1 / (count_excluding_doc([]) + 1)
            )
        )
        matches[n] += 1
    return log10_score, matches


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    vocabulary = ["the"] * 30 + ["The", "É", "é"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [
        None,
        "",
        " \n",
        "unheard of",
        texts[0],
        " ".join(rng.choices(vocabulary, k=20_000)),
    ]
    rows = [
        (doc_id, text, rng.choice([True, True, False, None]))
        for doc_id, text in enumerate(texts)
    ]
    counts_by_doc = [
        count_ngrams(text if is_train else "", order) for _, text, is_train in rows
    ]
    corpus_counts = sum(counts_by_doc, Counter())

    docs_df = make_dataframe(spark, rows, "doc_id long, text string, block boolean")
    results = score_documents(
        docs_df, StupidBackoff(order), train_col="block", ngrams_per_partition=3000
    ).collect()
    assert sorted(row.doc_id for row in results) == list(range(len(texts)))
    for row in results:
        log10_score, matches = score_by_brute_force(
            texts[row.doc_id], corpus_counts, counts_by_doc[row.doc_id], order
        )
        assert (row.log10_score, row.matches, row.n_words) == (
            pytest.approx(log10_score),
            matches,
            sum(matches),
        )
        assert row.perplexity == (
            pytest.approx(10 ** (-log10_score / row.n_words)) if row.n_words else None
        )


def test_scores_match_hand_computed_values_with_null_and_duplicate_ids(spark):
    docs_df = make_dataframe(spark, [(1, "a b"), (1, "a b"), (None, "b c")])
    results = sorted(
        (row.log10_score, row.doc_id)
        for row in score_documents(docs_df, StupidBackoff(2)).collect()
    )
    unseen_start_score = 0.4 * 2 / 4
    unseen_word_score = 0.4**2 / 5
    duplicate_score = pytest.approx(math.log10(1 / 2 * 1 / 1))
    assert results == [
        (pytest.approx(math.log10(unseen_start_score * unseen_word_score)), None),
        (duplicate_score, 1),
        (duplicate_score, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    results = score_documents(make_dataframe(spark, rows)).collect()
    assert [tuple(row) for row in results] == [(1, 0, 0.0, [0, 0, 0, 0], None)] * len(
        rows
    )
