"""Queries that run the corpus operators on full tables with production settings, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.llm.backoff import StupidBackoff, score_documents
from gapcast.llm.mixing import TokenBudget, assign_cyclic_weights, with_copy_counts
from gapcast.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from gapcast.llm.packing import SequenceCapacity, pack_pieces
from gapcast.llm.posting_lists import IndexSettings, build_index
from gapcast.llm.quality import QualityModel, fit_quality_model
from gapcast.llm.repeats import strip_repeated_bytes, with_repeats
from gapcast.llm.tokens import tokenize_documents
from gapcast.llm.top_k import top_inner_products
from gapcast.llm.url_rules import (
    LISTED_RULE_SCHEMA,
    classify_urls,
    mine_block_rules,
    url_path,
)
from gapcast.llm.words import word_count
from gapcast.session import materialize
from gapcast.sources.tables import literal_table, load_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = TokenBudget(share=1.5, max_copies=2)
QUALITY_THRESHOLD = 0.7
MIN_REPEAT_BYTES = 200
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096, documents=256)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = with_copy_counts(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), "size", MIX_BUDGET
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against the allow and block rules.

    The first number in a page's path is its document id. A URL is labelled unwanted if that
    document is labelled toxic or low quality.
    """
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_ids = pages.select(
        "url",
        F.regexp_extract(url_path("url"), "[0-9]+", 0).try_cast("long").alias("doc_id"),
    )
    labels = load_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    mined_rules = mine_block_rules(url_doc_ids.distinct().join(labels, "doc_id"))
    listed_rules = literal_table(
        spark,
        [dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES],
        LISTED_RULE_SCHEMA,
    )
    return classify_urls(pages, listed_rules, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def top_quantised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with components quantised to ``floor(64 * x)``."""
    scaled = F.transform("embedding", lambda component: component.cast("double") * 64)
    quantised = F.transform(
        scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double")
    )
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    top_matches = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)
    return top_matches.withColumn("score", F.col("score").try_cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum of every document piece."""
    pieces = document_pieces(load_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        load_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=2, percent=80),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans that are repeated in the corpus, and hash the remaining bytes."""
    annotated = with_repeats(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        MIN_REPEAT_BYTES,
    )
    return annotated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(strip_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_documents(
        load_table(spark, data_dir, "documents"), StupidBackoff(order=3, discount=0.4)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th embedding."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return build_index(embeddings, IndexSettings(k=10)).search(
        embeddings.where("vec_id % 100 = 0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 25% holdout set."""
    score = quality_model(spark, data_dir).score("text").alias("score")
    scored = load_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    train_labels = load_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(load_table(spark, data_dir, "documents"), train_labels)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return tokenize_documents(
        docs,
        os.path.join(folder, TOKENIZER_FILE),
        SEQUENCE_CAPACITY.longest_piece,
        END_OF_DOCUMENT,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
