"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, source mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.llm import queries
from gapcast.llm.mixing import assign_cyclic_weights, mix
from gapcast.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from gapcast.llm.packing import pack_pieces
from gapcast.llm.repeats import strip_repeated_text, with_repeats
from gapcast.llm.words import word_count
from gapcast.session import new_work_folder
from gapcast.sources.tables import load_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
AVG_BYTES_PER_TOKEN = 4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated as empty.
    """
    score = queries.quality_model(spark, sf_dir).score("text")
    return docs.select(*COLUMNS).where(score >= queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster.

    Rows with the same id are reduced to one. Rows with a null id or no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilaritySettings(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage, and drop documents that become empty.

    A character is removed if any of its bytes is in a repeat, and ``n_chars`` is recomputed. Rows without
    repeats, including those with null or empty text, pass through unchanged.
    """
    repeats_df = with_repeats(docs.select(*COLUMNS), queries.MIN_REPEAT_BYTES)
    has_repeats = F.size("repeats") > 0
    stripped_df = repeats_df.withColumn(
        "text",
        F.when(has_repeats, strip_repeated_text("text", "repeats")).otherwise(
            F.col("text")
        ),
    )
    stripped_df = stripped_df.withColumn(
        "n_chars", F.when(has_repeats, F.length("text")).otherwise(F.col("n_chars"))
    )
    return stripped_df.where(~has_repeats | (F.col("n_chars") > 0)).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id, so that word counts per source match the source weights.

    A null source forms its own group. Rows with no words are excluded.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix(docs.select(*COLUMNS), weights, word_count("text"), queries.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ``ids``, ``sequence_id`` and ``offset``.

    Duplicate documents are each packed. Null or empty text yields only the end-of-text token.
    """
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    expected_pieces = n_docs + (n_bytes or 0) / (
        AVG_BYTES_PER_TOKEN * queries.SEQUENCE_CAPACITY.tokens
    )
    return pack_pieces(
        queries.document_pieces(docs),
        queries.SEQUENCE_CAPACITY,
        expected_pieces=expected_pieces,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to a new directory under ``spark.checkpoint.dir``; only the final one is retained.
    """
    work_dir = new_work_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(str(work_dir / name))
        if previous_output:
            previous_output.discard()
        docs = spark.read.schema(result.schema).parquet(str(work_dir / name))
        previous_output = work_dir / name
    return docs
