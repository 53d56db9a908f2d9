"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcast.functions.columns import ColumnOrName, quoted
from gapcast.operators.skew import join_by_group
from gapcast.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 8 << 20

_MAX_SALTED_KEYS = 10_000
_ROWS_PER_SALT = 256
_BITMAP_INDEX_BITS = 20


def join_salted(
    df: DataFrame, groups_df: DataFrame, key: str, size: str, *salt_cols: ColumnOrName
) -> DataFrame:
    """Inner join ``df`` to ``groups_df``, which has one row per non-null ``key`` with its row count in ``size``.

    Skewed keys are salted with a hash of ``salt_cols`` to distribute their rows across tasks. Only the 10,000
    most frequent keys are broadcast for salting; any other key holds less than 1/10,000 of the rows.
    """
    hot_keys = F.broadcast(
        _find_skewed_keys(groups_df, key, size).select(
            key, _ways(df.sparkSession, size).alias("_ways")
        )
    )
    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = groups_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [key, "_salt"])
        .drop("_salt")
    )


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_col: ColumnOrName,
    right_salt_col: ColumnOrName,
) -> DataFrame:
    """Perform a null-safe inner join on ``keys`` that may be skewed on either or both sides.

    Each side salts its skewed keys with a hash of its salt column, and each pair of salts (a tile) is joined
    independently. Rows of a skewed key that is missing from the other side are dropped before the shuffle. Both
    sides are scanned twice; the first scan reads only the keys, to broadcast the hashes of the 10,000 most frequent.
    """
    key_hash = F.xxhash64(*keys)
    hashes_df = (
        left.select(key_hash, F.lit(True))
        .union(right.select(key_hash, F.lit(False)))
        .toDF("_digest", "is_left")
    )
    side_counts = F.count_if("is_left").alias("_down"), F.count_if(
        ~F.col("is_left")
    ).alias("_across")
    skewed_df = _find_skewed_keys(
        hashes_df.groupBy("_digest").agg(F.count("*").alias("rows"), *side_counts),
        "_digest",
        "rows",
    )
    salt_counts = (
        _ways(left.sparkSession, axis).alias(axis) for axis in ("_down", "_across")
    )
    hot_keys = F.broadcast(skewed_df.select("_digest", *salt_counts))

    def assign_tiles(
        df: DataFrame, salt_col: ColumnOrName, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(axis, F.lit(1)) for axis in (salt_axis, replica_axis)
        )
        tile_cols = {
            salt_axis: F.pmod(F.xxhash64(salt_col), num_salts),
            replica_axis: F.explode(F.sequence(F.lit(0), num_replicas - 1)),
        }
        return (
            df.join(hot_keys, key_hash == F.col("_digest"), "left")
            .where(num_replicas > 0)
            .withColumns(tile_cols)
            .drop("_digest")
        )

    tiled_dfs = assign_tiles(left, left_salt_col, "_down", "_across"), assign_tiles(
        right, right_salt_col, "_across", "_down"
    )
    return join_by_group(*tiled_dfs, [*keys, "_down", "_across"]).drop(
        "_down", "_across"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: ColumnOrName
) -> DataFrame:
    """Inner join to ``lookup_df``, using a broadcast join if its measured size is small and a tiled join otherwise."""
    row_struct = F.struct(*map(quoted, lookup_df.columns))
    if (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(row_struct)))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return join_by_group(df, F.broadcast(lookup_df), [key])
    return join_tiled(df, lookup_df, [key], salt_col, row_struct)


def _find_skewed_keys(groups_df: DataFrame, key: str, size: str) -> DataFrame:
    return (
        groups_df.where(F.col(size) > _ROWS_PER_SALT)
        .orderBy(F.desc(size), key)
        .limit(_MAX_SALTED_KEYS)
    )


def _ways(spark: SparkSession, size: str) -> Column:
    return F.least(
        F.ceil(F.col(size) / _ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(spark))
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys_df``, so that a later join does not shuffle the rest.

    The keys are hashed into a broadcast bitmap of at most 2**20 words. With tens of millions of keys it
    saturates and the false positive rate rises, but its size stays bounded and it has no false negatives.
    """
    word_index = F.shiftrightunsigned(F.xxhash64(key), 64 - _BITMAP_INDEX_BITS)
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({quoted(key)}) & 63))")
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    return df.join(
        bitmap,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def left_join_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``df`` to the ``key`` column of ``lookup_df``, allowing arbitrary column names in ``df``.

    The other columns of ``lookup_df`` replace columns of the same name.
    """
    added_cols = [name for name in lookup_df.columns if name != "key"]
    retained_cols = [df[quoted(name)] for name in df.drop(*added_cols).columns]
    return df.join(lookup_df, key == lookup_df["key"], "left").select(
        *retained_cols, *(lookup_df[name] for name in added_cols)
    )
