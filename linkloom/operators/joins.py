"""Skew-resistant equi-joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

_HASH, _SALT = "_key_hash", "_salt"
_HOT_KEY_FRACTION = 0.005
_SALTS_PER_PARTITION = 4
_BITMAP_WORDS = 2**21


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` of any size on columns of the same name.

    No broadcast is forced; Spark still broadcasts a side that it measures to be small. Otherwise adaptive
    query execution (AQE) splits skewed partitions, but only if both sides come directly from the join's
    own shuffle, which is not the case when one was just aggregated by the join key. Adding the key's hash
    to the join keys guarantees that shuffle. It also lets the sort compare numbers instead of IRIs, which
    share a 30-byte prefix. If AQE skew join handling is disabled, hot keys are salted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    helper_cols = [_HASH]
    df, lookup_df = (
        side.withColumn(_HASH, xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    if not _is_aqe_skew_join_enabled(df.sparkSession):
        df, lookup_df = _salt_hot_keys(df, lookup_df)
        helper_cols.append(_SALT)
    return df.join(lookup_df, helper_cols + join_keys, how).drop(*helper_cols)


def semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left semi joins its input to ``keys_df`` on all columns of ``keys_df``."""
    return lambda df: skew_join(df, keys_df, keys_df.columns, "left_semi")


def approx_semi_join_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return an approximate ``semi_join_filter`` that avoids shuffling its input but allows false positives.

    The keys are hashed into a bitmap of at most ``_BITMAP_WORDS`` rows regardless of the key count, so it
    can always be broadcast. Use it to prefilter a large input before a highly selective join.
    """
    key_hash = xxhash64(*keys_df.columns)
    word = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit = pmod(key_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = broadcast(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return lambda df: df.join(
        bitmap, (word == col("_word")) & (getbit("_bits", bit) == 1), "left_semi"
    )


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_broadcast_rows: int = 250_000,
) -> DataFrame:
    """Inner join to a materialized lookup table of any size, dropping most unmatched rows before any shuffle."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(on))
    return skew_join(approx_semi_join_filter(lookup_df.select(*on))(df), lookup_df, on)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def _salt_hot_keys(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across all salts and replicate its lookup rows for every salt.

    The salt is derived from the row's content and partition ID, so it is deterministic across task retries.
    """
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    is_hot = col(_HASH).isin(df.freqItems([_HASH], _HOT_KEY_FRACTION).first()[0])
    row_salt = when(
        is_hot, pmod(F.hash(*df.columns, spark_partition_id()), n_salts)
    ).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return df.withColumn(_SALT, row_salt), lookup_df.withColumn(
        _SALT, explode(all_salts)
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join documents to per-document results on a key that is unique on both sides.

    Expensive text processing follows these joins. The merge hint stops Spark from broadcasting highly
    compressed documents, which would limit that processing to the few tasks that hold the results.
    """
    return documents.join(results.hint("merge"), on, how)
