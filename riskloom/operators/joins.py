"""Many-to-one lookup joins for fact tables with skewed join keys."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.storage.scratch import materialize

# Applies unless the session sets spark.sql.autoBroadcastJoinThreshold. Spark's own default is
# lower because it applies to compressed file size, while this applies to in-memory size.
BROADCAST_THRESHOLD_BYTES = 64 * 1024**2

# Lookups this small are not worth a shuffle, so broadcast them even if auto-broadcast is disabled.
TINY_BYTES = 128 * 1024

# Per-task size limit for the hash table in a shuffle hash join, which cannot spill to disk.
MAX_HASH_TABLE_BYTES = 64 * 1024**2

# A key is hot if its rows exceed 1 / SLICES_PER_PARTITION of an average shuffle partition.
SLICES_PER_PARTITION = 8


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, with skew handling.

    The lookup is scanned to estimate its size, so it should be materialized. A small one is broadcast.
    Otherwise both sides are shuffled and hot keys are salted. ``key_counts`` holds the ``row_count``
    of each key in ``fact_df``; passing it avoids an extra scan of the fact table. Likewise, passing
    the row count as ``lookup_rows`` avoids the size scan if the lookup has no string columns.
    """
    spark = fact_df.sparkSession
    lookup_bytes = _estimate_size_bytes(lookup_df, lookup_rows)
    if lookup_bytes <= _get_broadcast_threshold(spark):
        joined_df = fact_df.join(F.broadcast(lookup_df), key, "left")
    else:
        if key_counts is None:
            key_counts = materialize(
                fact_df.groupBy(key).agg(F.count("*").alias("row_count"))
            )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        left_df, right_df = _salt_hot_keys(
            fact_df, lookup_df, key, key_counts, SLICES_PER_PARTITION * num_partitions
        )
        # Prefer a shuffle hash join to avoid sorting the fact table.
        join_hint = (
            "shuffle_hash"
            if lookup_bytes / num_partitions <= MAX_HASH_TABLE_BYTES
            else "merge"
        )
        joined_df = left_df.join(right_df.hint(join_hint), [key, "_salt"], "left")
    return joined_df.select(
        *fact_df, *(joined_df[name] for name in lookup_df.columns if name != key)
    )


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows before a join with ``filter_df``, if its keys are small enough to broadcast.

    Spark cannot broadcast the preserved side of an outer join, so without this a small update would
    shuffle the entire target table. Key matching is null-safe. ``filter_df`` should be materialized.
    """
    keys_df = filter_df.select(F.col(key).alias("_wanted"))
    if _estimate_size_bytes(keys_df) > _get_broadcast_threshold(df.sparkSession):
        return df
    return df.join(
        F.broadcast(keys_df), F.col(key).eqNullSafe(F.col("_wanted")), "semi"
    )


def _salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    num_salt_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's fact rows across ``_salt`` values and replicate its lookup row for each salt."""
    key_share = F.col("row_count") / key_counts.agg(F.sum("row_count")).scalar()
    hot_keys_df = key_counts.select(
        key, F.ceil(key_share * num_salt_buckets).cast("int").alias("_slices")
    )
    # There are fewer than `num_salt_buckets` hot keys. Collect them to the driver so that both
    # sides of the join are guaranteed to use the same hot keys and bucket counts.
    hot_keys_df = hot_keys_df.filter("_slices > 1")
    hot_keys_df = F.broadcast(
        fact_df.sparkSession.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)
    )
    buckets_per_key = F.coalesce("_slices", F.lit(1))

    # A retried task sees the same rows under the same partition id, so the salt is deterministic.
    # Unlike a row hash, it also spreads duplicate rows. Null keys never match, so they can use any bucket.
    fact_salt = F.spark_partition_id() % F.when(
        F.isnull(key), num_salt_buckets
    ).otherwise(buckets_per_key)
    lookup_salt = F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    return (
        fact_df.join(hot_keys_df, key, "left")
        .withColumn("_salt", fact_salt)
        .drop("_slices"),
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("_salt", lookup_salt)
        .drop("_slices"),
    )


def _estimate_size_bytes(df: DataFrame, rows: int | None = None) -> int:
    """Estimate the uncompressed size of a DataFrame with numeric, timestamp and string columns."""
    string_columns = [
        df[field.name] for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = 8 * (len(df.columns) + 2)
    if rows is not None and not string_columns:
        return rows * fixed_bytes
    return (
        df.agg(
            F.sum(F.octet_length(F.concat_ws("", *string_columns)) + fixed_bytes)
        ).first()[0]
        or 0
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_THRESHOLD_BYTES)
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return max(
        int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0), TINY_BYTES
    )
