"""Helpers for joining, numbering and parsing rows at scale while avoiding data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from changewatch.sources.scratch import materialize

ROWS_PER_SHARD = 500_000

# Maximum number of hot keys that salted_join broadcasts. A key outside the top 10,000 holds less
# than 1/10,000 of the rows and is joined without salting.
MAX_SPREAD_KEYS = 10_000

# Bitmap size for with_bloom_filter_flag: at most 2**20 rows of 64 bits are broadcast.
FILTER_BITS = 2**26


def with_bloom_filter_flag(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a flag that is true for every row whose key is in the single-column table ``keys``.

    ``df`` is not shuffled. The keys are hashed into a fixed-size Bloom filter, so false positives
    are possible: under 2% with a million keys.
    """
    bit = pmod(xxhash64(*keys.columns), lit(FILTER_BITS))
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    bitmap = keys.groupBy(word.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    is_hit = coalesce(col("filter_bits").bitwiseAND(mask) != 0, lit(False))
    probed = df.withColumn("filter_word", word).join(
        broadcast(bitmap), "filter_word", "left"
    )
    return probed.select(*df.columns, is_hit.alias(name))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform an inner or left join, salting the keys that are skewed in ``left``.

    Adaptive query execution splits skewed partitions only if both sides come directly from a
    shuffle, which is not true of a side just aggregated by the join key. Here a hot key's rows are
    hashed into shards, and only its matching rows in ``right`` are replicated, once per shard.
    Rows in ``left`` should be distinct, because duplicates hash to the same shard.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted on the left side")
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = broadcast(
        left.groupBy(keys)
        .count()
        .filter(col("count") > rows_per_shard)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SPREAD_KEYS)
        .select(*keys, ceil(col("count") / rows_per_shard).alias("n_shards"))
    )
    n_shards = coalesce("n_shards", lit(1))
    salted = left.join(hot_keys, keys, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_shards).alias("shard")
    )
    replicated = right.join(hot_keys, keys, "left").select(
        *right.columns, explode(sequence(lit(0), n_shards - 1)).alias("shard")
    )
    return salted.join(replicated, [*keys, "shard"], how).drop("shard")


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, without sending a whole group to one task.

    Rows are range-partitioned and sorted. A row's number is its position within its group in that
    partition plus the group's row count in earlier partitions. Range bounds come from a random
    sample, so the sorted rows are materialized before they are read twice.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = materialize(
        ordered.withColumns(
            {"range_no": spark_partition_id(), "place": monotonically_increasing_id()}
        ),
        "ranges",
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy("range_no")
    )
    offsets = (
        indexed.groupBy(*group_by, "range_no")
        .agg(count("*").alias("size"), F.max("place").alias("last_place"))
        .select(
            *group_by, "range_no", (running_total - col("last_place")).alias("shift")
        )
    )
    return indexed.join(offsets, [*group_by, "range_no"]).select(
        *df.columns, (col("place") + col("shift")).alias("row_no")
    )


def with_pushdown_barrier(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push one below a generator, so the values pass through a one-row generator.
    """
    row = struct(*[expr.alias(name) for name, expr in exprs.items()])
    passthrough_cols = [name for name in df.columns if name not in exprs]
    return df.select(*passthrough_cols, inline_outer(array(row)))
