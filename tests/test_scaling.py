import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from changewatch.operators import combining, components
from changewatch.operators.scaling import salted_join, with_row_numbers
from tests.builders import rows


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_skewed_key(spark, as_if_large, how):
    join_key = when(col("id") < 6000, 0).when(col("id") > 6500, col("id") % 50)
    skewed_df = spark.range(8000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("partner")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", how, rows_per_shard=100)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < joined_df.count() / 3


def test_row_numbers_match_window_row_number(spark, as_if_large):
    df = spark.range(5000).select(
        least(col("id") % 10, lit(2)).alias("group"),
        F.hex(xxhash64("id")).alias("code"),
    )
    row_no = row_number().over(Window.partitionBy("group").orderBy("code"))
    assert rows(with_row_numbers(df, ["group"], ["code"])) == rows(
        df.withColumn("row_no", row_no)
    )


def test_merge_stars_is_independent_of_edge_order(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(combining, "CHUNK_BYTES", 1)
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(500)]
    forward_df, reversed_df = (
        components._merge_stars(
            spark.createDataFrame(ordered_edges, "node int, parent int").coalesce(1)
        )
        for ordered_edges in (edges, edges[::-1])
    )
    assert rows(forward_df) == rows(reversed_df)


def reference_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        if left != right:
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_chain_star_and_random_edges(
    spark, as_if_large, configure, monkeypatch, shuffled
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(combining, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(components, "MAX_PASSES", 12)
    convergence_checks = []
    has_converged = components._is_settled
    monkeypatch.setattr(
        components,
        "_is_settled",
        lambda df: convergence_checks.append(1) or has_converged(df),
    )

    rng = random.Random(0)
    node_ids = [f"é\0{n:04d}" for n in range(3000)]
    if shuffled:
        rng.shuffle(node_ids)
    edges = list(zip(node_ids[:999], node_ids[1:1000], strict=True))
    edges += [(node_ids[1999], node_id) for node_id in node_ids[1000:2000]]
    edges += [tuple(rng.choices(node_ids[2000:], k=2)) for _ in range(600)]
    components_df = components.connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    )
    assert rows(components_df) == reference_connected_components(edges)
    assert 1 < len(convergence_checks) <= 12
