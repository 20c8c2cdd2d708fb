import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from changewatch.llm import queries
from changewatch.llm.sharding import assign_shards, load_map, rebalance, write_shards
from tests.builders import rows
from tests.comparison import get_sample_dir
from tests.llm.corpus import (
    make_documents_df,
    extra_columns_unchanged,
    make_edge_case_records,
    generate_text,
)


def compute_shard_loads(slot_map, slot_bytes):
    shard_bytes = Counter()
    for shard, size in zip(slot_map.shard_of_slot, slot_bytes):
        shard_bytes[shard] += size
    return shard_bytes


def assert_contiguous_positions(shard_positions):
    sizes = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, pos) for shard in sorted(sizes) for pos in range(sizes[shard])
    ]


def test_shards_sample_evenly_without_python_udfs(spark):
    data_dir = get_sample_dir("sf0.01")
    shards_df = queries.document_shards(spark, data_dir)
    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_positions(rows(shards_df, "shard", "slot"))
    sizes = dict(rows(shards_df.groupBy("shard").sum("size")))
    assert list(sizes) == list(range(24))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert "Python" not in shards_df._jdf.queryExecution().executedPlan().toString()


def test_writes_each_edge_case_row_exactly_once(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_records()).withColumn(
        "shard", lit("replaced")
    )
    write_shards(
        assign_shards(docs_df, str(tmp_path / "map"), 3), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert_contiguous_positions(rows(written_df, "shard", "position"))
    assert extra_columns_unchanged(written_df)


def test_distributes_duplicate_texts_across_shards(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n if n % 3 else 0)) for n in range(900)]
    )
    assigned_df = assign_shards(docs_df, str(tmp_path), 6)
    duplicate_counts = rows(
        assigned_df.filter("doc_id % 3 = 0").groupBy("shard").count(), "count"
    )
    assert len(duplicate_counts) == 6 and max(duplicate_counts) < (100,)


def test_reuses_stored_map_and_rebalances_when_shard_count_changes(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, n % 90)) for n in range(2000)]
    )
    map_dir = str(tmp_path)
    before = rows(assign_shards(docs_df, map_dir, 4), "doc_id", "shard", "map_version")
    rerun_df = assign_shards(docs_df.repartition(5), map_dir, 4)
    assert rows(rerun_df, "doc_id", "shard", "map_version") == before
    after = rows(assign_shards(docs_df, map_dir, 5), "doc_id", "shard", "map_version")
    assert {version for *_, version in after} == {2}
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < len(before) / 4
    assert [load_map(spark, map_dir, version).n_shards for version in (1, 2, None)] == [
        4,
        5,
        5,
    ]
    with pytest.raises(ValueError, match="8192 slots"):
        assign_shards(docs_df, map_dir, 5, n_slots=1024)


def test_skips_incomplete_map_version(spark, tmp_path):
    (tmp_path / "version=1").mkdir()
    assigned_df = assign_shards(make_documents_df(spark, [(1, "a")]), str(tmp_path), 2)
    assert rows(assigned_df, "map_version") == [(2,)]


@pytest.mark.parametrize(
    ("n_shards", "most_moved"), [(10, 0.09), (11, 0.15), (7, 0.35)]
)
def test_rebalance_removes_skew_with_limited_data_movement(n_shards, most_moved):
    sizes = [100 + slot % 50 for slot in range(2000)]
    initial_map = rebalance(None, sizes, 10, 0.02)
    skewed_sizes = [
        size if shard else 2 * size
        for size, shard in zip(sizes, initial_map.shard_of_slot)
    ]
    rebalanced_map = rebalance(initial_map, skewed_sizes, n_shards, 0.02)
    assert (
        max(compute_shard_loads(rebalanced_map, skewed_sizes).values())
        < 1.02 * sum(skewed_sizes) / n_shards
    )
    assignments = zip(
        skewed_sizes, initial_map.shard_of_slot, rebalanced_map.shard_of_slot
    )
    assert sum(size for size, old, new in assignments if old != new) < most_moved * sum(
        skewed_sizes
    )
    assert rebalance(rebalanced_map, skewed_sizes, n_shards, 0.02) is rebalanced_map


def test_empty_input_assigns_slots_round_robin(spark, tmp_path):
    assert assign_shards(
        make_documents_df(spark, []), str(tmp_path), 3, n_slots=6
    ).isEmpty()
    assert load_map(spark, str(tmp_path)).shard_of_slot == (0, 1, 2, 0, 1, 2)
