"""Shard records using a fixed set of virtual slots.

Each record's key always hashes to the same one of several thousand slots. A small, versioned map
assigns slots to shards based on their size in bytes. When the data or the shard count changes, the
next version reassigns only the slots that must move. Records are processed entirely with built-in
Spark functions, and only one row per slot is collected to the driver.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from changewatch.llm.frames import long_array
from changewatch.sources import files

# Enough for a few hundred shards. A corpus needs at least 20 slots per shard.
DEFAULT_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards."""

    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus 8 for its ID."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def assign_shards(
    df: DataFrame,
    map_dir: str,
    n_shards: int,
    key_cols: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
    n_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (gapless within a shard) and ``map_version``.

    Uses the latest map in ``map_dir``. A new version is saved first if none exists, if ``n_shards``
    has changed, or if moving slots helps a shard that is more than ``tolerance`` over target size.

    Null keys are hashed like any other value, and a null ``size`` counts as 0. The default key
    avoids skew from duplicate texts and null IDs. Rows with equal keys are all kept, at adjacent
    positions. Records are never split, so one that exceeds the target size produces an oversized
    shard. An empty input yields no rows and a round-robin slot map. Existing columns with the four
    output names are overwritten.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")
    spark = df.sparkSession
    slot = pmod(xxhash64(*key_cols), lit(n_slots)).cast("int")
    slot_bytes, row_counts = _collect_slot_stats(
        df, slot, record_size() if size is None else size, n_slots
    )
    stored_map = load_map(spark, map_dir)
    slot_map = rebalance(stored_map, slot_bytes, n_shards, tolerance)
    if slot_map != stored_map:
        slot_map = save_map(spark, map_dir, slot_map)

    # A shard concatenates its slots in order, so the window can partition by slot, not by shard.
    slot_start = get(long_array(_slot_start_positions(slot_map, row_counts)), slot)
    offset_in_slot = row_number().over(Window.partitionBy(slot).orderBy(*key_cols)) - 1
    return df.withColumns(
        {
            "virtual_slot": slot,
            "shard": get(long_array(slot_map.shard_of_slot), slot).cast("int"),
            "position": slot_start + offset_in_slot,
            "map_version": lit(slot_map.version),
        }
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to new ``shard=N`` partitions without a shuffle."""
    df.sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(
        output_dir
    )


def rebalance(
    previous: SlotMap | None, slot_bytes: Sequence[int], n_shards: int, tolerance: float
) -> SlotMap:
    """Return the next version of the slot map, or ``previous`` itself if no slot has to move.

    Oversized shards release slots totaling at most their excess bytes. These slots, and those of
    removed shards, are greedily reassigned to the least-loaded shard, largest first.
    """
    if previous and len(previous.shard_of_slot) != len(slot_bytes):
        raise ValueError(f"the stored map has {len(previous.shard_of_slot)} slots")
    assignments = (
        list(previous.shard_of_slot) if previous else [n_shards] * len(slot_bytes)
    )
    loads = [0] * n_shards
    for shard, n_bytes in zip(assignments, slot_bytes):
        if shard < n_shards:
            loads[shard] += n_bytes
    target_load = sum(slot_bytes) / n_shards
    same_shard_count = previous is not None and previous.n_shards == n_shards
    if same_shard_count and max(loads) <= target_load * (1 + tolerance):
        return previous

    slots_to_move = []
    for slot in sorted(range(len(assignments)), key=lambda slot: -slot_bytes[slot]):
        shard, n_bytes = assignments[slot], slot_bytes[slot]
        if shard >= n_shards:
            slots_to_move.append(slot)
        elif 0 < n_bytes <= loads[shard] - target_load:
            loads[shard] -= n_bytes
            slots_to_move.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_move:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        # Assign empty slots round-robin so that future records are also evenly distributed.
        assignments[slot] = shard if slot_bytes[slot] else slot % n_shards
    if same_shard_count and tuple(assignments) == previous.shard_of_slot:
        return previous
    return SlotMap(
        previous.version + 1 if previous else 1, n_shards, tuple(assignments)
    )


def save_map(spark: SparkSession, map_dir: str, slot_map: SlotMap) -> SlotMap:
    """Save a slot map as the Parquet table ``version=N`` and return it with that version.

    Version numbers from incomplete writes are not reused.
    """
    version = max(_list_versions(spark, map_dir), default=0) + 1
    entries = posexplode(long_array(slot_map.shard_of_slot)).alias(
        "virtual_slot", "shard"
    )
    map_df = spark.range(1, numPartitions=1).select(entries)
    map_df = map_df.withColumn("n_shards", lit(slot_map.n_shards))
    map_df.write.parquet(f"{map_dir}/version={version}")
    return replace(slot_map, version=version)


def load_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load the given slot map version, or else the latest committed one (None if none exists)."""
    if version is None:
        committed_versions = [
            candidate
            for candidate in _list_versions(spark, map_dir)
            if files.exists(spark, f"{map_dir}/version={candidate}/_SUCCESS")
        ]
        if not committed_versions:
            return None
        version = max(committed_versions)
    entries = sorted(spark.read.parquet(f"{map_dir}/version={version}").collect())
    return SlotMap(
        version, entries[0].n_shards, tuple(entry.shard for entry in entries)
    )


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    name_parts = (name.partition("=") for name in files.list_directory(spark, map_dir))
    return [int(version) for prefix, _, version in name_parts if prefix == "version"]


def _collect_slot_stats(
    df: DataFrame, slot: Column, size: Column, n_slots: int
) -> tuple[list[int], list[int]]:
    slot_bytes = [0] * n_slots
    row_counts = [0] * n_slots
    for slot_id, n_bytes, count in (
        df.groupBy(slot).agg(F.sum(size), F.count("*")).collect()
    ):
        slot_bytes[slot_id], row_counts[slot_id] = n_bytes or 0, count
    return slot_bytes, row_counts


def _slot_start_positions(slot_map: SlotMap, row_counts: Sequence[int]) -> list[int]:
    shard_offsets = [0] * slot_map.n_shards
    start_positions = []
    for shard, count in zip(slot_map.shard_of_slot, row_counts):
        start_positions.append(shard_offsets[shard])
        shard_offsets[shard] += count
    return start_positions
