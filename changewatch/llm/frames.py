"""Helpers for joining decisions back to their documents without needlessly shuffling text.

Decisions use ``doc_id`` and ``text_hash`` as the join key, so rows whose id is null or shared with
a different text each get their own decision.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    struct,
    xxhash64,
)

from changewatch.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

# Config key and default for the broadcast threshold, in bytes of row data.
BROADCAST_SETTING = "spark.changewatch.llm.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` for every row."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a struct that sorts rows by document key, null ids last, then by ``tiebreakers``."""
    return struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY, *tiebreakers)


def assign_group_representatives(members: DataFrame, member_col: str) -> DataFrame:
    """Assign each member the minimum ``first`` in its ``root`` group; a null root is a singleton.

    Every step is materialized, since Spark splits a skewed group across tasks only if neither side
    of the join comes directly from an aggregation.
    """
    root = coalesce("root", member_col).alias("root")
    members = materialize(members.select(member_col, "first", root), "group-members")
    representatives = materialize(
        members.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    return materialize(
        members.drop("first").join(representatives, "root").drop("root"), "group-labels"
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the limit.

    A larger DataFrame is returned unchanged and falls back to a shuffle join with the same result.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def join_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``decisions`` onto ``docs`` as a uniquely named struct column, null if unmatched.

    Returns the DataFrame and column name. ``decisions`` must have at most one row per document key.
    """
    decision_col = f"decision_{uuid.uuid4().hex}"
    decision = col(decision_col)
    join_condition = col("doc_id").eqNullSafe(decision.doc_id) & (
        xxhash64("text") == decision.text_hash
    )
    return (
        docs.join(
            decisions.select(struct("*").alias(decision_col)), join_condition, "left"
        ),
        decision_col,
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array from a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(list(values))), "array<long>")
