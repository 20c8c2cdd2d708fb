"""Round-trip audit of formatted conversations to detect data loss and incorrect loss masks."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct, transform
from pyspark.sql.pandas.types import from_arrow_schema

from changewatch.llm.chat_template import CHATML, ChatTemplate, unescape

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "problem": pa.string(),
    }
)


def audit_formatted(parts: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Compute counts and digests per conversation using only ``format_conversations`` output.

    ``turns_sha256`` hashes each turn parsed from the text as role, newline, text, newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped segments that contribute to the loss.
    Digests are order-dependent, so a conversation's parts are streamed sequentially in one task.
    """
    mask = transform(
        "segments",
        lambda segment: struct(
            length(segment.text).alias("n"), segment.loss.alias("loss")
        ),
    )
    masked_parts = parts.select(
        "conv_id", "part", "problem", "formatted", mask.alias("mask")
    )
    sorted_parts = masked_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        partial(_audit_batches, template=template), from_arrow_schema(_AUDIT_SCHEMA)
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    conversations = groupby(parts, lambda part: (part["conv_id"], part["problem"]))
    audit_rows = (
        {
            "conv_id": conv_id,
            "problem": problem,
            **_compute_digests(conv_parts, template),
        }
        for (conv_id, problem), conv_parts in conversations
    )
    while rows := list(islice(audit_rows, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.read_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        end_offsets = accumulate(segment["n"] for segment in part["mask"])
        for segment, end in zip(part["mask"], end_offsets):
            if segment["loss"]:
                text = unescape(part["formatted"][end - segment["n"] : end])
                counts["loss_chars"] += len(text)
                loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
