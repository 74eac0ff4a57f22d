"""Digests of formatted conversations, used to verify that formatting is lossless and the loss mask is correct."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from lorehouse.llm.chat import ChatTemplate, decode_conversations
from lorehouse.llm.tasks import (
    Batches,
    arrow_schema,
    batch_rows,
    map_batches,
    split_batches,
)
from lorehouse.sources.scratch import materialize

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROW_BYTES = 200


def conversation_digests(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one digest row per conversation, decoding the ids and masks of ``formatted_df`` in a single pass.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the text selected by the loss mask. SHA-256 is sequential, so the parts of a split conversation are decoded in
    their existing partitions and then hashed incrementally in order. Single-part conversations are not shuffled.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def compute_digests(batches: Batches) -> Batches:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, parts)
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        return batch_rows(digests, schema, lambda _: _ROW_BYTES)

    parts_df = materialize(_build_transcripts(formatted_df, template))
    single_part_df = parts_df.where("is_whole").selectExpr(
        "conv_id",
        "n_turns",
        "text AS turns_sha256",
        "loss_chars",
        "loss_text AS loss_sha256",
        "formatted_chars",
    )
    multi_part_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        map_batches(multi_part_df, compute_digests, _DIGEST_SCHEMA)
    )


def _build_transcripts(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts, ``text`` and ``loss_text``. Both texts are hashed for single-part conversations."""
    transcript_sql = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return decode_conversations(formatted_df, template).selectExpr(
        *("conv_id", "part", "is_whole"),
        "bigint(size(turns)) AS n_turns",
        "bigint(length(loss_text)) AS loss_chars",
        "n_chars AS formatted_chars",
        f"if(is_whole, sha2({transcript_sql}, 256), {transcript_sql}) AS text",
        "if(is_whole, sha2(loss_text, 256), loss_text) AS loss_text",
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
