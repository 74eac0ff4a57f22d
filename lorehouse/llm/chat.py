"""Format conversations as token ids with a loss mask for fine-tuning.

Each turn is rendered as ``<turn>role<text>content</turn>``. Role and content are tokenized separately, and the three
markers are inserted as ids outside the vocabulary, so no token spans a boundary and content cannot inject a marker.
The mask is computed from the prefix sums of the segment lengths.

To make the rendered text as safe as the ids, markers and special tokens inside a role or content are escaped with a
backslash after their first character, and literal backslashes are doubled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.encoders import Encoder, load_encoder
from lorehouse.llm.tasks import Batches, arrow_schema, batch_rows, map_batches
from lorehouse.llm.texts import null_to_empty
from lorehouse.llm.vocabulary import read_tokenizer
from lorehouse.operators.sequences import order_within_keys, sum_before, total

MARKERS = ("<turn>", "<text>", "</turn>")

_PART_SCHEMA = "conv_id long, part long, is_whole boolean"
_FORMATTED_SCHEMA = (
    f"{_PART_SCHEMA}, text string, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = f"{_PART_SCHEMA}, n_chars long, turns array<struct<role: string, text: string>>, loss_text string"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template defined by the contents of a tokenizer file and the loss mask settings.

    The loss covers the content of turns by ``trained_roles`` and, optionally, their end-of-turn markers.
    """

    tokenizer: str
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False

    @classmethod
    def from_file(cls, tokenizer_file: str, **options) -> ChatTemplate:
        return cls(read_tokenizer(tokenizer_file), **options)

    @property
    def first_marker_id(self) -> int:
        """The first of the consecutive token ids assigned to ``MARKERS``."""
        return self._encoder.id_limit

    def assemble(self, turns: Sequence[dict]) -> dict:
        """Render and tokenize turns into ``text``, ``input_ids`` and ``loss_mask``."""
        start_id, text_id, end_id = (
            [self.first_marker_id + index] for index in range(len(MARKERS))
        )
        rendered, segments, segment_mask = [], [], []
        for turn in turns:
            role = self._escape(turn["role"])
            content = self._escape(turn["text"])
            is_trained = turn["role"] in self.trained_roles
            rendered += [MARKERS[0], role, MARKERS[1], content, MARKERS[2]]
            segments += [
                start_id,
                self._encoder.encode(role),
                text_id,
                self._encoder.encode(content),
                end_id,
            ]
            segment_mask += [
                False,
                False,
                False,
                is_trained,
                is_trained and self.train_on_turn_end,
            ]
        offsets = np.cumsum([0, *map(len, segments)])
        input_ids = np.empty(offsets[-1], np.int32)
        loss_mask = np.empty(offsets[-1], bool)
        for start, end, segment, is_trained in zip(
            offsets, offsets[1:], segments, segment_mask
        ):
            input_ids[start:end], loss_mask[start:end] = segment, is_trained
        return {
            "text": "".join(rendered),
            "input_ids": input_ids,
            "loss_mask": loss_mask,
        }

    def take_apart(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> dict:
        """Decode ids into ``turns``, the ``loss_text`` selected by the mask, and the rendered length ``n_chars``."""
        marker_positions = np.flatnonzero(input_ids >= self.first_marker_id)
        mask_cumsum = np.cumsum(loss_mask)
        n_chars = sum(
            len(MARKERS[n]) for n in input_ids[marker_positions] - self.first_marker_id
        )
        segments = []
        loss_segments = []
        for start, end in pairwise(marker_positions.tolist()):
            ids = input_ids[start + 1 : end]
            n_chars += len(rendered := self._decode(ids))
            segments.append(_unescape(rendered))
            if (n_loss_tokens := mask_cumsum[end - 1] - mask_cumsum[start]) == len(ids):
                loss_segments.append(segments[-1])
            elif n_loss_tokens:
                loss_segments.append(
                    _unescape(self._decode(ids[loss_mask[start + 1 : end]]))
                )
        turns = [
            {"role": role, "text": text}
            for role, text in zip(segments[::3], segments[1::3])
        ]
        return {"n_chars": n_chars, "turns": turns, "loss_text": "".join(loss_segments)}

    @cached_property
    def _encoder(self) -> Encoder:
        return load_encoder(self.tokenizer)

    @cached_property
    def _before_backslash(self) -> re.Pattern:
        """A pattern matching a backslash or the first character of a control token."""
        control_tokens = [
            token
            for token in (*MARKERS, *self._encoder.specials)
            if len(token) > 1 and "\\" not in token
        ]
        return re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                        for token in control_tokens
                    ),
                ]
            )
        )

    def _escape(self, text: str) -> str:
        return self._before_backslash.sub(r"\g<0>\\", text)

    def _decode(self, ids: np.ndarray) -> str:
        return self._encoder.decode(ids.tolist())


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_chars: int = 1_000_000
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, is_whole, text, input_ids, loss_mask)`` rows.

    A conversation normally yields one row with ``is_whole`` set. One that exceeds ``part_chars`` characters is split at
    turn boundaries into rows ordered by ``part`` from 0, so it need not fit in a single task and nothing is truncated.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept. A null ``conv_id`` is treated like any other key. Other columns are ignored, and
    empty input produces empty output.
    """
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumns(
        {"unnumbered": F.isnull("turn"), "opening": F.left("text", F.lit(64))}
    )
    # Partition boundaries come from a sample that holds only text prefixes. Rows that tie on the prefix go to the same
    # partition and are sorted by full text there.
    partitioned = order_within_keys(
        turns_df, ["conv_id"], ["unnumbered", "turn", "role", "opening"]
    )
    sort_columns = ["unnumbered", "turn", "role", "text"]
    turn_length = F.length("role") + F.length("text") + len("".join(MARKERS))
    offsets_df = (
        replace(partitioned, order=sort_columns)
        .scan(before=sum_before(turn_length), all_turns=total(F.lit(1)))
        .rows
    )
    parts_df = offsets_df.groupBy(
        "conv_id", F.expr(f"before div {part_chars}").alias("part")
    ).agg(
        (F.count("*") == F.max("all_turns")).alias("is_whole"),
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns"),
    )

    template_bc = turns_df.sparkSession.sparkContext.broadcast(template)
    schema = arrow_schema(_FORMATTED_SCHEMA)

    def encode_batches(batches: Batches) -> Batches:
        rows = (
            {**key, **template_bc.value.assemble(turns.as_py())}
            for key, turns in _iter_parts(batches, "turns")
        )
        return batch_rows(rows, schema, lambda row: len(row["text"]))

    return map_batches(parts_df, encode_batches, _FORMATTED_SCHEMA)


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part into ``n_chars``, ``turns`` and ``loss_text``, using only the ids and mask a model will see.

    ``conv_id``, ``part`` and ``is_whole`` are passed through. With a lossless tokenizer, such as byte-level BPE, the
    turns round-trip exactly.
    """
    template_bc = formatted_df.sparkSession.sparkContext.broadcast(template)
    schema = arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Batches) -> Batches:
        rows = (
            {
                **key,
                **template_bc.value.take_apart(
                    ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                ),
            }
            for key, ids, mask in _iter_parts(batches, "input_ids", "loss_mask")
        )
        return batch_rows(rows, schema, lambda row: row["n_chars"])

    encoded_df = formatted_df.select(
        "conv_id", "part", "is_whole", "input_ids", "loss_mask"
    )
    return map_batches(encoded_df, decode_batches, _DECODED_SCHEMA)


def _iter_parts(batches: Batches, *columns: str) -> Iterator[tuple]:
    """Yield a tuple per row: a dict of the fields not in ``columns``, followed by ``columns`` as Arrow scalars."""
    for batch in batches:
        yield from zip(
            batch.drop_columns(list(columns)).to_pylist(),
            *[batch[name] for name in columns],
        )


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)
