r"""Render conversations as training text, with round-trip validation against the source turns.

A template defines the grammar `conversation := (start role body text end "\n")*`. Rendered text is parsed and
compared with its source, and turns that fail to round-trip are escaped until the two are identical.
Escaping inserts a backslash after the first character of a marker, so `</turn>` becomes `<\/turn>`, which in turn
becomes `<\\/turn>`. The content then has no markers for a tokenizer to match. All other backslashes are unchanged.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clinlake.operators.joins import lookup_join
from clinlake.operators.ordered import with_running_totals
from clinlake.sources.scratch import materialize

PART_BYTES = 4 * 2**20

_BYTES_PER_TURN = 64
_SUMMARIES_PER_BATCH = 4096
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>, n_turns bigint, n_escaped bigint"
_SUMMARY_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

Turn = tuple[str, str]


class ChatTemplate:
    """A chat format defined by three markers: turn start, role/text separator and turn end."""

    def __init__(
        self, start: str = "<turn>", body: str = "<says>", end: str = "</turn>"
    ):
        markers = self.start, self.body, self.end = start, body, end
        tails = "".join(marker[1:] for marker in markers)
        malformed = any(
            len(marker) < 2 or "\\" in marker or marker[0] in tails + "\n"
            for marker in markers
        )
        if malformed or any(
            marker.startswith(other)
            for marker, other in itertools.permutations(markers, 2)
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and no way to overlap"
            )
        self._marker = re.compile("(" + "|".join(map(re.escape, markers)) + ")")
        marker_parts = [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in markers
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in marker_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in marker_parts)
        )

    def escape(self, content: str) -> str:
        """Escape every marker in a role or text, including sequences that already look like escaped markers."""
        return self._to_escape.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        """Reverse `escape`."""
        return self._escaped.sub(lambda match: match[0][0], content)

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse rendered text into (role, text) turns, or return None if it does not match the grammar."""
        prefix, *tokens = self._marker.split(rendered)
        expected_markers = [self.start, self.body, self.end] * (len(tokens) // 6)
        if (
            prefix
            or tokens[::2] != expected_markers
            or any(separator != "\n" for separator in tokens[5::6])
        ):
            return None
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in zip(tokens[1::6], tokens[3::6])
        ]

    def render(
        self, turns: Sequence[Turn], loss_roles: Collection[str]
    ) -> tuple[str, list[tuple[int, int]], int]:
        """Return the rendered text, the code point spans of `loss_roles` messages, and the escaped turn count."""
        output_turns, escaped_indices = list(turns), set()
        while self.parse(rendered := "".join(map(self._write, output_turns))) != list(
            turns
        ):
            conflicts = {
                i
                for i, turn in enumerate(turns)
                if self.parse(self._write(output_turns[i])) != [turn]
            }
            if conflicts <= escaped_indices:
                raise ValueError("the template cannot represent a conversation")
            for i in conflicts:
                output_turns[i] = tuple(map(self.escape, turns[i]))
            escaped_indices |= conflicts
        ends = (
            end - len(self.end) - 1
            for end in itertools.accumulate(
                len(self._write(turn)) for turn in output_turns
            )
        )
        turns_with_ends = zip(turns, output_turns, ends)
        spans = [
            (end - len(text), end)
            for (role, _), (_, text), end in turns_with_ends
            if role in loss_roles
        ]
        return rendered, spans, len(escaped_indices)

    def _write(self, turn: Turn) -> str:
        return f"{self.start}{turn[0]}{self.body}{turn[1]}{self.end}\n"


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part` number, computing running totals only for conversations that exceed `part_bytes`."""
    turn_bytes = (
        octet_length("turn.role")
        + octet_length("turn.text").cast("bigint")
        + _BYTES_PER_TURN
    )
    sizes = turns.groupBy("conversation").agg(F.sum(turn_bytes).alias("size"))
    oversized = materialize(
        sizes.where(col("size") > part_bytes).select("conversation"),
        "large-conversations",
    )
    if oversized.isEmpty():
        return turns.withColumn("part", lit(0).cast("bigint"))
    with_offsets = with_running_totals(
        lookup_join(turns, oversized, "conversation", "left_semi"),
        ["conversation"],
        ["turn"],
        end=turn_bytes,
    )
    with_parts = with_offsets.select(
        *turns.columns, floor((col("end") - turn_bytes) / part_bytes).alias("part")
    )
    return with_parts.unionByName(
        lookup_join(turns, oversized, "conversation", "left_anti").withColumn(
            "part", lit(0)
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply a chat template to a DataFrame of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `conv_id`, `part`, the rendered `text`, the `loss_spans` of messages from `loss_roles` (zero-based code
    point offsets, end exclusive), `n_turns` and `n_escaped`. Each conversation produces one row (part 0) unless it
    exceeds `part_bytes`, in which case it is split at turn boundaries. Concatenate by `part` to get the full text.

    Turns are ordered by `turn` with nulls last, then by role and text. Null roles and texts become empty strings,
    duplicate rows are kept as separate turns, and rows with a null `conv_id` form a single conversation.
    """
    template = template or ChatTemplate()
    arrow_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_part(part: list[dict]) -> tuple:
        text, spans, n_escaped = template.render(
            [(turn["role"], turn["text"]) for turn in part], loss_roles
        )
        return text, spans, len(part), n_escaped

    def render_batch(parts: pa.Array) -> pa.Array:
        return pa.array(map(render_part, parts.to_pylist()), arrow_type)

    content_columns = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        *content_columns,
    )
    parts = _assign_parts(
        turns.select(struct("conv_id").alias("conversation"), turn.alias("turn")),
        part_bytes,
    )
    grouped = parts.groupBy("conversation", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    rendered = grouped.withColumn(
        "rendered", arrow_udf(render_batch, _RENDERED_SCHEMA)("turns")
    )
    return rendered.select("conversation.conv_id", "part", "rendered.*")


def _summarize_conversation(
    parts: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        if turns is None:
            raise ValueError(
                f"conversation {part['conv_id']} was not written with this template"
            )
        loss_text = "".join(
            template.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def summarize_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse `format_conversations` output into per-conversation counts and checksums to reconcile with the source.

    `turns_sha256` hashes role, newline, text, newline for all `n_turns` turns. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. The hashes are order-dependent, so parts are streamed in sorted order.
    """
    template = template or ChatTemplate()
    schema = StructType.fromDDL(
        f"conv_id {dict(formatted.dtypes)['conv_id']}, {_SUMMARY_SCHEMA}"
    )
    arrow_type = to_arrow_type(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        conversations = itertools.groupby(parts, lambda part: part["conv_id"])
        summaries = (
            (conv_id, *_summarize_conversation(conv_parts, template))
            for conv_id, conv_parts in conversations
        )
        while summary_batch := list(itertools.islice(summaries, _SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(summary_batch, arrow_type))

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.select("conv_id", "text", "loss_spans").mapInArrow(
        summarize_partition, schema
    )
