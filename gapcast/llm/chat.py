"""Formats conversations for training with a compiled template, and parses formatted conversations back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from gapcast.llm.expressions import TemplateError
from gapcast.llm.templates import SequenceSlice, compile_template
from gapcast.session import ship_package

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 1024
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see ``templates``), its constants, and the control strings that delimit its output.

    Roles and texts are escaped before rendering: a backslash is inserted after the first character of any
    control string, or of a partial one at the end of the text, and existing backslashes are doubled.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise TemplateError(
                "A control string needs at least two characters and no backslash"
            )
        compile_template(self.template, self.constants)

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        """Pattern matching each character that must be escaped with a trailing backslash."""
        patterns = [r"\\"]
        for control in self.control_strings:
            partial_patterns = (
                re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
            )
            patterns.append(
                f"{re.escape(control[0])}(?={re.escape(control[1:])}|{'|'.join(partial_patterns)})"
            )
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos }}
        {%- for message in messages %}
            {%- if message.role == "user" -%}
                [INST] {{ message.content }} [/INST]
            {%- elif message.role == "assistant" -%}
                [REPLY] {% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[SAYS] {{ message.content }} [/SAYS]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY] {% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/SAYS]",
    ),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)
_INSTRUCTION_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[SAYS\] (?P<other>.*?) \[/SAYS\]",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, the code point ranges of ``text``
    inside generation markers. Conversations are split every ``turns_per_part`` turn numbers, so even very long
    ones are distributed across the cluster. Concatenating the texts in ``part`` order gives the full conversation.

    Rows are ordered by turn (nulls last), then role and text; duplicate rows are kept as repeated turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Text is never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    ship_package(turns.sparkSession)
    rendered_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    @F.arrow_udf(_RENDERED_SCHEMA)
    def render_turns(blocks: pa.Array, starts: pa.Array, totals: pa.Array) -> pa.Array:
        render = compile_template(chat_format.template, chat_format.constants)
        escape = chat_format.escape
        parts = []
        for block, start, total in zip(blocks, starts.to_pylist(), totals.to_pylist()):
            messages = [
                {"role": escape(row["role"]), "content": escape(row["text"])}
                for row in block.as_py()
            ]
            rendering = render(SequenceSlice(messages, start, total))
            parts.append((rendering.text, rendering.generated))
        return pa.array(parts, rendered_type)

    block = F.coalesce(
        F.expr(f"turn DIV {turns_per_part:d}"), F.lit(_LAST_BLOCK)
    ).alias("block")
    message = F.struct(
        "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    grouped = turns.select(
        F.struct("conv_id", block).alias("key"), message.alias("message")
    ).groupBy("key")
    conv_window = Window.partitionBy("key.conv_id")
    part_offsets = grouped.count().select(
        "key",
        (F.row_number().over(conv_window.orderBy("key.block")) - 1).alias("part"),
        F.count("*").over(conv_window).alias("n_parts"),
        (F.sum("count").over(conv_window.orderBy("key.block")) - F.col("count")).alias(
            "start"
        ),
        F.sum("count").over(conv_window).alias("total"),
    )
    parts = grouped.agg(F.sort_array(F.collect_list("message")).alias("messages")).join(
        part_offsets, "key"
    )
    rendered = parts.withColumn("rendered", render_turns("messages", "start", "total"))
    return rendered.select("key.conv_id", "part", "n_parts", "rendered.*")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a conversation, or one of its parts, from :data:`INSTRUCTION_FORMAT` into ``(role, text)`` pairs."""
    turns = []
    for turn in _INSTRUCTION_TURN.finditer(text):
        role = turn["role"] if turn.lastgroup == "other" else turn.lastgroup
        turns.append(
            (ChatFormat.unescape(role), ChatFormat.unescape(turn[turn.lastgroup]))
        )
    return turns


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and loss-span text, using only :data:`INSTRUCTION_FORMAT` output.

    They match the input's digests if and only if formatting was lossless and no text injected a spurious turn.
    Only multi-part conversations are shuffled, and those are hashed incrementally, one part at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            digests.append(dict(zip(schema.names, (conv_id, *_digest(parts)))))
            if len(digests) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(digests, schema)
                digests = []
        yield pa.RecordBatch.from_pylist(digests, schema)

    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part = formatted.where("n_parts = 1")
    return single_part.mapInArrow(digest_conversations, _DIGEST_SCHEMA).union(
        multi_part.mapInArrow(digest_conversations, _DIGEST_SCHEMA)
    )


def _digest(parts: Iterable[Mapping]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        parsed_turns = parse_turns(part["text"])
        loss_text = "".join(
            ChatFormat.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(parsed_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
