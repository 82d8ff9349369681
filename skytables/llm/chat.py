"""Render conversations as training text that is guaranteed to round-trip, using only DataFrame operations.

Each turn is rendered, parsed and compared with its source. Content that fails the round trip gets the minimum
escaping needed to pass, so content can never inject a turn and clean text is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 0: no escaping; 1: escape complete control strings; 2: escape every character that could start one.
ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with the grammar ``(turn_start role role_end text turn_end separator)*``. Defaults to ChatML.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. Escaping percent-encodes
    ``%`` and the first character of a control string, so that character must not be a letter, digit or ``%``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for marker in (*self._controls, self.role_end):
            if not re.match(r"[^%0-9A-Za-z]", marker):
                raise ValueError(
                    f"a control string must start with a sign other than %, got {marker!r}"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        return F.concat(
            F.lit(self.turn_start),
            role,
            F.lit(self.role_end),
            text,
            F.lit(self.turn_end + self.separator),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of unescaped ``role`` and ``text``.

        Every ``turn_start`` opens a turn, and the first control string after it ends that turn.
        """

        def extract_body(segment: Column) -> Column:
            return reduce(
                lambda acc, marker: F.substring_index(acc, marker, 1),
                self._controls[1:],
                segment,
            )

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.role_end, 1)
            text = F.substr(body, F.length(role) + len(self.role_end) + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda _, index: index > 0
        )
        return F.transform(F.transform(segments, extract_body), parse_turn)

    def escape(self, content: Column, level: int, is_role: bool = False) -> Column:
        """Escape content at one of the ``ESCAPE_LEVELS``. For roles, ``role_end`` is also a control string."""
        markers = [*self._controls, *[self.role_end] * is_role]
        unsafe_strings = [
            [],
            ["%", *markers],
            ["%", *(marker[0] for marker in markers)],
        ][level]
        for unsafe in dict.fromkeys(unsafe_strings):
            content = F.replace(
                content, F.lit(unsafe), F.lit(_percent_encode(unsafe[0]) + unsafe[1:])
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Reverse :meth:`escape`."""
        for char in dict.fromkeys(
            marker[0] for marker in (*self._controls, self.role_end, "%")
        ):
            content = F.replace(content, F.lit(_percent_encode(char)), F.lit(char))
        return content


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row of ``conv_id``, ``turn``, ``role`` and ``text`` independently, without a shuffle.

    Returns those columns, with a null role or text replaced by an empty string, plus ``escape_level``,
    ``escaped_role``, ``escaped_text`` and ``rendered``.
    """
    source = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )

    def try_escape(level: int) -> Column:
        role = template.escape(F.col("role"), level, is_role=True)
        text = template.escape(F.col("text"), level)
        round_trips = template.parse(template.render(role, text)) == F.array(
            F.struct("role", "text")
        )
        fields = (
            F.lit(level).alias("escape_level"),
            role.alias("escaped_role"),
            text.alias("escaped_text"),
        )
        return F.when(round_trips, F.struct(*fields))

    minimal_escape = F.coalesce(
        *map(try_escape, ESCAPE_LEVELS), F.raise_error("the chat template is ambiguous")
    )
    escaped = source.select("*", F.inline(F.array(minimal_escape)))
    return escaped.withColumn(
        "rendered", template.render(F.col("escaped_role"), F.col("escaped_text"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Return the ``formatted`` text, ``loss_spans`` and ``n_escaped`` turn count per ``conv_id`` and ``part``.

    Turns are assigned to part ``floor(turn / turns_per_part)``, so a very long conversation is split across
    tasks; concatenating its parts in order gives the full text. Each span covers the escaped text of one turn
    whose role is in ``loss_roles``, as a zero-based ``start`` and a ``length`` in UTF-8 bytes.

    Turns are ordered by ``turn``, with ties broken by role and text; null turn numbers go last, in a null part.
    Duplicate rows are separate turns, a null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input gives no rows. Each assembled text is
    parsed again for validation, and a mismatch fails the job.
    """
    rendered_turns = format_turns(turns, template).withColumn(
        "part", F.floor(F.col("turn") / turns_per_part)
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    end_offset = F.sum(F.octet_length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    text_length = F.octet_length("escaped_text")
    suffix_length = len((template.turn_end + template.separator).encode())
    turn_struct = F.struct(
        (end_offset - suffix_length - text_length).alias("start"),
        text_length.cast("long").alias("length"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.xxhash64("role", "text").alias("digest"),
        "rendered",
    )
    parts = (
        rendered_turns.select(
            "conv_id", "part", "escape_level", turn_struct.alias("placed")
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("placed")).alias("turns"),
            F.expr("count_if(escape_level > 0) AS n_escaped"),
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    parsed_digests = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn.role, turn.text),
    )
    validated_text = F.when(parsed_digests == F.col("turns.digest"), F.col("formatted"))
    loss_turns = F.filter("turns", lambda turn: turn.has_loss)
    return parts.select(
        "conv_id",
        "part",
        validated_text.otherwise(
            F.raise_error("the chat template is ambiguous between turns")
        ).alias("formatted"),
        F.transform(
            loss_turns, lambda turn: turn.dropFields("has_loss", "digest", "rendered")
        ).alias("loss_spans"),
        "n_escaped",
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return template.unescape(
            F.substr(formatted.cast("binary"), start, length).cast("string")
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _percent_encode(char: str) -> str:
    return "".join(f"%{byte:02X}" for byte in char.encode())
