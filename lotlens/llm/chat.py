"""Chat template that renders conversations as training text with a loss mask and parses them back."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from lotlens.functions.arrays import bind_once, cumulative_sums
from lotlens.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by inserting a backslash after the first character of each control string (the three
    delimiters and ``reserved``) and before each existing backslash. This prevents turn injection and is reversible.
    Both guarantees require that each control string has at least two characters and no backslash, and that its first
    character does not occur past the first position of any control string.
    """

    opening: str = "<|turn|>"
    separator: str = "<|says|>"
    closing: str = "<|end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        suffixes = "".join(control[1:] for control in self.controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in suffixes
            for control in self.controls
        ):
            raise ValueError(
                f"these control strings cannot be escaped safely: {self.controls}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped inside a turn."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape the control strings and backslashes in ``text``."""
        patterns = (
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"(?=\\)", *patterns]), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans``, the ``start`` and ``end`` of each trained text."""

        def prepare_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                header.alias("header"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def build_loss_span(part: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.closing)
            return when(
                part["trained"],
                struct((end - length(part["body"])).alias("start"), end.alias("end")),
            )

        def assemble(parts: Column) -> Column:
            texts = transform(
                parts,
                lambda part: concat(part["header"], part["body"], lit(self.closing)),
            )
            spans = zip_with(
                parts,
                cumulative_sums(transform(texts, lambda text: length(text))),
                build_loss_span,
            )
            return struct(
                array_join(texts, "").alias("text"),
                array_compact(spans).alias("loss_spans"),
            )

        return bind_once(transform(turns, prepare_turn), assemble)

    def read_turns(self, text: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, body = (
                split_part(turn, lit(self.separator), lit(part)) for part in (1, 2)
            )
            role = substr(role, lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(text, re.escape(self.closing)), ""), parse_turn
        )

    def read_trained(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""

        # Spark's substring scans from the start of the string on every call, which is quadratic in a long conversation.
        @arrow_udf("string")
        def extract_masked_text(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), masks.to_pylist())
            return pa.array(
                [
                    "".join(text[s["start"] : s["end"]] for s in mask)
                    for text, mask in rows
                ],
                pa.string(),
            )

        return self.unescape(extract_masked_text(text, loss_spans))


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), per_tree: int = 1
) -> DataFrame:
    """Format each selected branch as a conversation. See :func:`select_best_branches` for malformed row handling.

    Returns ``conv_id``, ``branch``, ``leaf_id``, ``score``, the formatted ``text`` and ``loss_spans``. Spans are
    zero-based, end-exclusive code point offsets of the trained roles' messages, excluding the delimiters.
    """
    rendered = select_best_branches(messages, per_tree).withColumn(
        "turns", template.render(col("turns"))
    )
    return rendered.select("conv_id", "branch", "leaf_id", "score", "turns.*")
