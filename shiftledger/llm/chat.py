"""Convert conversations into training examples, one per assistant reply.

Each example includes all turns up to and including its reply. The loss mask covers only that
reply's text.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import alias_columns
from shiftledger.llm.documents import text_or_empty
from shiftledger.llm.expressions import let, prefix_scan

# Output size is quadratic in conversation length, so examples are generated in batches.
EXAMPLES_PER_BATCH = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    To prevent a role or text from injecting a delimiter or a ``reserved`` tokenizer string,
    ``escape`` is inserted after the first character of each occurrence. Literal ``escape``
    characters are doubled, so unescaping is lossless.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(s) < 2 or self.escape in s for s in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and none may be escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must be escaped in roles and text."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        first_char_patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.controls
        ]
        pattern = "|".join([re.escape(self.escape), *first_char_patterns])
        return F.regexp_replace(text, pattern, "$0\\" + self.escape)

    def unescaped(self, text: Column) -> Column:
        """Reverse ``escaped`` to recover the original text."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def read_turns(self, example: Column) -> Column:
        """Parse a rendered example into an array of ``(role, text)`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = rendered_turn.substr(
                F.lit(1), F.length(rendered_turn) - len(self.closing)
            )
            parts = F.split(body, re.escape(self.separator), 2)
            role = self.unescaped(parts[0])
            text = self.unescaped(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        segments = F.split(example, re.escape(self.opening))
        return F.transform(F.filter(segments, lambda _, i: i > 0), parse_turn)


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = True,
) -> DataFrame:
    """Return ``(conv_id, n_turns, is_last, text, loss_start, loss_end)`` for each example.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The loss span is in code points, end
    exclusive. With ``keep_unanswered``, a conversation that does not end with a reply also produces
    an example with all its turns and an empty loss span, so no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. No intermediate row is larger than the conversation's last example.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(
        F.lit(template.opening), template.escaped(role), F.lit(template.separator)
    )
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text_or_empty(),
        header.alias("header"),
    )
    conversations_df = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = _render_conversation(
        F.col("turns"), template, target_role, keep_unanswered
    )
    rendered_df = conversations_df.select("conv_id", F.inline(F.array(rendered)))

    batch_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_BATCH))
    boundary_batches = F.transform(
        batch_starts, lambda start: F.slice("cuts", start, EXAMPLES_PER_BATCH)
    )
    batches_df = rendered_df.filter(F.size("cuts") > 0).select(
        "conv_id", "text", F.posexplode(boundary_batches).alias("batch", "cuts")
    )
    boundaries_df = batches_df.repartition("conv_id", "batch").select(
        "conv_id", "text", F.inline("cuts")
    )
    text = F.left("text", "end").alias("text")
    return boundaries_df.select(
        "conv_id", "n_turns", "is_last", text, "loss_start", "loss_end"
    )


def extract_target_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract and unescape the text in an example's loss span."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescaped(F.col("text").substr(start + 1, end - start))


def _render_conversation(
    turns: Column, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> Column:
    """Render a conversation as a struct of its full ``text`` and example boundaries (``cuts``)."""

    def build_boundary(end: Column, i: Column, rendered_turns: Column) -> Column:
        is_target = turns[i]["role"] == target_role
        is_last = i == F.size(turns) - 1
        text_start = end - F.length(rendered_turns[i]) + F.length(turns[i]["header"])
        text_end = end - len(template.closing)
        fields = {
            "n_turns": i + 1,
            "is_last": is_last,
            "end": end,
            "loss_start": F.when(is_target, text_start).otherwise(text_end),
            "loss_end": text_end,
        }
        return F.when(
            is_target | (is_last & F.lit(keep_unanswered)),
            F.struct(*alias_columns(fields)),
        )

    def assemble_conversation(rendered_turns: Column) -> Column:
        end_offsets = prefix_scan(
            F.transform(rendered_turns, lambda turn: F.length(turn)), operator.add
        )
        boundaries = F.array_compact(
            F.transform(
                end_offsets, lambda end, i: build_boundary(end, i, rendered_turns)
            )
        )
        return F.struct(
            F.array_join(rendered_turns, "").alias("text"), boundaries.alias("cuts")
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            turn["header"], template.escaped(turn["text"]), F.lit(template.closing)
        )

    return let(F.transform(turns, render_turn), assemble_conversation)
