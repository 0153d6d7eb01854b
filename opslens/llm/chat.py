"""Formats conversations as training text that parses back to exactly the same turns.

Grammar of the text: each turn is ``<|im_start|>role\\n text <|im_end|>\\n`` without the blanks,
and ``<|`` occurs nowhere else.  A turn is rendered as it is, parsed again and compared; where
the turn does not come back, its conflicting content is escaped.  The escaped turn is parsed and compared too.

Escaping puts a backslash between ``<`` and ``|``, also where backslashes stand there already,
and reading takes one away.  A line break in a role becomes ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: The texts of these roles are under the loss mask.
LEARNED_ROLES = ("assistant",)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text, valid).

    ``valid`` is false where the text breaks the grammar.
    """
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.greatest(F.size(blocks) - 1, F.lit(0)))

    def turn(block):
        head = F.substring_index(block, "\n", 1)
        role = F.replace(head.substr(F.lit(len(START) + 1), F.length(head)), F.lit(LINE_BREAK), F.lit("\n"))
        text = block.substr(F.length(head) + 2, F.length(block))
        valid = block.startswith(START) & block.contains("\n") & ~role.contains("<|") & ~text.contains("<|")
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"), valid.alias("valid"))

    return F.transform(blocks, turn)


def _comes_back(role: Column, text: Column) -> Column:
    """Whether a turn rendered with this role and text is read as the row's own ``role`` and ``text``."""
    back = parse_turns(_render(role, text))
    return (F.size(back) == 1) & (back[0] == F.struct("role", "text", F.lit(True).alias("valid")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per conversation: its id, ``formatted`` (UTF-8 bytes) and ``loss_spans``.

    ``loss_spans`` are the byte ranges (start from 0, length) that a model
    learns to write: the texts of ``learned_roles``, as they stand escaped.

    Turns are ordered by turn number, null first, and rows with the same
    number by role and text; repeated rows are turns of their own.  A null
    role or text counts as empty.  Rows with a null conversation id form one
    conversation.  An empty table gives an empty one.  The job fails if a turn
    does not come back from its escaped text either.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    source = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    safe_role, safe_text = F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), _escape(F.col("text"))
    lost = F.raise_error(F.concat(F.lit("a turn does not come back from its escaped text, in conversation "),
                                  F.coalesce(F.col("conv").cast("string"), F.lit("null"))))
    checked = source.withColumn("same", _comes_back(F.col("role"), F.col("text"))).select(
        "conv", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(safe_role).alias("out_role"),
        F.when(F.col("same"), F.col("text")).when(_comes_back(safe_role, safe_text), safe_text).otherwise(lost).alias("out_text"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rendered = checked.withColumn("body", _render(F.col("out_role"), F.col("out_text")))
    placed = rendered.select(
        "conv", "role", "body", F.octet_length("out_text").alias("length"), F.row_number().over(in_order).alias("no"),
        F.sum(F.octet_length("body")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    start = F.col("end") - F.octet_length(F.lit(END)) - F.col("length")
    span = F.when(F.col("role").isin(*learned_roles), F.struct(start.alias("start"), F.col("length").cast("long").alias("length")))
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("no", "body", span.alias("span")))).alias("parts"))
    return whole.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.col("parts.body"), "").cast("binary").alias("formatted"),
        F.filter(F.col("parts.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (see :func:`parse_turns`) and ``loss_texts``, the unescaped texts under the loss mask."""
    def under_mask(span):
        start, length = (span["start"] + 1).cast("int"), span["length"].cast("int")
        return _unescape(F.substring(F.col("formatted"), start, length).cast("string"))

    return formatted.select("*", parse_turns(F.col("formatted").cast("string")).alias("turns"),
                            F.transform("loss_spans", under_mask).alias("loss_texts"))


def digest_conversations(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a formatted conversation gives back when it is read: counts and digests of its turns and loss texts.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn; ``loss_sha256`` covers the loss texts with nothing between them.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read_conversations(formatted).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "").alias("all_turns"),
        F.array_join("loss_texts", "").alias("loss"), F.length(F.col("formatted").cast("string")).cast("long").alias("formatted_chars"))
    return read.select(
        conv_col, "n_turns", F.sha2(F.col("all_turns"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"), "formatted_chars")
