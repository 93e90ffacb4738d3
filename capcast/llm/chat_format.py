"""Write chat conversations as training text that can be read back exactly.

A turn is written as ``<|role|>``, a line break, its text, ``<|end|>`` and a
line break. Every turn is read back with the parser below; one that doesn't
come back identical is written again with its control characters escaped and
``+esc`` in its header, and read back once more. All of it is done with SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Escaped text holds none of these characters but the backslash that begins each escape.
ESCAPES = {"\\": "\\b", "<": "\\l", "|": "\\p", "+": "\\a", "\n": "\\n"}


def escape(text: Column) -> Column:
    """Replace control characters; the backslash goes first, so that no escape is escaped again."""
    for plain, coded in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``; the backslash comes last."""
    for plain, coded in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back into an array of (role, text), by its control strings alone."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role, escaped = F.regexp_extract(head, r"^<\|([^|]*?)(\+esc)?\|>$", 1), F.endswith(head, F.lit("+esc|>"))
        text = F.substring(part, F.char_length(head) + 2, F.char_length(part))
        return F.struct(F.when(escaped, unescape(role)).otherwise(role).alias("role"),
                        F.when(escaped, unescape(text)).otherwise(text).alias("text"))

    parts = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns as one training text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns stand in order of ``turn``, then role and text; a null
    role or text counts as empty, and repeated rows stay.

    Returns conv_id, n_turns, formatted, and loss_spans: start (from 1), length
    and escaped of each text that a model learns to write, in order.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def comes_back(written: Column) -> Column:
        back = parse_turns(written)
        return (F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == F.col("role")) & (F.get(back, F.lit(0))["text"] == F.col("text"))

    plain = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit(END))
    escaped = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("+esc|>\n"), escape(F.col("text")), F.lit(END))
    checked = F.when(comes_back(plain), True).when(comes_back(escaped), False).otherwise(
        F.raise_error(F.lit("a turn can't be read back from its escaped form")).cast("boolean"))
    rows = rows.withColumn("safe", checked).select(
        "conv_id", "turn", "role", "text", "safe",
        F.when(F.col("safe"), F.concat(F.lit("<|"), "role", F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|"), escape(F.col("role")), F.lit("+esc|>\n"))).alias("head"),
        F.when(F.col("safe"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.char_length("head") + F.char_length("body") + len(END)
    rows = rows.select(
        "conv_id", "role", "safe", "head", "body", F.row_number().over(order).alias("place"),
        F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (F.col("before") + F.char_length("head") + 1).cast("int").alias("start"), F.char_length("body").alias("length"),
        (~F.col("safe")).alias("escaped")))
    written = F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"), span.alias("span"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(written)).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.col("turns.text"), "").alias("formatted"),
                    F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their text and loss spans.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars and loss_sha256 (all text to be learned, unescaped and
    with nothing between) and formatted_chars.
    """
    learned = F.transform("loss_spans", lambda s: F.when(
        s["escaped"], unescape(F.substring(F.col("formatted"), s["start"], s["length"]))).otherwise(
        F.substring(F.col("formatted"), s["start"], s["length"])))
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
