"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and written with
the middle last. Where a text is cut depends on its doc_id alone, so a rerun
gives the same output. Lines are found on the UTF-8 bytes, eight at a time: the
bytes that end a line are marked in 64-bit words, bits are counted per word, and
the word that holds the wanted line end is looked up in the running counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.words import text_bytes, text_slices
from capcast.sources.tables import read_table

_ONES = np.uint64(0x0101010101010101)
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


class Marks(NamedTuple):
    """One marked bit for each byte of interest, and the number of marks before each 64-bit word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Marks:
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each place."""
        word, inner = at >> 3, (at & 7).astype(np.uint64)
        inside = np.append(self.words, np.uint64(0))[word] & ~(_ALL_BITS << (inner * np.uint64(8)))
        return self.before[word] + np.bitwise_count(inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Place of the marked byte with each number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, inside = number - self.before[word], self.words[word]
        for passed in range(1, 8):  # drop the marks before the wanted one
            inside = np.where(left > passed, inside & (inside - np.uint64(1)), inside)
        lowest = inside & (~inside + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def eight_at_a_time(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, with zeros after the last byte."""
    return np.concatenate([data, np.zeros(-len(data) % 8, np.uint8)]).view("<u8")


def mark_bytes(words: np.ndarray, byte: int) -> Marks:
    """Mark the bytes with a value: only there is no bit left after the value is taken out."""
    rest = words ^ (_ONES * np.uint64(byte))
    return Marks.of(~(((rest & _LOW_BITS) + _LOW_BITS) | rest | _LOW_BITS))


def mark_characters(words: np.ndarray) -> Marks:
    """Mark the first byte of every character; later ones begin with the bits 10."""
    return Marks.of(~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _ONES)


def _cut(batches: Iterator[pa.RecordBatch], sentinels: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    before, after, middle = (s.encode() for s in sentinels)
    for part in text_slices(batches):
        texts = pc.fill_null(part.column("text"), "")
        data, offsets = text_bytes(texts)
        start, end = offsets[:-1], offsets[1:]
        words = eight_at_a_time(data)
        line_ends = mark_bytes(words, 0x0A)
        first = line_ends.rank(start)
        complete = line_ends.rank(end) - first
        open_ended = (end > start) & (np.append(data, 0x0A)[np.maximum(end - 1, 0)] != 0x0A)
        n = complete + open_ended

        def place(units: np.ndarray) -> np.ndarray:
            """Where so many lines of each text end."""
            found = np.array(end)
            inner = (units > 0) & (units <= complete)
            found[inner] = line_ends.select((first + units)[inner]) + 1
            return np.where(units == 0, start, found)

        draws = [part.column(c).to_numpy() % (n + 1) for c in ("draw_a", "draw_b")]
        one, two = place(np.minimum(*draws)), place(np.maximum(*draws))
        characters = mark_characters(words)
        plain = part.column("plain").to_numpy(zero_copy_only=False) | (start == end)
        for sentinel in sentinels:
            plain |= pc.match_substring(texts, sentinel).to_numpy(zero_copy_only=False)
        suffix_first = part.column("suffix_first").to_numpy(zero_copy_only=False)
        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
        output, whole = [], data.tobytes()
        for how, a, b, c, d in zip(form.tolist(), start.tolist(), one.tolist(), two.tolist(), end.tolist()):
            if how == "plain":
                output.append(whole[a:d])
            elif how == "psm":
                output.append(b"".join((before, whole[a:b], after, whole[c:d], middle, whole[b:c])))
            else:
                output.append(b"".join((after, whole[c:d], before, whole[a:b], middle, whole[b:c])))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n), pa.array(form.tolist(), pa.string()),
             pa.array(characters.rank(one) - characters.rank(start), mask=plain),
             pa.array(characters.rank(two) - characters.rank(one), mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Every text with its middle moved to the end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. About
    ``percent`` of the texts are rearranged, of these ``suffix_first_percent``
    with the suffix before the prefix. ``sentinels`` announce prefix, suffix and
    middle; each must begin with a character that it holds only once. A text
    that is null, empty or holds a sentinel stays as it is.

    Returns, per row: doc_id, n (lines), form (plain, psm or spm, the order of
    the parts), prefix_chars and middle_chars (null if plain) and output. Rows
    with the same doc_id and text, or without a doc_id, are cut alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    return docs.select(
        "doc_id", "text", draw[0].alias("draw_a"), draw[1].alias("draw_b"), (draw[2] % 100 >= percent).alias("plain"),
        (draw[3] % 100 < suffix_first_percent).alias("suffix_first")).mapInArrow(
        lambda batches: _cut(batches, sentinels),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    before, after, middle = (F.lit(s) for s in sentinels)

    def between(left: Column, right: Column | None) -> Column:
        rest = F.split_part(output, left, F.lit(2))
        return rest if right is None else F.split_part(rest, right, F.lit(1))

    return (F.when(form == "psm", F.concat(between(before, after), between(middle, None), between(after, middle)))
            .when(form == "spm", F.concat(between(before, middle), between(middle, None), between(after, before)))
            .otherwise(output))


def documents_with_middle_last(spark: SparkSession, tables: str) -> DataFrame:
    """Sizes and digests of all documents written with their middle last, and of the texts restored from that."""
    made = fill_in_middle(read_table(spark, tables, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
