"""Rule-based quality filter that takes a document's host into account.

Hard rules reject a document on its own. Soft rules are weaker evidence: one
failure is held against a document only where failures are common at its host.
A host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, so a host with few documents is not judged by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.words import SPACED, find_words, ngrams, runs, span_hashes, sums_by_text, text_slices
from capcast.sources.tables import read_table

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_IN_LINE = np.arange(256) != 0x0A
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

#: A document fails a hard rule when this holds; nothing else can save it.
HARD_RULE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
#: Weaker signs of low quality, each counted once.
SOFT_RULES = {
    "many symbols": "10 * n_symbols > n_words",
    "mostly symbols": "3 * n_symbols > n_words",
    "repeated lines": "10 * n_dup_lines > 3 * n_lines",
    "repeated phrases": "100 * n_repeat_words > 20 * n_words",
    "odd word length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}


def _later_copies(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks entries equal to an earlier one of the same text."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return repeated


def _in_repeated_window(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks entries that occur twice or more in their text, the first included."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated


def text_measures(docs: DataFrame, keep: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated phrases per row, beside doc_id and one more column."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_words(part.column("text"), SPACED, fold=False)
            data, offsets, first = found.data, found.offsets, found.first
            start, end = runs(data, offsets, _IN_LINE)
            with_word = np.searchsorted(found.starts, end) > np.searchsorted(found.starts, start)
            start, end = start[with_word], end[with_word]
            line_owner = np.searchsorted(offsets, start, side="right") - 1
            lines = np.bincount(line_owner, minlength=part.num_rows)
            copies = np.bincount(line_owner[_later_copies(span_hashes(data, start, end), line_owner)], minlength=part.num_rows)
            hashes, place = ngrams(found.hashes, first, 3)
            place = place[_in_repeated_window(hashes, np.searchsorted(first, place, side="right") - 1)]
            covered = np.zeros(len(found.hashes), bool)
            for i in range(3):
                covered[place + i] = True
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column(keep), pa.array(found.counts),
                 pa.array(sums_by_text((SPACED & _STARTS_CHARACTER)[data].astype(np.int64), offsets)),
                 pa.array(sums_by_text(_SYMBOL[data].astype(np.int64), offsets)), pa.array(copies), pa.array(lines),
                 pa.array(sums_by_text(covered.astype(np.int64), first))],
                names=["doc_id", keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"])

    return docs.select("doc_id", keep, "text").mapInArrow(
        measure, f"doc_id long, `{keep}` string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_lines long, n_repeat_words long")


def quality_rules(docs: DataFrame, host: str = "source", bad_rate: float = 0.5) -> DataFrame:
    """Rule counts and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and the string column named by ``host``;
    other columns are ignored. Words are separated by white space.

    Returns, per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (``HARD_RULE``), kept, host_rate (the host's
    shrunk rate of documents that fail a soft rule) and soft_failures. A document
    is kept unless it fails the hard rule, two soft rules, or one soft rule at a
    host whose rate exceeds ``bad_rate``. Null and empty texts have no words and
    fail; documents without a host form one host; repeated rows count and
    return as often as they occur.
    """
    failures = sum((F.expr(f"cast({rule} as int)") for rule in SOFT_RULES.values()), F.lit(0))
    measured = (text_measures(docs, host).withColumn("base_failed", F.expr(HARD_RULE))
                .withColumn("soft_failures", failures))
    hosts = measured.groupBy(host).agg(F.count("*").alias("n"), F.sum((F.col("soft_failures") > 0).cast("int")).alias("failed"))
    spread = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(F.col("failed") / F.col("n")).alias("var"))
    # Moments of a beta distribution; equal rates at all hosts mean a strong prior, bounded to keep it finite.
    weight = F.least(F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("var", F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1e4))
    rates = hosts.join(F.broadcast(spread.withColumn("weight", weight))).select(
        F.col(host).alias("_host"), ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))
    limit = F.when(F.col("host_rate") > bad_rate, 1).otherwise(2)
    return measured.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("soft_failures") < limit)).alias("kept"), "host_rate", "soft_failures")


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdict of every document, with sources as hosts."""
    return quality_rules(read_table(spark, tables, "documents"))
