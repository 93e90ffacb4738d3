"""Language identification with Bloom filters that answer for all languages at once.

Each language's frequent character n-grams go into its own Bloom filter. The
filters are bit-sliced: one table cell holds one bit per language, so looking
up an n-gram returns the set of all languages that have it. A text's language
is the one that knows most of its n-grams, after the share that its filter
would report by mistake is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.words import sums_by_text, text_bytes, text_slices
from capcast.sources.tables import read_table

CELL_BITS = 20
_PROBES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
#: A byte as n-grams see it: A to Z lower-cased, and one space for all that is no letter.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of every text and where each text's begin; a text of n bytes has n - 3."""
    code = _LETTER[data]
    size = max(0, len(code) - 3)
    grams = code[:size] | code[1:size + 1] << 8 | code[2:size + 2] << 16 | code[3:size + 3] << 24
    inside = np.ones(size, bool)
    for back in (1, 2, 3):
        at = offsets[1:] - back
        inside[at[(at >= 0) & (at < size)]] = False
    return grams[inside], np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - 3, 0))])


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * probe) >> np.uint32(32 - CELL_BITS) for probe in _PROBES]


def train_filters(labelled: DataFrame, sample_rows: int = 20_000, least_share: float = 1e-5) -> tuple[list[str], np.ndarray]:
    """Languages and their filters, learned from rows with ``text`` and ``lang``.

    Each language is learned from about ``sample_rows`` of its rows, or all if
    it has fewer, chosen by a hash of the text. Only n-grams that make up
    ``least_share`` of a language's are kept, so it has at most 1 / ``least_share``.
    The table has one byte per cell for every eight languages.
    """
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(sample_rows / n)) for lang, n in rows.items()], F.lit(1.0))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lang = part.column("lang").dictionary_encode()
            grams, bounds = _ngrams(*text_bytes(part.column("text")))
            owner = np.repeat(lang.indices.to_numpy().astype(np.uint64), np.diff(bounds))
            pairs, n = np.unique(owner << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array((pairs >> np.uint64(32)).astype(np.int64))),
                 pa.array((pairs & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").filter(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas()
    languages = sorted(rows)
    table = np.zeros(((len(languages) + 7) // 8, 1 << CELL_BITS), np.uint8)
    for i, lang in enumerate(languages):
        for cells in _cells(frequent.loc[frequent["lang"] == lang, "gram"].to_numpy(np.uint32)):
            table[i // 8, cells] |= 1 << i % 8
    return languages, table


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Most likely language of every row: doc_id, lang_pred and score.

    The score is the best language's share of known n-grams against that of the
    best two, from 0.5 to 1. Null texts and texts without a letter get ``und``
    and score 0, and so does everything when no language was learned. A text
    with letters but too short for an n-gram gets the first language at 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        wrong = [float((table[i // 8] >> i % 8 & 1).mean()) ** len(_PROBES) for i in range(len(languages))]
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            grams, bounds = _ngrams(data, offsets)
            cells, n = _cells(grams), np.maximum(np.diff(bounds), 1)
            known = np.zeros((max(2, len(languages)), part.num_rows))
            for plane in range(len(table)):
                both = table[plane][cells[0]] & table[plane][cells[1]]
                for i in range(plane * 8, min(plane * 8 + 8, len(languages))):
                    found = sums_by_text((both >> i % 8 & 1).astype(np.int64), bounds) / n
                    known[i] = np.clip((found - wrong[i]) / max(1 - wrong[i], 1e-9), 0, 1)
            best = known.argmax(axis=0)
            top = np.sort(known, axis=0)[-2:]
            score = np.where(top[1] > 0, top[1] / np.maximum(top.sum(axis=0), 1e-9), 0.5)
            ascii_letters = sums_by_text(((_LETTER[data] != 32) & (data < 128)).astype(np.int64), offsets)
            for row in np.flatnonzero(ascii_letters == 0):
                text = part.column("text")[int(row)].as_py()
                if not any(c.isalpha() for c in text or ""):
                    best[row], score[row] = -1, 0.0
            names = [languages[i] if i >= 0 and languages else "und" for i in best]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score if languages else score * 0)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the other third, on which accuracy can be measured.
    """
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages, table = train_filters(docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return identify_languages(docs, languages, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
