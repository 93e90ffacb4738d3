"""Find benchmark passages in training documents by winnowing.

A passage counts when ``WINDOW`` consecutive words of a benchmark item stand in
a document. Both sides keep the smallest hash of every few consecutive word
n-grams. Equal windows keep equal hashes, so every shared window has at least
one fingerprint in common; the two tables are joined on it, and each hit is
extended word by word to see whether it reaches a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capcast.llm.storage import stored
from capcast.llm.task_arrays import summed_over_tasks
from capcast.llm.words import ALPHANUMERIC, Words, find_words, ngrams, text_slices
from capcast.sources.tables import read_table

WINDOW = 13
_GRAM = 6
_KEPT_OF = WINDOW - _GRAM + 1
_SIDE = WINDOW - _GRAM
#: Which fingerprints the benchmark has, as one bit per cell of a table of fixed size.
_CELL_BITS = 22


def fingerprints(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every n-gram that is the smallest of some run of ``_KEPT_OF`` n-grams in its text."""
    hashes, place = ngrams(found.hashes, found.first, _GRAM)
    size = len(hashes) - _KEPT_OF + 1
    if size <= 0:
        return hashes[:0], place[:0]
    least = hashes[:size].copy()
    for i in range(1, _KEPT_OF):
        np.minimum(least, hashes[i:i + size], out=least)
    within = place[_KEPT_OF - 1:] - place[:size] == _KEPT_OF - 1
    kept = np.zeros(len(hashes), bool)
    for i in range(_KEPT_OF):
        kept[i:i + size] |= within & (hashes[i:i + size] == least)
    return hashes[kept], place[kept]


def _surroundings(found: Words, place: np.ndarray, missing: int) -> np.ndarray:
    """Hashes of the words around each fingerprint; ``missing`` where the text has none."""
    owner = np.searchsorted(found.first, place, side="right") - 1
    at = place[:, None] + np.arange(-_SIDE, WINDOW)
    inside = (at >= found.first[owner][:, None]) & (at < found.first[owner + 1][:, None])
    return np.where(inside, found.hashes[np.clip(at, 0, max(len(found.hashes) - 1, 0))], np.uint64(missing)).view(np.int64)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _whole_items(found: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Items shorter than a window: their length, hash and place, by length."""
    for length in range(1, WINDOW):
        items = np.flatnonzero(found.counts == length)
        if len(items):
            hashes, place = ngrams(found.hashes, found.first, length)
            own = np.isin(place, found.first[items])
            yield length, hashes[own], place[own]


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """One row per fingerprint of each item: item_id, gram, whole (words of a short item, else 0), around."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_words(part.column("text"), ALPHANUMERIC)
            for whole, hashes, place in [(0, *fingerprints(found)), *_whole_items(found)]:
                owner = np.searchsorted(found.first, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(owner)), pa.array(hashes.view(np.int64)),
                     pa.array(np.full(len(place), whole)),
                     pa.array(list(_surroundings(found, place, 1)), pa.list_(pa.int64()))],
                    names=["item_id", "gram", "whole", "around"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        index, "item_id string, gram long, whole long, around array<long>")


def text_key() -> Column:
    """Digest of a text, which keeps rows with the same doc_id apart."""
    return F.xxhash64("text")


def _candidates(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Each document's word count and those of its fingerprints that the benchmark may have."""
    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            cells[_cells(batch.column("gram").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))] = 1
        return cells

    context = docs.sparkSession.sparkContext
    known = context.broadcast(summed_over_tasks(index.select("gram"), mark, 1 << _CELL_BITS, np.uint8) > 0)
    lengths = [r["whole"] for r in index.filter("whole > 0").select("whole").distinct().collect()]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_words(part.column("text"), ALPHANUMERIC)
            hits = []
            for whole, (hashes, place) in [(0, fingerprints(found)), *((n, ngrams(found.hashes, found.first, n)) for n in lengths)]:
                may = known.value[_cells(hashes)]
                hits.append((hashes[may], place[may], np.full(int(may.sum()), whole)))
            hashes, place, whole = (np.concatenate(x) for x in zip(*hits))
            order = np.argsort(place, kind="stable")
            hashes, place, whole = hashes[order], place[order], whole[order]
            bounds = np.searchsorted(place, found.first)
            owner = np.searchsorted(found.first, place, side="right") - 1
            spots = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(place - found.first[owner]), pa.array(whole),
                 pa.array(list(_surroundings(found, place, 0)), pa.list_(pa.int64()))], names=["gram", "at", "whole", "near"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(found.counts), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spots)],
                names=["doc_id", "text_key", "n_words", "spots"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        pick, "doc_id long, text_key long, n_words long, spots array<struct<gram: long, at: long, whole: long, near: array<long>>>")


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word range that each hit covers; hits that don't reach a whole window go."""
    for batch in batches:
        at, whole = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "whole"))
        near, around = (pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, _SIDE + WINDOW)
                        for c in ("near", "around"))
        same = near == around
        left = np.cumprod(same[:, :_SIDE][:, ::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, _SIDE:], axis=1).sum(axis=1)
        reached = (whole > 0) | ((right >= _GRAM) & (left + right >= WINDOW))
        low, high = np.where(whole > 0, at, at - left), np.where(whole > 0, at + whole, at + right)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), batch.column("item_id"), pa.array(low), pa.array(high)],
            names=["doc_id", "text_key", "item_id", "low", "high"]).filter(pa.array(reached))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document stands in benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of digits, letters and
    non-ASCII characters, with A to Z lower-cased. An item shorter than a window
    counts as one window; an item without words never occurs.

    Returns, per row: doc_id, n_words, n_hit (words inside any occurrence of a
    window), n_items and items_sha256 (the items with occurring windows, sorted
    as strings), contaminated (at least one hit word in twenty) and text_key (a
    digest of the text). Null texts have no words. Rows are judged by their own
    text, also where they share a doc_id or have none.
    """
    index = stored(benchmark_index(benchmark))
    found = stored(_candidates(docs, index))
    spots = found.select("doc_id", "text_key", F.explode("spots").alias("spot")).select("doc_id", "text_key", "spot.*")
    hits = stored(spots.join(index, ["gram", "whole"]).select("doc_id", "text_key", "item_id", "at", "whole", "near", "around")
                  .mapInArrow(_extend, "doc_id long, text_key long, item_id string, low long, high long").distinct())
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("high") - F.greatest("low", F.coalesce(F.max("high").over(earlier), F.col("low"))), F.lit(0))
    words = hits.select("doc_id", "text_key", "low", "high").distinct().withColumn("new", new).groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit"))
    items = hits.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hit = words.join(items, (words["text_key"] == items["text_key"]) & words["doc_id"].eqNullSafe(items["doc_id"])).select(
        words["doc_id"].alias("_id"), words["text_key"].alias("_key"), "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    own = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return found.select("doc_id", "text_key", "n_words").join(hit, own, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "text_key")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
