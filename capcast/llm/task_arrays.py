"""Sums of fixed-size arrays that every task fills over its own documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capcast.llm.words import WORD_CELLS, find_words, ngrams, text_slices, word_cells

_CHUNKS = 32
_LANE_TASKS = 64


def summed_over_tasks(docs: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int,
                      dtype: type = np.uint32) -> np.ndarray:
    """Add up the arrays that ``fill`` returns for each task's record batches.

    ``size`` must be a multiple of 32. Arrays are summed in chunks and in two
    steps, first over at most 64 tasks, so that no task meets an unbounded
    number of them. Integer sums stop at the type's largest value.
    """
    def bounded(total: np.ndarray) -> bytes:
        if np.issubdtype(dtype, np.integer):
            total = np.minimum(total, np.iinfo(dtype).max)
        return total.astype(dtype).tobytes()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = fill(batches)
        if total.any():
            lane = TaskContext.get().partitionId() // _LANE_TASKS
            yield pa.RecordBatch.from_pydict({
                "lane": pa.array([lane] * _CHUNKS, pa.int32()), "chunk": pa.array(range(_CHUNKS), pa.int32()),
                "part": pa.array([bounded(c) for c in np.split(total, _CHUNKS)], pa.binary())})

    def add(frame):
        total = np.zeros(size // _CHUNKS)
        for part in frame["part"]:
            total += np.frombuffer(part, dtype)
        return frame.head(1).assign(part=[bounded(total)])

    schema = "lane int, chunk int, part binary"
    lanes = docs.mapInArrow(partial, schema).groupBy("lane", "chunk").applyInPandas(add, schema)
    result = np.zeros((_CHUNKS, size // _CHUNKS))
    for row in lanes.groupBy("chunk").applyInPandas(add, schema).collect():
        result[row["chunk"]] = np.frombuffer(row["part"], dtype)
    return result.ravel()


def corpus_levels(docs: DataFrame, n: int) -> np.ndarray:
    """How frequent the words of each cell are in ``docs``, and the n-word shingles, as whole powers of two.

    A word's level counts from 1 occurrence, a shingle's from the mean of all cells.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * WORD_CELLS, np.int64)
        for part in text_slices(batches):
            found = find_words(part.column("text"))
            for half, hashes in enumerate((found.hashes, ngrams(found.hashes, found.first, n)[0])):
                total[half * WORD_CELLS:(half + 1) * WORD_CELLS] += np.bincount(word_cells(hashes), minlength=WORD_CELLS)
        return total

    words, grams = np.split(summed_over_tasks(docs.select("text"), count, 2 * WORD_CELLS), 2)
    return np.floor(np.log2(np.maximum(np.stack([words, grams / max(grams.mean(), 1)]), 1))).astype(np.uint8)


def marked_cells(keys: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """Which of 2 ** ``bits`` cells the rows of ``keys`` fall into.

    A table of fixed size that can go to every task: a row whose cell is not
    marked is certainly not among ``keys``, so tasks can skip most other rows
    without a join. Rows that share a cell by chance do no harm.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            total[cells(batch)] = 1
        return total

    return summed_over_tasks(keys, fill, 1 << bits, np.uint8) > 0
