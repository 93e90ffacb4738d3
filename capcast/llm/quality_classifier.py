"""Learned quality score for texts.

Every token gets a word vector by random indexing: each of its neighbours adds
that neighbour's fixed sparse random vector, so tokens used alike get similar
vectors and no vocabulary has to be kept. A text is the mean of its tokens'
vectors, together with a few shares that a mean of vectors can't show. A small
two-layer network, fitted with NumPy on labelled texts, turns this into a
score, and one temperature fitted on texts that the network didn't see makes
the score a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.task_arrays import summed_over_tasks
from capcast.llm.words import mix, runs, span_hashes, sums_by_text, text_bytes, text_slices
from capcast.sources.tables import read_table

VECTOR_SIZE = 32
CELL_BITS = 15
_NONZERO = 4
_bytes = np.arange(256)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_PLAIN = _UPPER | ((_bytes >= 97) & (_bytes <= 122)) | ((_bytes >= 48) & (_bytes <= 57)) | (_bytes >= 128)
_SYMBOL = ~_PLAIN & (_bytes > 32)


class Model(NamedTuple):
    """Word vectors per token cell, the network's weights, and how inputs and scores are scaled."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of letters and digits, and runs of punctuation, in order: hashes, lengths, kinds, and texts' bounds."""
    data, offsets = text_bytes(texts)
    plain, symbol = runs(data, offsets, _PLAIN), runs(data, offsets, _SYMBOL)
    starts = np.concatenate([plain[0], symbol[0]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.concatenate([plain[1], symbol[1]])[order]
    return (span_hashes(data, starts, ends), ends - starts, order >= len(plain[0]), np.searchsorted(starts, offsets),
            sums_by_text(_UPPER[data].astype(np.int64), offsets) / np.maximum(np.diff(offsets), 1))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def train_vectors(docs: DataFrame) -> np.ndarray:
    """Word vector of each token cell, from the neighbours of every token in the given texts."""
    size = VECTOR_SIZE << CELL_BITS

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for part in text_slices(batches):
            hashes, _, _, first, _ = _tokens(part.column("text"))
            cell, left = _cell(hashes), np.arange(max(0, len(hashes) - 1))
            ends = first[1:-1] - 1
            left = np.delete(left, np.unique(ends[(ends >= 0) & (ends < len(left))]))
            for word, neighbour in ((left, left + 1), (left + 1, left)):
                for i in range(_NONZERO):
                    drawn = mix(hashes[neighbour], 10 + i)
                    sign = np.where(drawn >> np.uint64(63), 1.0, -1.0)
                    at = cell[word] * VECTOR_SIZE + (drawn % np.uint64(VECTOR_SIZE)).astype(np.int64)
                    total += np.bincount(at, sign, minlength=size)
        return total

    vectors = summed_over_tasks(docs.select("text"), fill, size, np.float32).reshape(-1, VECTOR_SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: its mean word vector, and shares of repetition, symbols, capitals and lengths."""
    hashes, length, symbol, first, upper = _tokens(texts)
    count = np.diff(first)
    n = np.maximum(count, 1)
    owner = np.repeat(np.arange(len(texts)), count)
    cell = _cell(hashes)
    mean = np.stack([sums_by_text(vectors[:, d][cell].astype(np.float64), first) / n for d in range(VECTOR_SIZE)], axis=1)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), np.int64)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    before = np.zeros(len(hashes), np.int64)
    before[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    shares = [sums_by_text(x.astype(np.float64), first) / n for x in (before, symbol, symbol & (length > 1), length, length > 12)]
    distinct = sums_by_text(new, first)
    return np.column_stack([mean, *shares, distinct / n, np.log1p(distinct), np.log1p(count), upper])


def _forward(x: np.ndarray, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> tuple[tuple, float]:
    """Fit the two layers on four fifths of the rows by Adam, then the temperature on the last fifth."""
    draw = np.random.default_rng(7)
    apart = np.arange(len(x)) % 5 == 4
    train_x, train_y = x[~apart], y[~apart]
    weights = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
               draw.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(())]
    moment, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(train_x)), max(1, len(train_x) // 128)):
            bx = train_x[batch]
            h, logit = _forward(bx, weights)
            error = (_sigmoid(logit) - train_y[batch]) / max(len(batch), 1)
            back = np.outer(error, weights[2]) * (h > 0)
            step += 1
            for i, slope in enumerate((bx.T @ back, back.sum(axis=0), h.T @ error, error.sum())):
                moment[i] = 0.9 * moment[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                rate = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                weights[i] = weights[i] - rate * (moment[i] / (np.sqrt(square[i]) + 1e-8) + 1e-4 * weights[i])
    logit, truth = _forward(x[apart], weights)[1], y[apart]
    if not len(truth):
        return tuple(weights), 1.0
    grid = np.geomspace(0.25, 8, 60)
    loss = [-np.mean(np.log(np.where(truth == 1, _sigmoid(logit / t), 1 - _sigmoid(logit / t)) + 1e-12)) for t in grid]
    return tuple(weights), float(grid[int(np.argmin(loss))])


def train_classifier(labelled: DataFrame, docs: DataFrame | None = None, sample_rows: int = 20_000) -> Model:
    """Learn from rows with ``text`` and ``quality`` (1 good, 0 bad).

    Word vectors need no labels and come from the ``text`` of all ``docs``, or
    of all labelled rows if ``docs`` is not given. For the network, about
    ``sample_rows`` rows are used, or all if there are fewer, chosen by a hash
    of the text. Without any labelled row the model scores every text 0.5.
    """
    rows = labelled.count()
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / max(rows, 1)))
    vectors = train_vectors(labelled if docs is None else docs)
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = pooled(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], names=["quality", "x"])

    table = sample.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        features, "quality int, x array<double>").toPandas()
    if not len(table):
        width = VECTOR_SIZE + 9
        return Model(vectors, np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    x, y = np.stack(table["x"]), table["quality"].to_numpy(float)
    order = np.lexsort((*x.T[-3:], y))[np.random.default_rng(11).permutation(len(x))]  # whatever order the rows came in
    x, y = x[order], y[order]
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    weights, temperature = fit_network(np.clip((x - mean) / scale, -8, 8), y)
    return Model(vectors, mean, scale, weights, temperature)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` with a ``score`` from 0 to 1: how likely the text is a good one.

    All columns of ``docs`` are kept; an existing ``score`` is replaced. Null
    texts score like empty ones. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in text_slices(batches):
            x = np.clip((pooled(part.column("text"), m.vectors) - m.mean) / m.scale, -8, 8)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(_sigmoid(_forward(x, m.weights)[1] / m.temperature))],
                                             names=[*kept, "score"])

    schema = docs.select(*kept).schema.add("score", "double")
    return docs.select(*kept).mapInArrow(score, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Texts with a quality label: about ``sample_rows`` of them, chosen by a hash of doc_id, or all if there are fewer.

    The bound lets the sampled labels go to every task, so no text is shuffled.
    """
    marks = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    share = min(1.0, sample_rows / max(marks.count(), 1))
    sample = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the last fifth, on which the scores can be judged.
    """
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables, "labels").filter(~held_out)
    model = train_classifier(labelled_documents(docs, labels), docs)
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
