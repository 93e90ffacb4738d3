"""Main text of web pages, picked block by block by a recurrent network.

A page is a sequence of text blocks. Each block is described by the names of the
elements around it, by its words, both hashed, and by a few numbers. A
bidirectional LSTM in NumPy reads the whole sequence in both directions and says
for every block whether it belongs to the article, so a block's surroundings
count as much as its own markup. The network learns from composed pages.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.page_blocks import Block, composed_page, read_blocks
from capcast.llm.words import ALPHANUMERIC, find_words, text_slices
from capcast.sources.tables import read_table

HIDDEN = 16
PATH_CELLS, WORD_CELLS = 1024, 64
TRAINING_PAGES = 6000
_BATCH_PAGES, _PASSES, _RATE = 100, 5, 0.01
_SMALLEST = 1e-8


class Pages(NamedTuple):
    """Blocks of several pages, the longest page first, as vectors; blocks that share a path share its row."""

    start: np.ndarray
    length: np.ndarray
    paths: np.ndarray
    path: np.ndarray
    words: np.ndarray


def describe(pages: list[list[Block]]) -> Pages:
    """Vectors of all blocks; pages must come longest first."""
    length = np.array([len(p) for p in pages], np.int64)
    blocks = [b for page in pages for b in page]
    rows: dict[str, int] = {}
    path = np.array([rows.setdefault(b.path, len(rows)) for b in blocks], np.int64)
    paths = np.zeros((len(rows), PATH_CELLS), np.float32)
    for names, row in rows.items():
        paths[row, [zlib.crc32(n.encode()) % PATH_CELLS for n in names.split()]] = 1
    found = find_words(pa.array([b.text for b in blocks], pa.string()), ALPHANUMERIC)
    cells = np.repeat(np.arange(len(blocks)), found.counts) * WORD_CELLS + (found.hashes % np.uint64(WORD_CELLS)).astype(np.int64)
    words = np.bincount(cells, minlength=len(blocks) * WORD_CELLS).reshape(-1, WORD_CELLS)
    words = words / np.maximum(np.linalg.norm(words, axis=1), 1)[:, None]
    start = np.cumsum(length) - length
    place = (np.arange(len(blocks)) - np.repeat(start, length)) / np.repeat(np.maximum(length, 1), length)
    numbers = [np.log1p(np.minimum(found.counts, 200)) / 5, np.array([b.linked for b in blocks]), place, np.ones(len(blocks))]
    return Pages(start, length, paths, path, np.column_stack([words, *numbers]).astype(np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(pages: Pages, backwards: bool) -> Iterator[np.ndarray]:
    """The blocks that are read together: the next one of each page that has one."""
    for step in range(int(pages.length.max(initial=0))):
        active = int(np.searchsorted(-pages.length, -step))
        yield pages.start[:active] + (pages.length[:active] - 1 - step if backwards else step)


def _read(inputs: np.ndarray, pages: Pages, recurrent: np.ndarray, backwards: bool, kept: list | None = None) -> np.ndarray:
    """State of one LSTM after each block; ``kept`` collects what learning needs."""
    out = np.zeros((len(inputs), HIDDEN), np.float32)
    state = memory = np.zeros((len(pages.length), HIDDEN), np.float32)
    for rows in _steps(pages, backwards):
        before, held = state[:len(rows)], memory[:len(rows)]
        z = inputs[rows] + before @ recurrent
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        take, forget, show = np.split(gates, 3, axis=1)
        memory = forget * held + take * new
        shown = np.tanh(memory)
        state = out[rows] = show * shown
        if kept is not None:
            kept.append((rows, before, held, take, forget, show, new, shown))
    return out


def _learn_back(slope: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and the recurrent weights, given that of each state."""
    inputs, weights = np.zeros((len(slope), 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    state = memory = np.zeros((0, HIDDEN), np.float32)
    for rows, before, held, take, forget, show, new, shown in reversed(kept):
        later = np.zeros((len(rows), 2 * HIDDEN), np.float32)
        later[:len(state)] = np.hstack([state, memory])
        d_state = slope[rows] + later[:, :HIDDEN]
        d_memory = later[:, HIDDEN:] + d_state * show * (1 - shown**2)
        z = np.hstack([d_memory * new * take * (1 - take), d_memory * held * forget * (1 - forget),
                       d_state * shown * show * (1 - show), d_memory * take * (1 - new**2)])
        inputs[rows] = z
        weights += before.T @ z
        state, memory = z @ recurrent.T, d_memory * forget
    return inputs, weights


class Labeller:
    """The network: weights of paths and words for both directions, recurrent weights, and those of the verdict.

    The verdict on a block weighs the states of both directions and, once more, the names around it.
    """

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        words = WORD_CELLS + 4
        shapes = {"paths": (PATH_CELLS, 8 * HIDDEN), "words": (words, 8 * HIDDEN), "ahead": (HIDDEN, 4 * HIDDEN),
                  "back": (HIDDEN, 4 * HIDDEN), "verdict": (2 * HIDDEN + 1, 1), "names": (PATH_CELLS, 1)}
        # Names that no composed page has keep their first weights, so those are nothing.
        self.weights = {k: (draw.normal(0, 0 if k in ("paths", "names") else 0.1, s)).astype(np.float32) for k, s in shapes.items()}

    def _inputs(self, pages: Pages) -> np.ndarray:
        return (pages.paths @ self.weights["paths"])[pages.path] + pages.words @ self.weights["words"]

    def _states(self, pages: Pages, ahead: list | None = None, back: list | None = None) -> np.ndarray:
        one, two = np.split(self._inputs(pages), 2, axis=1)
        return np.hstack([_read(one, pages, self.weights["ahead"], False, ahead), _read(two, pages, self.weights["back"], True, back),
                          np.ones((len(one), 1), np.float32)])

    def _verdict(self, states: np.ndarray, pages: Pages) -> np.ndarray:
        return _sigmoid(states @ self.weights["verdict"] + (pages.paths @ self.weights["names"])[pages.path])[:, 0]

    def scores(self, pages: Pages) -> np.ndarray:
        """How likely each block belongs to the article."""
        return self._verdict(self._states(pages), pages)

    def slopes(self, pages: Pages, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean log loss in every weight."""
        ahead, back = [], []
        states = self._states(pages, ahead, back)
        wrong = ((self._verdict(states, pages) - labels) / len(labels)).astype(np.float32)[:, None]
        out = wrong @ self.weights["verdict"].T
        one, d_ahead = _learn_back(out[:, :HIDDEN], self.weights["ahead"], ahead)
        two, d_back = _learn_back(out[:, HIDDEN:2 * HIDDEN], self.weights["back"], back)
        inputs = np.hstack([one, two])
        by_path = np.zeros((len(pages.paths), len(pages.path)), np.float32)
        by_path[pages.path, np.arange(len(pages.path))] = 1
        return {"paths": pages.paths.T @ (by_path @ inputs), "words": pages.words.T @ inputs, "ahead": d_ahead, "back": d_back,
                "verdict": states.T @ wrong, "names": pages.paths.T @ (by_path @ wrong)}


@cache
def train_labeller(pages: int = TRAINING_PAGES, seed: int = 1) -> Labeller:
    """A network trained on so many composed pages, in hundreds, with Adam; the same for the same arguments."""
    draw, model = random.Random(seed), Labeller(seed)
    batches = []
    for _ in range(pages // _BATCH_PAGES):
        made = sorted((composed_page(draw) for _ in range(_BATCH_PAGES)), key=lambda page: -len(page[0]))
        batches.append((describe([blocks for blocks, _ in made]), np.array([label for _, own in made for label in own], np.float32)))
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step, steps = 0, _PASSES * len(batches)
    for _ in range(_PASSES):
        draw.shuffle(batches)
        for batch, labels in batches:
            step += 1
            for k, slope in model.slopes(batch, labels).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                model.weights[k] -= _RATE * (1 - (step - 1) / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + _SMALLEST)
    return model


def article_texts(htmls: list[str | None], model: Labeller) -> list[str]:
    """The article blocks of each page, one per line."""
    pages = [read_blocks(html or "") for html in htmls]
    order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
    described = describe([pages[i] for i in order])
    kept, texts = (model.scores(described) >= 0.5).tolist(), [""] * len(pages)
    for i, start in zip(order, described.start.tolist()):
        texts[i] = "\n".join(block.text for block, good in zip(pages[i], kept[start:start + len(pages[i])]) if good)
    return texts


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``pages`` with its html replaced by the main text.

    ``pages`` needs ``html``; all other columns stay, but for one named
    ``text``, which the result replaces. A null or empty page, and one without
    an article, has an empty text. Repeated rows return as often as they occur.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    others = [f for f in pages.schema if f.name not in ("html", "text")]
    names = [f.name for f in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = article_texts(part.column("html").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "text"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "text string"
    return pages.select(*(F.col(f"`{n}`") for n in names), "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all web pages, with its length in characters."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_labeller()).withColumn("n_chars", F.char_length("text").cast("long"))
