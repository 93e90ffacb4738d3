"""Find credentials in texts: known shapes, and strings that look random.

Two character Markov models, one of random strings and one of ordinary words
and identifiers, are trained on the corpus itself: the values that the known
shapes match are the samples of random strings, and all words are the samples
of ordinary text. A further token counts as a secret when the log-likelihood
ratio of the two models speaks for random.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.words import ragged, runs, text_bytes, text_slices
from capcast.sources.tables import read_table

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
#: Texts without any of this hold no secret of a known shape.
_MAY_HOLD = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")

#: A character's class: its own for letters and digits, one for all others.
STATES = 63
_STATE = np.full(256, 62, np.uint8)
for _i, _c in enumerate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
    _STATE[_c] = _i
_IN_TOKEN = _STATE < 62
_IN_TOKEN[list(b"+/_=-")] = True


def known_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Spans of known shape as (start, kind index, end, start of the secret value)."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


def _transitions(data: np.ndarray) -> np.ndarray:
    state = _STATE[data].astype(np.int64)
    return np.bincount(state[:-1] * STATES + state[1:], minlength=STATES * STATES)


def _as_identifiers(ordinary: np.ndarray) -> np.ndarray:
    """Transition probabilities of identifiers: the letters of ordinary words in either case, one word right after another."""
    letter = np.concatenate([np.arange(26), np.arange(26), np.full(STATES - 52, 26)])
    follows = np.zeros((27, 26))
    np.add.at(follows, (letter[:, None], letter[:52]), ordinary[:, :52])
    follows /= follows.sum(axis=1, keepdims=True)
    follows = 7 / 8 * follows + 1 / 8 * follows[26]
    either_case = np.tile(follows[letter], 2) / 2
    return np.hstack([0.8 * either_case, np.full((STATES, 10), 0.005), np.full((STATES, 1), 0.15)])


def transition_ratios(totals: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios from the transitions counted in ordinary text and in random strings.

    A tenth of the ordinary model is that of identifiers, so that joined or
    capitalised words don't look random where the corpus holds little code.
    """
    ordinary, random = totals / totals.sum(axis=2, keepdims=True)
    return np.log2(random) - np.log2(0.9 * ordinary + 0.1 * _as_identifiers(totals[0]))


def train_randomness(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, in bits, of each character transition under the two models.

    Every document counts. The result has one entry per pair of character
    classes; transitions that were never seen count as one observation, so a
    corpus without any known secret compares words with uniformly random text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for part in text_slices(batches):
            texts = part.column("text")
            totals[0] += _transitions(text_bytes(texts)[0])
            for text in texts.filter(pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False)).to_pylist():
                for _, _, end, value in known_secrets(text):
                    totals[1] += _transitions(np.frombuffer(text[value:end].encode(), np.uint8))
        model, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(model), pa.array(pair), pa.array(totals[model, pair])], names=["model", "pair", "n"])

    counted = docs.select("text").mapInArrow(count, "model long, pair long, n long")
    totals = np.ones((2, STATES * STATES))
    for model, pair, n in counted.groupBy("model", "pair").agg(F.sum("n")).collect():
        totals[model, pair] += n
    totals[0] = np.maximum(totals[0] - (totals[1] - 1), 1)
    return transition_ratios(totals.reshape(2, STATES, STATES))


def randomness(token: str, ratios: np.ndarray) -> float:
    """Bits of evidence that an ASCII token is a random string rather than ordinary wording."""
    state = _STATE[np.frombuffer(token.encode(), np.uint8)]
    return float(ratios[state[:-1], state[1:]].sum())


def secret_scan(docs: DataFrame, min_length: int = 12, min_bits: float = 15.0) -> DataFrame:
    """Secrets of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Tokens of
    ``min_length`` characters or more that score ``min_bits`` are added as kind
    ``random`` unless they overlap a secret of known shape. With the given
    limits, more than nine in ten random strings of 12 characters are found.

    Returns, per row: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of
    the known spans as kind:start:end, comma-joined, in order of start) and
    spans (all spans, written likewise). Null and empty texts hold no secrets;
    repeated rows give repeated results.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(train_randomness(docs))
    nothing = hashlib.sha256(b"").hexdigest()

    def written(spans: list[tuple]) -> str:
        return ",".join(f"{KINDS[s[1]]}:{s[0]}:{s[2]}" for s in sorted(spans))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            data, offsets = text_bytes(texts)
            starts, ends = runs(data, offsets, _IN_TOKEN)
            long = ends - starts >= min_length
            starts, ends = starts[long], ends[long]
            at = ragged(starts, ends - starts - 1)
            bits = np.concatenate([[0], np.cumsum(ratios.value[_STATE[data[at]], _STATE[data[at + 1]]])])
            bounds = np.concatenate([[0], np.cumsum(ends - starts - 1)])
            starts = starts[np.diff(bits[bounds]) > min_bits - 0.01]  # running sums are rounded; each token is scored again
            look = pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False).to_numpy(zero_copy_only=False).copy()
            look[np.searchsorted(offsets, starts, side="right") - 1] = True
            counts = np.zeros((3, part.num_rows), np.int64)
            digest, spans = [nothing] * part.num_rows, [""] * part.num_rows
            for row in np.flatnonzero(look):
                text = texts[row].as_py()
                known = known_secrets(text)
                for kind in range(3):
                    counts[kind, row] = sum(s[1] == kind for s in known)
                digest[row] = hashlib.sha256(written(known).encode()).hexdigest()
                added = [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text)
                         if m.end() - m.start() >= min_length
                         and not any(s[0] < m.end() and m.start() < s[2] for s in known)
                         and randomness(m.group(), ratios.value) >= min_bits]
                spans[row] = written(known + added)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, counts), pa.array(digest), pa.array(spans)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document."""
    return secret_scan(read_table(spark, tables, "documents"))
