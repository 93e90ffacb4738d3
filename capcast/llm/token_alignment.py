"""Align the tokens of two tokenizers over a corpus.

Exact copies of a text are folded into one by a shuffle on the whole text. Each
distinct text is tokenized and aligned once; what its token pairs add to the
corpus-wide counts is weighted by its number of copies, and the measures are
joined back to all documents. Both tokenizers begin a new token at a space after
a letter, so texts are worked off in stretches between such spaces, and a task
remembers the stretches that it has aligned.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capcast.llm.storage import stored
from capcast.llm.words import ragged, span_hashes, sums_by_text, text_bytes, text_slices
from capcast.sources.tables import read_table

#: Token pairs with their counts go to every task up to this number, some 200 MB; beyond it they are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
_REMEMBERED = 1 << 18
_BLOCK_TEXTS = 4096
_SLICE_BYTES = 2 << 20
_NOTHING, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes one after another, and where each begins (one more at the end)."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


class Vocabulary:
    """Bytes and decimal digits of each token of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self._bytes, self._start = joined(tokens)
        self.length = np.diff(self._start)
        self.digits = np.array([str(i).encode() for i in range(len(tokens))]).view(np.uint8).reshape(len(tokens), -1)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that tokens stand for, one after another."""
        return self._bytes[ragged(self._start[ids], self.length[ids])]


def _in_blocks(texts: list[str], encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids and each text's number of them; a block at a time, as token lists take much memory."""
    ids, counts = [], []
    for at in range(0, len(texts), _BLOCK_TEXTS):
        lists = encode(texts[at:at + _BLOCK_TEXTS])
        counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(chain.from_iterable(lists), np.int64, int(counts[-1].sum())))
    return np.concatenate(ids), np.concatenate(counts)


class Aligner:
    """Aligned tokens of texts, each with a space before it.

    ``byte_level`` is the file of a byte-level tokenizer, ``pieces`` that of a sentence-piece model.
    The memory of stretches is emptied when it holds some 260,000.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces)
        alphabet = byte_alphabet()
        self._a_tokens = Vocabulary([bytes(alphabet.get(c, 0) for c in self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())])
        self._b_tokens = Vocabulary([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                                     for i, p in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))])
        self._forget()

    def _forget(self) -> None:
        self._row: dict[int, int] = {}
        self._groups: list[str] = []
        #: Per stretch: tokens of both, groups, links, whether the tokens don't give the text back, and its first pair.
        self._counts = np.zeros((0, 6), np.int64)
        self._pairs = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, stretches: list[str]) -> None:
        """Tokenize and align new stretches, all at once; ``keys`` are the hashes of their bytes."""
        space = [self._b.piece_to_id("▁")]  # the stretch of a single space
        encoders = (lambda texts: [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)],
                    lambda texts: [found or space for found in self._b.encode([t[1:] for t in texts], num_threads=1)])
        ids, first, right = [], [], np.ones(len(keys), bool)
        for encode, tokens in zip(encoders, (self._a_tokens, self._b_tokens)):
            own, count = _in_blocks(stretches, encode)
            ids.append(own)
            first.append(np.concatenate([[0], np.cumsum(count)]))
            bounds = np.concatenate([[0], np.cumsum(tokens.length[own])])[first[-1]]
            right &= span_hashes(tokens.spell(own), bounds[:-1], bounds[1:]) == keys
        a, b = (x[np.repeat(right, np.diff(f))] for x, f in zip(ids, first))
        n_a, n_b = (np.where(right, np.diff(f), 0) for f in first)
        ends_a, ends_b = np.cumsum(self._a_tokens.length[a]), np.cumsum(self._b_tokens.length[b])

        # Between two neighbouring ends, of whichever tokenizer, one pair of tokens overlaps. A group ends where both end.
        ends, both = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        pairs = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        written = np.zeros((len(a) + len(b), 1 + max(t.digits.shape[1] for t in (self._a_tokens, self._b_tokens))), np.uint8)
        row_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
        row_b = np.arange(len(b)) + last_a[group_b] + 1
        for row, token, vocabulary, last, end in ((row_a, a, self._a_tokens, last_a, "|"), (row_b, b, self._b_tokens, last_b, ";")):
            written[row, :vocabulary.digits.shape[1]] = vocabulary.digits[token]
            written[row, -1] = ord(",")
            written[row[last], -1] = ord(end)
        text = written[written > 0].tobytes().decode()
        row_ends = np.concatenate([[0], np.cumsum((written > 0).sum(axis=1))])

        limits = np.append(0, ends_a)[np.concatenate([[0], np.cumsum(n_a)])]  # bytes before each stretch
        links, groups = (np.diff(np.searchsorted(x, limits, side="right")) for x in (ends, both))
        at = row_ends[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        self._groups += [text[lo:hi - 1] if hi > lo else "" for lo, hi in zip(at, at[1:])]
        counts = np.column_stack([n_a, n_b, groups, links, ~right, len(self._pairs) + np.cumsum(links) - links])
        self._row.update(zip(keys.tolist(), range(len(self._row), len(self._row) + len(keys))))
        self._counts, self._pairs = np.concatenate([self._counts, counts]), np.concatenate([self._pairs, pairs])

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row in memory of each stretch, and where each text's stretches begin (one more at the end)."""
        after_letter = np.zeros(len(data), bool)
        after_letter[1:] = _SOLID[data[:-1]]
        after_letter[2:] |= data[:-2] == 0xC3  # accented Latin letters
        begins = after_letter & (data == 0x20)
        begins[offsets[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._row) > _REMEMBERED:
            self._forget()
        new = [i for i, key in enumerate(keys.tolist()) if key not in self._row]
        if new:
            whole, lo, hi = data.tobytes(), starts[at[new]].tolist(), ends[at[new]].tolist()
            self._learn(keys[new], [whole[i:j].decode() for i, j in zip(lo, hi)])
        rows = np.fromiter(map(self._row.__getitem__, keys.tolist()), np.int64, len(keys))
        return rows[which], np.searchsorted(starts, offsets)

    def measure(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: tokens of both kinds, groups, links, the groups written out, and its pairs with their numbers."""
        data, offsets = text_bytes(pc.binary_join_element_wise(_NOTHING, texts.cast(pa.large_string()), _SPACE))
        rows, first = self._stretches(data, offsets)
        totals = np.stack([sums_by_text(self._counts[rows, i], first) for i in range(5)])
        right = totals[4] == 0
        names = self._groups
        written = [";".join([names[r] for r in rows[lo:hi].tolist()]) if ok else "" for ok, lo, hi in zip(right.tolist(), first, first[1:])]

        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        keep = right[owner]
        distinct, times = np.unique(owner[keep] << 32 | rows[keep], return_counts=True)
        row, owner = distinct & 0xFFFFFFFF, distinct >> 32
        length = self._counts[row, 3]
        at = ragged(self._counts[row, 5], length)
        pair, owner, times = self._pairs[at], np.repeat(owner, length), np.repeat(times, length)
        order = np.lexsort((pair, owner))
        pair, owner, times = pair[order], owner[order], times[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1]))) if len(pair) else order
        counted = pa.StructArray.from_arrays([pa.array(pair[new]), pa.array(np.add.reduceat(times, new) if len(new) else times)], ["pair", "n"])
        bounds = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
        return [*(pa.array(np.where(right, t, 0)) for t in totals[:4]), pa.array(written, pa.string()),
                pa.ListArray.from_arrays(pa.array(bounds), counted)]


_aligners: dict[tuple[str, str], Aligner] = {}


def align_texts(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of each non-empty text, beside all columns but ``text``.

    Adds n_a, n_b (tokens), n_groups, n_links (overlapping pairs), ``groups`` (token ids, ``a1,a2|b1;a3|b2``) and
    ``pairs`` (each distinct pair as a * 2^32 + b, with its number). A text that either tokenizer changes has no tokens.
    """
    others = [f for f in texts.schema if f.name != "text"]
    added = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_level, pieces) not in _aligners:  # kept for later tasks of the same worker
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _aligners[byte_level, pieces] = Aligner(byte_level, pieces)
        for part in text_slices(batches, limit=_SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in others), *_aligners[byte_level, pieces].measure(part.column("text"))],
                names=[f.name for f in others] + added)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return texts.select(*(f.name for f in others), "text").mapInArrow(
        run, kept + "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, n: long>>")


def _digests() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("digest_a"), F.xxhash64(F.lit(1), "text").alias("digest_b")


def token_alignment(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well two tokenizers agree on every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts, and texts that a tokenizer changes, have no tokens.

    Returns, per row: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    pair is the most frequent one of its second token in the corpus), count_sum
    (corpus-wide counts, added over the links) and groups_sha256 (digest of the
    groups as ``align_texts`` writes them; empty without tokens). Repeated rows
    count and return as often as they occur.
    """
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = align_texts(distinct.select(*_digests(), "copies", "text"), byte_level, pieces)
    texts = stored(aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups"))
    links = texts.select("digest_a", "digest_b", "copies", F.inline("pairs"))

    counts = links.groupBy("pair").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    counts = stored(counts.select("pair", "count", (F.col("count") == most).cast("long").alias("best")))
    known = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    scores = links.join(known, "pair").groupBy("digest_a", "digest_b").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    measures = texts.drop("pairs", "copies").join(scores, ["digest_a", "digest_b"], "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", *_digests()).join(measures, ["digest_a", "digest_b"], "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How well a byte-level and a sentence-piece tokenizer, from the folder ``TOKENIZER_DIR``, agree on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
