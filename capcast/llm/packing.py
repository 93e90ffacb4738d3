"""Pack tokenized documents into sequences of fixed length.

Pieces are dealt at random into shards of bounded size, each of which is packed
by best fit and then improved by a local search: pieces are exchanged between
any underfull sequences, one for one or two for one, or moved, so long as that
makes the fuller ones fuller still, until some run empty. A second round packs the
sequences that stayed underfull, from all shards, once more.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.storage import stored
from capcast.llm.words import ragged, runs, span_hashes, text_bytes, text_slices
from capcast.sources.tables import read_table

SHARD_PIECES = 20_000
_SOLID = np.ones(256, bool)
_SOLID[list(b" \t\n\r")] = False
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Punctuation that ends a word after an ASCII letter; a bar doesn't, as special tokens contain it.
_ENDS_WORD = np.array([32 < b < 127 and not chr(b).isalnum() and b != 0x7C for b in range(256)])
_CACHED_WORDS = 1 << 20


class WordTokenizer:
    """Token ids of texts, word by word.

    Works for tokenizers that never join characters across white space, nor a
    letter and the punctuation after it: each distinct stretch between such
    places is encoded once and remembered. The memory is emptied when it holds
    about a million stretches.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._known, self._row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._start, self._length, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin (one more at the end)."""
        data, offsets = text_bytes(texts)
        starts, ends = runs(data, offsets, _SOLID)
        inner = _ENDS_WORD[data[1:]] & _ASCII_LETTER[data[:-1]]
        inner[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        cuts = np.flatnonzero(inner) + 1
        starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (starts, ends))
        words, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > _CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self._known, words)
        new = np.append(self._known, np.uint64(0))[place] != words
        new |= place == len(self._known)
        if new.any():
            encoded = self._tokenizer.encode_batch_fast(
                [data[starts[i]:ends[i]].tobytes().decode() for i in at[new]], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(length) - length])
            self._length = np.concatenate([self._length, length])
            self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum()))])
            self._row = np.insert(self._row, place[new], len(self._known) + np.arange(len(ids)))
            self._known = np.insert(self._known, place[new], words[new])
        row = self._row[np.searchsorted(self._known, words)][which]
        length = self._length[row]
        total = np.concatenate([[0], np.cumsum(length)])
        return self._ids[ragged(self._start[row], length)], total[np.searchsorted(starts, offsets)]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``capacity``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:  # kept for later tasks of the same worker
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        for part in text_slices(batches):
            ids, bounds = _tokenizers[tokenizer].encode(part.column("text"))
            rows = []
            for row in range(part.num_rows):
                own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                rows += [(row, i, at, len(own[at:at + capacity]), zlib.crc32(own[at:at + capacity].tobytes()))
                         for i, at in enumerate(range(0, len(own), capacity))]
            row, piece, start, length, crc = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put pieces, longest first, into the fullest bin with room for them; returns piece indices by bin."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            bins.append([i])
            left, chosen = capacity - lengths[i], len(bins) - 1
        else:
            left, chosen = room.pop(at)
            bins[chosen].append(i)
            left -= lengths[i]
        insort(room, (left, chosen))
    return bins


class _OpenPieces:
    """Pieces of underfull bins by length; ``least[n]`` is the fill of the emptiest such bin with a piece of length n."""

    def __init__(self, bins: list[list[int]], lengths: list[int], fill: list[int], capacity: int):
        self._bins, self._lengths, self._fill, self._capacity = bins, lengths, fill, capacity
        self._home: dict[int, int] = {}
        self._holders: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        self._none = 3 * capacity
        self.least = np.full(capacity + 1, self._none)
        for b in range(len(bins)):
            self.add(b)

    def _refresh(self, b: int) -> None:
        for size in {self._lengths[i] for i in self._bins[b]}:
            heap = self._holders[size]
            while heap and (self._home.get(heap[0][2]) != heap[0][1] or self._fill[heap[0][1]] != heap[0][0]):
                heappop(heap)
            self.least[size] = heap[0][0] if heap else self._none

    def add(self, b: int) -> None:
        if self._fill[b] < self._capacity:
            for i in self._bins[b]:
                self._home[i] = b
                heappush(self._holders[self._lengths[i]], (self._fill[b], b, i))
            self._refresh(b)

    def remove(self, b: int) -> None:
        for i in self._bins[b]:
            self._home.pop(i, None)
        self._refresh(b)

    def emptiest(self, size: int) -> tuple[int, int]:
        """The bin that ``least`` is about, and its piece."""
        return self._holders[size][0][1:]


def _replaceable(members: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """No piece, each one and each two of a bin, by their total length; one choice per total."""
    same: dict[int, list[int]] = {}
    for i in members:
        same.setdefault(lengths[i], []).append(i)
    choices: dict[int, tuple[int, ...]] = {0: ()} | {size: (own[0],) for size, own in same.items()}
    for size, own in same.items():
        if len(own) > 1:
            choices.setdefault(2 * size, (own[0], own[1]))
        for other, theirs in same.items():
            if other < size:
                choices.setdefault(size + other, (own[0], theirs[0]))
    return choices


def _largest_gain(least: np.ndarray, totals: np.ndarray, fill: int, room: int) -> tuple[int, int] | None:
    """The most that a bin can gain by one exchange that raises the squared fill, and the total length it gives back."""
    width = 1  # mostly some piece fills the bin exactly
    while room > 0:
        gains = np.arange(room, max(0, room - width), -1)[:, None]
        good = least[totals + gains] - gains < fill
        if good.any():
            row, column = divmod(int(good.argmax()), len(totals))
            return int(gains[row, 0]), int(totals[column])
        room -= width
        width = max(64, 16_384 // len(totals))
    return None


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills.

    Each bin, from the fullest down, takes a piece of another bin, as it is or
    for one or two smaller pieces of its own. All pieces of all underfull bins
    are considered, and the one that leaves the least room is taken. Ends when
    no move or exchange raises the sum any more.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    pieces = _OpenPieces(bins, lengths, fill, capacity)
    changed = True
    while changed:
        changed = False
        for b in sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: -fill[b]):
            pieces.remove(b)
            while 0 < fill[b] < capacity:
                back = _replaceable(bins[b], lengths)
                found = _largest_gain(pieces.least, np.fromiter(back, np.int64, len(back)), fill[b], capacity - fill[b])
                if found is None:
                    break
                gain, total = found
                giver, piece = pieces.emptiest(total + gain)
                pieces.remove(giver)
                bins[giver] = [i for i in bins[giver] if i != piece] + list(back[total])
                bins[b] = [i for i in bins[b] if i not in back[total]] + [piece]
                fill[b] += gain
                fill[giver] -= gain
                pieces.add(giver)
                changed = True
            pieces.add(b)
    return [b for b in bins if b]


def _pack_shards(pieces: DataFrame, shards, capacity: int) -> DataFrame:
    """Pack the rows of each shard; adds sequence_id (shard and number), offset and fill."""
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = frame["length"].tolist()
        sequence, offset, fill = (np.zeros(len(frame), np.int64) for _ in range(3))
        for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
            fill[members] = at
        return frame.assign(sequence_id=frame["shard"] * (1 << 32) + sequence, offset=offset, fill=fill)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, shard long"
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", shards.cast("long").alias("shard")).groupBy(
        "shard").applyInPandas(pack, f"{columns}, sequence_id long, offset long, fill long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is a vocabulary file whose tokens never span white space, at
    the same path on every machine. Each document is its ids and then
    ``end_id``; only one longer than a sequence is cut.

    Returns, per piece: doc_id, piece (from 0), start (its document's ids before
    it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset (place in the sequence, without gaps). A null or
    empty text is ``end_id`` alone; repeated rows are packed as often as they
    occur; an empty table gives no sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id))
    full = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.filter(F.col("length") < capacity)
    shards = max(1, -(-loose.count() // SHARD_PIECES))
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(shards))
    packed = stored(_pack_shards(loose, spread, capacity))
    settled = F.col("fill") * 100 >= 99 * capacity
    left = packed.filter(~settled)
    again = max(1, -(-left.count() // SHARD_PIECES))
    second = _pack_shards(left, shards + F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "sequence_id"), F.lit(again)), capacity)
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return full.union(packed.filter(settled).select(result)).union(second.select(result))


def document_packing(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables, "documents"), os.path.join(folder, "word_bpe_49k.json"))
