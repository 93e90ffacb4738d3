"""Words of many texts at once, found on the UTF-8 bytes of an Arrow column.

Operators that look at every word of a corpus run inside ``mapInArrow``. They
take a column of texts as one byte array, find all word boundaries with a few
NumPy passes and name each word by a 64-bit hash, so no Python object is made
per word. Texts are worked off in slices of a few megabytes, which bounds the
memory of a task whatever the batch size; a single longer text is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK_WORDS = 1 << 14

_bytes = np.arange(256)
#: Bytes of words that white space (space, tab to carriage return) separates.
SPACED = (_bytes != 0x20) & ~((_bytes >= 0x09) & (_bytes <= 0x0D))
#: Bytes of words made of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)
_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)
_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((salt * 0x9E3779B97F4A7C15) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``limit`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < len(end):
            before = end[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(end, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and each text's offsets; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of bytes of the given class; none crosses two texts."""
    member = inside[data]
    begins, ends = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    ends[:-1] &= ~member[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = member[cuts]
    ends[cuts - 1] = member[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each of many ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** ``bits`` powers of an odd number, modulo 2 ** 64, and their inverses."""
    base = int(_WEIGHTS[0])
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes; spans are in order and don't overlap.

    The hash is a polynomial in the span's bytes, so running sums over a block give it for every span.
    """
    out = np.empty(len(starts), np.uint64)
    for lo in range(0, len(starts), _BLOCK_WORDS):
        start, end = starts[lo:lo + _BLOCK_WORDS], ends[lo:lo + _BLOCK_WORDS]
        block = data[start[0]:end[-1]]
        powers, inverses = _powers(max(17, len(block).bit_length()))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * powers[:len(block)], out=total[1:])
        out[lo:lo + _BLOCK_WORDS] = (total[end - start[0]] - total[start - start[0]]) * inverses[start - start[0]]
    return mix(out + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """All words of a column: byte spans, hashes, and where each text's words begin (one more at the end)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array, inside: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Find the words of each text; ``fold`` lower-cases A to Z first."""
    data, offsets = text_bytes(texts)
    if fold:
        data = _LOWER[data]
    starts, ends = runs(data, offsets, inside)
    return Words(data, offsets, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words that begin at each place, for every place with n words left."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total += words[i:i + len(total)] * _WEIGHTS[i]
    return mix(total, n)


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and the place of their first word."""
    hashes = ngram_hashes(words, n)
    inside = np.ones(len(hashes), bool)
    for back in range(1, n):  # a run that begins so few words before a text's end crosses it
        at = first[1:] - back
        at = at[(at >= 0) & (at < len(hashes))]
        inside[at] = False
    place = np.flatnonzero(inside)
    return hashes[place], place


def sort_within(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The values with those of each text sorted, given where each text's values begin (one more at the end)."""
    out = values.copy()
    for text in np.flatnonzero(np.diff(bounds) > 1):
        out[bounds[text]:bounds[text + 1]].sort()
    return out


WORD_CELLS = 1 << 21


def word_cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(43)).astype(np.int64)


def _by_rarity(hashes: np.ndarray, word_level: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return (levels[1][word_cells(hashes)].astype(np.uint64) << np.uint64(57)
            | np.minimum(word_level, 127).astype(np.uint64) << np.uint64(50) | hashes >> np.uint64(14))


def shingles(words: np.ndarray, first: np.ndarray, n: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles per text as (hash, text index), sorted by text and hash.

    A text with fewer words, but not none, has its whole word sequence as one
    shingle. ``levels`` tells how frequent the words of each cell are, and the
    shingles. With it, hashes begin with the shingle's level, then the sum of its
    words' levels, so rare shingles come first. The words tell shingles apart
    that are too many for a table of fixed size.
    """
    hashes, place = ngrams(words, first, n)
    if levels is not None:
        before = np.concatenate([[0], np.cumsum(levels[0][word_cells(words)], dtype=np.int64)])
        hashes = _by_rarity(hashes, before[place + n] - before[place], levels)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - n + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            there = counts[short] > i
            whole[there] += words[first[short[there]] + i] * _WEIGHTS[i]
        at = np.searchsorted(owner, short)
        whole = mix(whole + counts[short].astype(np.uint64))
        if levels is not None:
            whole = _by_rarity(whole, before[first[short + 1]] - before[first[short]], levels)
        hashes = np.insert(hashes, at, whole)
        owner = np.insert(owner, at, short)
    hashes = sort_within(hashes, np.searchsorted(owner, np.arange(len(counts) + 1)))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given where each text's values begin (one more at the end)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]
