"""Find licence wording in texts by matching marked-up templates.

Each template is compiled into an automaton over words. Optional and
replaceable regions become skips and wildcards, so a text is accepted exactly
when all mandatory wording follows in order. Automata start only where a
template's first two words stand, which one vectorised pass finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from capcast.llm.license_templates import TEMPLATES
from capcast.llm.words import ALPHANUMERIC, Words, find_words, text_slices
from capcast.sources.tables import read_table

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_ANCHOR = 2


def _hashes(text: str) -> list[int]:
    return find_words(pa.array([text]), ALPHANUMERIC).hashes.tolist()


class Automaton(NamedTuple):
    """``steps[i]`` is the word that leads from state i to i + 1, None for any; ``skips[i]`` are states reached freely."""

    label: str
    steps: list[int | None]
    skips: list[list[int]]


def compile_template(label: str, template: str) -> Automaton:
    """Compile one marked-up template; raises ValueError unless it begins with two mandatory words."""
    steps: list[int | None] = []
    direct: dict[int, int] = {}
    opened = []
    for optional, closed, wild, words in re.findall(r"(\[)|(\])|\{(\d+)\}|([^\[\]{}]+)", template):
        if optional:
            opened.append(len(steps))
        elif closed:
            direct[opened.pop()] = len(steps)
        elif wild:
            for i in range(int(wild)):
                direct[len(steps) + i] = len(steps) + int(wild)
            steps += [None] * int(wild)
        else:
            steps += _hashes(words)
    if None in steps[:_ANCHOR] or len(steps) < _ANCHOR or any(at < _ANCHOR for at in direct):
        raise ValueError(f"template for {label} must begin with {_ANCHOR} mandatory words")
    skips = []
    for at in range(len(steps) + 1):
        reach = [at]
        while reach[-1] in direct:
            reach.append(direct[reach[-1]])
        skips.append(reach)
    return Automaton(label, steps, skips)


def follow(automaton: Automaton, words: list[int]) -> float:
    """How far the words, from the first on, lead through the automaton: 1.0 if it accepts."""
    states, end, furthest = {0}, len(automaton.steps), 0
    for word in words:
        states = {to for s in states if automaton.steps[s] in (None, word) for to in automaton.skips[s + 1]}
        if not states:
            break
        furthest = max(furthest, *states)
        if furthest == end:
            break
    return furthest / end


def places(found: Words, phrase: list[int]) -> np.ndarray:
    """Indices of the words at which the phrase's words begin to stand together within a text."""
    at = np.flatnonzero(found.hashes == np.uint64(phrase[0]))
    owner_end = found.first[np.searchsorted(found.first, at, side="right")] if len(at) else at
    at = at[at + len(phrase) <= owner_end]
    for i, word in enumerate(phrase[1:], 1):
        at = at[found.hashes[at + i] == np.uint64(word)]
    return at


def license_scan(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence labels of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of digits, letters and non-ASCII characters, with A to Z lower-cased.

    Returns, per row: doc_id, n_words, n_base (places of the plain phrases in
    ``PHRASES``), first_word and last_word (smallest and largest word index of
    such a place, else null), base_labels, labels (with those of accepted
    templates; both distinct, sorted, comma-joined) and score: 1.0 when a
    template is accepted, 0.5 for a plain phrase alone, else half the share of
    the best template that the text follows. Null and empty texts have no words,
    empty labels and score 0; repeated rows give repeated results.
    """
    automata = [compile_template(label, text) for label, texts in (templates or TEMPLATES).items() for text in texts]
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_words(part.column("text"), ALPHANUMERIC)
            rows = part.num_rows
            labels = [set() for _ in range(rows)]
            hits, score = [np.zeros(0, np.int64)], np.zeros(rows)
            for phrase, label in phrases:
                at = places(found, phrase)
                hits.append(at)
                for owner in np.unique(np.searchsorted(found.first, at, side="right") - 1):
                    labels[owner].add(label)
                    score[owner] = 0.5
            base = [",".join(sorted(x)) for x in labels]
            for automaton in automata:
                for at in places(found, automaton.steps[:_ANCHOR]):
                    owner = np.searchsorted(found.first, at, side="right") - 1
                    reached = follow(automaton, found.hashes[at:min(at + len(automaton.steps), found.first[owner + 1])].tolist())
                    if reached == 1:
                        labels[owner].add(automaton.label)
                    score[owner] = max(score[owner], reached if reached == 1 else reached / 2)
            at = np.sort(np.concatenate(hits))
            bounds = np.searchsorted(at, found.first)
            n = np.diff(bounds)
            some = n > 0
            low, high = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            low[some] = at[bounds[:-1][some]] - found.first[:-1][some]
            high[some] = at[bounds[1:][some] - 1] - found.first[:-1][some]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found.counts), pa.array(n), pa.array(low, mask=~some),
                 pa.array(high, mask=~some), pa.array(base), pa.array([",".join(sorted(x)) for x in labels]), pa.array(score)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan(read_table(spark, tables, "documents"))
