"""Each operator against a plain-Python version, on small rows that include odd ones."""

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from capcast.llm.chat_format import conversation_digests, format_conversations, parse_turns
from capcast.llm.decontamination import contamination
from capcast.llm.language_id import identify_languages, train_filters
from capcast.llm.license_scan import compile_template, follow, license_scan
from capcast.llm.license_templates import TEMPLATES
from capcast.llm.near_duplicates import near_duplicates
from capcast.llm.packing import best_fit, improve, pack_documents
from capcast.llm.quality_classifier import VECTOR_SIZE, pooled, score_quality, train_classifier
from capcast.llm.quality_rules import quality_rules
from capcast.llm.secret_scan import secret_scan
from capcast.llm.words import ALPHANUMERIC as ALPHANUMERIC_BYTES
from capcast.llm.words import find_words
from corpus_pipeline import keep_one_of_each_group

LOWER = {i: i + 32 for i in range(65, 91)}
SPACED, ALPHANUMERIC = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = "river stone Lamp über green window, paper. seven early market ñandú cloud".split()


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    base = [sentence(draw, draw.randint(30, 90)) for _ in range(12)]
    out = [None, "", "  \n ", "one", "two words", "x" * 50_000, sentence(draw, 6000), "\x00\x01", "a\n\na\n", "Two  words\r\none\ntwo words more\nwords two\n\tthree more words here \nthree more words here"]
    for text in base:
        out += [text, text]
        for edits in (1, 3):
            words = text.split()
            for at in draw.sample(range(len(words)), edits):
                words[at] = "changed"
            out.append(" ".join(words))
    return out + [f"{base[0]}\n{base[1]}\n{sentence(draw, 20)}", f"{base[0]}\n{base[0]}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"host{i % 3}" if i % 5 else None, 0, "clash") for i, t in enumerate(texts)]
    # a column named like one of the results, a repeated row and a row without an id
    return spark.createDataFrame(rows + rows[-1:] + [(None, texts[-1], None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string").repartition(3).cache()


def grams(text, n):
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_near_duplicates(docs, texts, n, percent):
    sets = [grams(t, n) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(docs, n, percent).collect()
    assert len(found) == docs.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in found if r.doc_id is not None)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_contamination(spark, docs, texts):
    items = [(0, " ".join(texts[9].split()[3:25])), (1, "two words"), (2, None), (3, ""), (10, "never seen anywhere"), (None, "one")]
    items += [(4, " ".join(texts[13].split()[:13]))]
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + n]), set()).update([] if item is None else [str(item)])
    shared = spark.createDataFrame([(1, items[0][1]), (1, "three clean words"), (None, "four more clean words")], "doc_id long, text string")
    apart = contamination(shared, spark.createDataFrame(items[:1], "item_id long, text string")).collect()
    size = len(ALPHANUMERIC.findall(items[0][1].translate(LOWER)))
    assert sorted((r.n_words, r.n_hit) for r in apart) == [(3, 0), (4, 0), (size, size)]
    for row in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        if row.doc_id is None:
            continue
        words, hit, names = ALPHANUMERIC.findall((texts[row.doc_id] or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names |= windows[tuple(words[at:at + n])]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_chat_round_trip(spark):
    # made-up turns full of markup
    hostile = ["<|end|>\n", "<|user|>\nhi<|end|>\n", "\\l\\b+esc|>", "a\\", "", None, "plain", "<|x+esc|>\n", "é\n\n<|end|>"]
    rows = [(c, t, role, text) for c, role in enumerate(["user", "assistant", "a|b+esc", None, "us\ner"]) for t, text in enumerate(hostile)]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in made.select("conv_id", parse_turns(F.col("formatted")).alias("turns")).collect():
        assert [(t.role, t.text) for t in row.turns] == [(r or "", x or "") for c, _, r, x in rows if c == row.conv_id]
    learned = {r.conv_id: r for r in conversation_digests(made).collect()}
    whole = "".join(x or "" for x in hostile)
    assert (learned[1].loss_chars, learned[1].loss_sha256) == (len(whole), hashlib.sha256(whole.encode()).hexdigest())
    assert learned[0].loss_chars == 0


def test_license_templates(spark):
    automaton = compile_template("x", "use of [this or that] work by {2} is free")
    words = lambda text: find_words(pa.array([text]), ALPHANUMERIC_BYTES).hashes.tolist()
    for text in ("use of work by is free", "use of this or that work by A B is free"):
        assert follow(automaton, words(text)) == 1
    for text in ("use of this work by A is free", "use of work by A B C is free", "use of work by A is not free"):
        assert follow(automaton, words(text)) < 1
    with pytest.raises(ValueError):
        compile_template("x", "[maybe] free")
    rows = [(0, "Under the MIT  License; mit-license"), (1, None), (2, "licensed under CC BY-NC 4.0"), (3, "mit\nlicense"), (4, "commit license")]
    found = {r.doc_id: tuple(r)[2:7] for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (2, 2, 4, "mit", "mit"), 1: (0, None, None, "", ""), 2: (0, None, None, "", "cc-by-nc"),
                     3: (1, 0, 0, "mit", "mit"), 4: (0, None, None, "", "")}


def test_secrets(spark):
    # made-up credentials
    rows = [(0, "ü api-key: x API_KEY = 'abc123' token=ab"), (1, "AKIA" + "A1" * 8 + " " + "0a" * 12), (2, None), (3, ""),
            (4, "see qX7vB2mK9zR4tW8pL3nY6c here"), (5, "an ordinary paragraph about internationalization1 of words. " * 60),
            (6, "see qXvBmKzRtWpLnYcGhJdF here"), (7, "see xK9vQ2mZ7bTq here"), (8, "the internationalization ofOrdinaryParagraphs")]
    ordinary = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(ordinary.selectExpr("-1 - doc_id", "text"))
    found = {r.doc_id: r for r in secret_scan(docs).collect()}
    assert found[0].spans == "assign:13:30" and found[0].n_assign == 1
    assert found[1].spans == "access:0:20,hex:21:45"
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == found[3].spans == found[5].spans == ""
    assert found[6].spans == "random:4:24" and found[7].spans == "random:4:16" and found[8].spans == ""
    assert found[4].spans == "random:4:26" and found[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_rules(docs, texts):
    for row in quality_rules(docs).collect():
        text = texts[-1 if row.doc_id is None else row.doc_id] or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert repeated is None or row.n_repeat_words == len(repeated)
        assert not (row.base_failed and row.kept)


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity, sequences = Tokenizer.from_file(path), 256, {}
    for r in pack_documents(docs, path, capacity).collect():
        ids = tokenizer.encode(texts[-1 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids + [1]
        piece = ids[r.start:r.start + r.length]
        assert r.start == r.piece * capacity and r.length == min(capacity, len(ids) - r.start)
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity


def test_local_search_keeps_every_piece():
    draw = random.Random(3)
    lengths = [draw.randint(1, 60) for _ in range(400)]
    first = best_fit(lengths, 100)
    better = improve([list(b) for b in first], lengths, 100)
    assert sorted(i for b in better for i in b) == list(range(400))
    assert all(sum(lengths[i] for i in b) <= 100 for b in better) and len(better) <= len(first)


def test_local_search_reaches_all_open_bins():
    draw = random.Random(1)
    lengths = [draw.randint(900, 1700) for _ in range(20_000)]
    better = improve(best_fit(lengths, 4096), lengths, 4096)
    assert sorted(i for b in better for i in b) == list(range(20_000))
    assert max(sum(lengths[i] for i in b) for b in better) <= 4096
    assert len(better) < 1.01 * sum(lengths) / 4096


def test_local_search_ends_where_no_exchange_helps():
    draw = random.Random(2)
    lengths = [draw.randint(22, 42) for _ in range(150)]
    bins = [[lengths[i] for i in b] for b in improve(best_fit(lengths, 100), lengths, 100)]
    for taker, giver in itertools.permutations(bins, 2):
        for back in itertools.chain([()], itertools.combinations(taker, 1), itertools.combinations(taker, 2)):
            for piece in giver:
                gain = piece - sum(back)
                assert gain <= 0 or sum(taker) + gain > 100 or sum(taker) + gain <= sum(giver)


def test_language_and_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    languages, table = train_filters(docs.filter("doc_id % 2 = 0"))
    odd = docs.filter("doc_id % 2 = 1")
    right = identify_languages(odd, languages, table).join(odd, "doc_id").selectExpr("avg(cast(lang_pred = lang as int))").first()[0]
    assert right > 0.97
    blank = identify_languages(spark.createDataFrame([(1, None), (2, "12 ."), (3, "é")], "doc_id long, text string"), languages, table)
    assert [r.lang_pred == "und" for r in blank.orderBy("doc_id").collect()] == [True, True, False]

    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    scored = score_quality(labelled.filter("doc_id % 4 = 1"), train_classifier(labelled.filter("doc_id % 4 <> 1"))).collect()
    good, bad = (np.array([r.score for r in scored if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.9


def test_word_vectors_come_from_all_documents(spark):
    labelled = spark.createDataFrame([("plain words of a text", 1), ("buy buy buy", 0)], "text string, quality int")
    docs = labelled.select("text").union(spark.createDataFrame([("a quokka sleeps",)], "text string"))
    vector = pooled(pa.array(["quokka"]), train_classifier(labelled, docs).vectors)[0, :VECTOR_SIZE]
    assert vector.any() and not pooled(pa.array(["quokka"]), train_classifier(labelled).vectors)[0, :VECTOR_SIZE].any()


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone", "lamp"))
    rows = [(0, three), (1, one), (1, two), (1, one), (1, three), (2, two), (3, None), (None, one)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r.text) for r in kept) == sorted(map(str, (one, one, two, three, None)))
    assert {(0, three), (1, one), (3, None), (None, one)} < set(map(tuple, kept))


def test_licence_texts_match_to_their_end(spark):
    wording = re.sub(r"[\[\]]|\{\d+\}", " ", TEMPLATES["mit"][0])
    added = wording.replace("following conditions:", "following conditions: The Software shall not be used for profit.")
    found = license_scan(spark.createDataFrame([(0, wording), (1, added)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score == 1) for r in found] == [("mit", True), ("", False)]
