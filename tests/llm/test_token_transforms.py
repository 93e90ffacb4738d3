"""Fill-in-middle texts and tokenizer alignment against plain-Python versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from capcast.llm.fill_in_middle import fill_in_middle, mark_bytes, eight_at_a_time, restored
from capcast.llm.token_alignment import token_alignment

# made-up texts with markup, odd spaces and control characters
ODD = [None, "", "\n", "\n\n", "one", "two\n", "a\n\nb", "a <P> b\nc", "ends with <\nS>\n", "é\nü ñ\n日本\n😀", "x" * 40_000, "a\r\nb\n",
       " lead", "trail ", "two  spaces   three", "a  b", "é x　 y", "\t tab\n word", "<|endoftext|> <s> </s>", "a ▁b", "\x00 a"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = "river stone lamp über green, window paper. 1234 don't cloud".split()
    made = ["".join(draw.choice(words) + draw.choice("   \n") for _ in range(draw.randint(1, 300))) for _ in range(25)]
    return ODD + made + made[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, form string, copies string").repartition(3).cache()


def test_line_ends_are_selected():
    draw = np.random.default_rng(4)
    data = np.where(draw.random(1001) < 0.4, 0x0A, draw.integers(0, 256, 1001)).astype(np.uint8)
    places = np.flatnonzero(data == 0x0A)
    marks = mark_bytes(eight_at_a_time(data), 0x0A)
    assert (marks.select(np.arange(1, len(places) + 1)) == places).all()
    assert (marks.rank(np.arange(1002)) == np.searchsorted(places, np.arange(1002))).all()


def test_middle_is_moved_and_restored(docs, texts):
    seen = Counter()
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    for row in made.collect():
        text = texts[row.doc_id] or ""
        units, digest = re.findall(r"[^\n]*\n|[^\n]+", text), hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        one, two = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.back) == (len(units), form, *sizes, output, text)
        seen[form] += 1
    assert len(seen) == 3 and seen.total() == len(texts) + 1
    assert {r.form for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}


def aligned(text, a_tokenizer, b_tokenizer):
    """Groups and links from the whole text's tokens, by comparing every pair of byte ranges."""
    code = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    code |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in code.values())}
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False), b_tokenizer.encode(text)
    pieces = [b_tokenizer.id_to_piece(i) for i in b]
    a_bytes = [bytes(code[c] for c in t) for t in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = (np.cumsum([len(x) for x in t]).tolist() for t in (a_bytes, b_bytes))
    groups, links, low_a, low_b = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        high_a, high_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a.ids[low_a:high_a], b[low_b:high_b]))
        links += [(a.ids[i], b[j]) for i in range(low_a, high_a) for j in range(low_b, high_b)
                  if max(ends_a[i] - len(a_bytes[i]), ends_b[j] - len(b_bytes[j])) < min(ends_a[i], ends_b[j])]
        low_a, low_b = high_a, high_b
    return a.ids, b, groups, links


def test_token_alignment(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    expected = [aligned(t or "", a, b) for t in texts]
    counts = Counter(link for *_, links in expected + expected[-1:] for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    found = token_alignment(docs, *paths).collect()
    assert len(found) == len(texts) + 1 and sum(r.n_a == 0 for r in found) == 3
    for r in found:
        ids_a, ids_b, groups, links = expected[r.doc_id]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(r)[1:] == (len(ids_a), len(ids_b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                                sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_empty_tables(docs):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert fill_in_middle(docs.limit(0)).count() == token_alignment(docs.limit(0), *paths).count() == 0
