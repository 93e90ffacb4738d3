"""The corpus pipeline's stages on small made-up tables."""

import os
import random

import corpus_pipeline
from corpus_pipeline import STAGES, remove_benchmark_passages, remove_repeated_lines


def lines(draw, n):
    return [" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(20)) for _ in range(n)]


def test_rest_of_a_copy_goes_with_it(spark):
    draw = random.Random(8)
    one, two = lines(draw, 10), lines(draw, 10)
    copy = [*one[:6], *(" ".join(w if i % 6 else "changed" for i, w in enumerate(line.split())) for line in one[6:])]
    rows = [(1, "\n".join(one), 9), (2, "\n".join(copy), 9), (3, "\n".join([one[0], *two]), 9), (4, None, 9), (None, one[0], 9), (5, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, whole_chars int")
    kept = {r.doc_id: r.text for r in remove_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: "\n".join(one), 3: "\n".join(two), 4: None, None: one[0], 5: ""}


def test_rows_with_one_id_are_judged_apart(spark, tmp_path):
    draw = random.Random(9)
    item, clean = lines(draw, 2)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, item), (1, clean), (None, item), (None, clean), (2, None)], "doc_id long, text string")
    kept = remove_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.filter(docs.text.isNull() | (docs.text == clean)).collect()))


def test_every_stage_keeps_clean_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == first.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    assert corpus_pipeline.run(spark, tables).select("doc_id").distinct().count() == sizes[-1]
