"""Generated inputs against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from capcast.functions.columns import canonical_text
from capcast.operators.features import fill_calendar
from capcast.operators.series import holdout
from capcast.operators.versions import latest_version

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ \t")), max_size=12)


def python_canonical(s):
    words = re.sub(r"\s+", " ", re.sub(r"^\s+|\s+$", "", s)).split(" ")
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_canonical_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r[0] for r in df.select(canonical_text("r")).collect()]
    assert got == [python_canonical(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6), st.integers(-5, 5)), min_size=1, max_size=40))
def test_latest_version_matches_python(spark, rows):
    # rows tied on (key, order) must be identical, as the feeds promise
    canon = {}
    for k, t, v in rows:
        canon.setdefault((k, t), v)
    data = [(k, t, canon[(k, t)]) for k, t, _ in rows]
    df = spark.createDataFrame(data, "k long, t long, v long")
    expected = {}
    for k, t, v in data:
        if k not in expected or t > expected[k][0]:
            expected[k] = (t, v)
    got = {r.k: (r.t, r.v) for r in latest_version(df, ["k"], "t").collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=30, unique=True))
def test_calendar_fill_and_split_counts(spark, rows):
    base = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(days=d), float(d)) for k, d in rows],
                               "k long, usage_date date, y double")
    filled = fill_calendar(df, ["k"], "y").collect()
    by_key = {}
    for k, d in rows:
        by_key.setdefault(k, []).append(d)
    assert len(filled) == sum(max(v) - min(v) + 1 for v in by_key.values())
    for r in filled:
        days = [d for d in by_key[r.k] if base + dt.timedelta(days=d) <= r.usage_date]
        assert r.y == float(max(days)) and r.filled == ((r.usage_date - base).days not in by_key[r.k])
    split = holdout(df, ["k"], 5).groupBy("k", "split").count().collect()
    counts = {(r.k, r.split): r["count"] for r in split}
    for k, v in by_key.items():
        assert counts.get((k, "test"), 0) == min(5, len(v))
        assert counts.get((k, "train"), 0) == max(0, len(v) - 5)
