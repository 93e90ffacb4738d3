"""Jobs that write: reruns replace rather than append, exports are single
files with a header, merges keep the latest arrival."""

import datetime as dt
import glob
import os

import pytest
from capcast.sources.api import with_validity
from tests.conftest import data_root


def test_command_line_runner(spark, scratch_dir):
    from capcast.__main__ import main
    out = os.path.join(scratch_dir, "out")
    assert main(["series_tail", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


@pytest.mark.parametrize("body, valid, cluster", [
    ('{"cluster":"x","region":"a","records":[]}', True, None), ('{"cluster":5} ', True, 5), ('{"cluster":5} tail', False, None),
    ("{'cluster':5}", False, None), ('{"x":NaN}', False, None), ("[1]", False, None), ('{"a":1},"b":2', False, None),
    ('{"a":1},2', False, None), ('{"cluster":5', False, None), ("", False, None), (None, False, None)])
def test_bodies_are_judged_by_json_rules(spark, body, valid, cluster):
    row = with_validity(spark.createDataFrame([(body,)], "body string")).first()
    assert row.valid_json is valid
    if valid:
        assert row._j.cluster == cluster


def test_unreadable_times_in_a_body_are_null(spark):
    from capcast.sources.api import api_records
    # a made-up response
    body = '{"subscription": 1, "cluster": 2, "window_start": "soon", "records": [{"ts": "25 o\'clock", "meter": "m", "quantity": 1}]}'
    responses = spark.createDataFrame([(1, "/usage", dt.datetime(2024, 1, 1), 200, body)],
                                      "response_id long, endpoint string, requested_at timestamp, status_code int, body string")
    assert [(r.window_start, r.ts, r.quantity) for r in api_records(responses).collect()] == [(None, None, 1.0)]
