"""Streaming jobs run to the end equal their batch definitions."""

from __future__ import annotations

import pytest

from metricloom.jobs import streams
from tests.oracle import assert_same

NAMES = [
    "kb_change_stream_apply",
    "kb_change_stream_index",
    "search_request_stream_answers",
    "tier_lookup_stream",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(streams, name)(spark, tables)
    assert_same(df, tables, getattr(streams, name.upper() + "_SQL"))
