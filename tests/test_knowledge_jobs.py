"""Knowledge-base jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from metricloom.jobs import knowledge
from tests.oracle import assert_same

NAMES = [
    n[: -len("_SQL")].lower()
    for n in dir(knowledge)
    if n.endswith("_SQL") and callable(getattr(knowledge, n[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(knowledge, name)(spark, tables)
    assert_same(df, tables, getattr(knowledge, name.upper() + "_SQL"))
