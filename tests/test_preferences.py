"""Preference scores against reference SQL, and the stored table after reruns."""

import pytest

from cohortkit.plans import preferences
from cohortkit.sources.sinks import read_partitioned
from helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_member_preferences(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(preferences.build_member_preferences(spark, tables), tables, preferences.MEMBER_PREFERENCES_SQL) > 0


def test_only_processed_dates_are_replaced(spark, odd, tmp_path):
    out = str(tmp_path / "preferences")
    preferences.run_build_member_preferences(spark, odd, preferences.DATES, "2025-06-30", out)

    def counts():
        return {r.dt: r["count"] for r in read_partitioned(spark, out, ["dt"]).groupBy("dt").count().collect()}

    before = counts()
    assert set(before) == set(preferences.DATES)
    # No trades were loaded on this day, so the date loses its scores and the other keeps them.
    preferences.run_build_member_preferences(spark, odd, ["2025-06-30"], "1999-01-01", out)
    assert counts() == {"2025-06-29": before["2025-06-29"]}
