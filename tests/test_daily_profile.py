"""The daily profile against a full pass over all rows up to each day."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators import daily_profile
from churnwise.plans import landing
from churnwise.session import read_table

NUMBERS = ("SeniorCitizen", "tenure", "MonthlyCharges")


def assert_figures(row, values):
    known = [v for v in values if v is not None]
    assert (row.rows, row.missing) == (len(values), len(values) - len(known))
    assert abs(row.distinct_values - len(set(known))) <= 0.05 * len(set(known))
    if row.column not in NUMBERS or not known:
        assert row.median is None
        return
    known.sort()
    low, high = bisect_left(known, row.median) + 1, bisect_right(known, row.median)
    allowed = 1 + 0.01 * len(known)
    assert low <= high and low - allowed <= len(known) / 2 <= high + allowed


@pytest.fixture(scope="module")
def by_day(spark, sf001):
    rows = landing.parse_landing(read_table(spark, sf001, "landing_lines")).where("reason is null")
    found = defaultdict(list)
    for row in rows.select("arrived_at", *S.RAW_COLUMNS).collect():
        found[row.arrived_at.astimezone(timezone.utc).date()].append(row)
    return found


def test_every_day_is_within_the_stated_error(spark, sf001, by_day):
    profile = {(r.day, r.column): r for r in landing.incremental_profile(spark, sf001).collect()}
    assert set(profile) == {(day, c) for day in by_day for c in S.RAW_COLUMNS}
    for day in sorted(by_day)[::7] + [max(by_day)]:
        seen = [row for d, rows in by_day.items() if d <= day for row in rows]
        for column in S.RAW_COLUMNS:
            assert_figures(profile[day, column], [row[column] for row in seen])


def test_new_days_are_added_from_their_own_lines(spark, sf001, by_day, tmp_path):
    whole = {tuple(r)[:4] for r in landing.incremental_profile(spark, sf001).collect()}
    lines, days = read_table(spark, sf001, "landing_lines"), sorted(by_day)
    middle, store = days[len(days) // 2], str(tmp_path / "store")
    day = daily_profile.day_of("arrived_at")
    for name, part in (("early", lines.where(day <= F.lit(middle))), ("late", lines)):
        part.write.parquet(str(tmp_path / name / "landing_lines.parquet"))
        profile = landing.incremental_profile(spark, str(tmp_path / name), store)
    assert {tuple(r)[:4] for r in profile.collect()} == whole
    again = landing.incremental_profile(spark, str(tmp_path / "late"), store)  # nothing new
    assert {tuple(r)[:4] for r in again.collect()} == whole
    first, last = days[3], middle + timedelta(days=2)
    found = daily_profile.profile_of(daily_profile.stored_summaries(spark, store), first, last)
    rows = [row for d, rows in by_day.items() if first <= d <= last for row in rows]
    for figures in found.withColumn("day", F.lit(None)).collect():
        assert_figures(figures, [row[figures.column] for row in rows])
