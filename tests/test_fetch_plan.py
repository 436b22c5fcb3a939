"""Planned weather requests against a day-by-day list."""

from __future__ import annotations

import datetime
import random

from sentinela.plans.fetch_plan import plan_weather_fetches, unfetched_periods
from sentinela.plans.inputs import source
from sentinela.plans.weather import enriched_cases

ONE = datetime.timedelta(1)
FETCHES = "station_id string, period_start date, period_end date"


def test_equals_a_list_of_days(spark):
    draw = random.Random(8)
    day = lambda: datetime.date(2024, 1, 1) + draw.randrange(60) * ONE
    needed = {f"S{n}": tuple(sorted((day(), day()))) for n in range(40)}
    fetches = [(f"S{draw.randrange(45)}", start, start + draw.randrange(-3, 15) * ONE) for start in
               (day() for _ in range(160))]
    found = unfetched_periods(
        spark.createDataFrame([(station, *span) for station, span in needed.items()],
                              "station_id string, first_day date, last_day date"),
        spark.createDataFrame([*fetches, *fetches[:9]], FETCHES)).collect()
    got = {(row.station_id, row.period_start + n * ONE) for row in found for n in range(row.days)}
    open_days = {(station, first + n * ONE) for station, (first, last) in needed.items()
                 for n in range((last - first).days + 1)}
    open_days -= {(station, start + n * ONE) for station, start, end in fetches for n in range((end - start).days + 1)}
    assert got == open_days and sum(row.days for row in found) == len(got)
    assert all(row.period_end == row.period_start + (row.days - 1) * ONE for row in found)
    # The longest runs: none touches the next.
    assert not {(row.station_id, row.period_end + ONE) for row in found} & {(row.station_id, row.period_start) for row in found}


def test_cases_wait_for_the_listed_days(spark, small):
    found = plan_weather_fetches(spark, small).collect()
    cases = enriched_cases(spark, small).where("station_id IS NOT NULL").select("station_id", "data_notificacao").collect()
    for row in found:
        assert row.cases == sum(case.station_id == row.station_id and case.data_notificacao is not None
                                and row.period_start <= case.data_notificacao <= row.period_end for case in cases)
    fetches = source(spark, small).weather_fetches().selectExpr(
        "station_id", "CAST(period_start AS date) period_start", "CAST(period_end AS date) period_end")
    listed = spark.createDataFrame([tuple(row)[:3] for row in found], FETCHES)
    spans = spark.createDataFrame([(row.station_id, row.period_start, row.period_end) for row in found],
                                  "station_id string, first_day date, last_day date")
    assert found and unfetched_periods(spans, fetches.union(listed)).count() == 0
