"""Reporting delay: exact counts against SQL, approximate quantiles within
their rank bound."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from sentinela.functions.columns import month_start, parse_compact_date
from sentinela.plans.inputs import source, typed_cases
from sentinela.plans.surveillance import REPORTING_DELAY_COUNTS_SQL, correct_for_late_entry, reporting_delay_by_month

from compare import assert_same, duck


def test_delay_counts_match_sql(spark, odd):
    got = reporting_delay_by_month(spark, odd).select(
        "Mes", "notifications", "with_entry_date", "max_delay_days", "entered_within_30d_share")
    assert_same(got, duck(odd), REPORTING_DELAY_COUNTS_SQL)


def test_late_entry_correction_matches_brute_force(spark):
    # Made-up notifications: later ones have had less time to be entered.
    start, draw = date(2024, 1, 1), random.Random(5)
    rows = []
    for day in range(120):
        for _ in range(4):
            delay = draw.choice([0, 0, 1, 2, 5, 20, 45])
            if day + delay <= 120:
                rows.append((start + timedelta(day), start + timedelta(day + delay), draw.choice([0, 1, 1])))
    rows += [(start, None, 1), (start + timedelta(9), start, 1), (None, start + timedelta(121), 1), (start, start, 0)]
    last = max(entered for _, entered, _ in rows if entered)
    cases = [(day, entered) for day, entered, confirmed in rows if day and confirmed]
    timed = [((entered - day).days, (last - day).days) for day, entered in cases if entered and entered >= day]

    def share(age):
        found = 1.0
        for d in range(max(age + 1, 0), 200):
            old = [delay for delay, since in timed if since >= d and delay <= d]
            found *= 1 - old.count(d) / len(old) if old else 1
        return found

    got = {r.Mes: r for r in correct_for_late_entry(
        spark.createDataFrame(rows, "notified date, entered date, confirmed int")).collect()}
    for month in {day.replace(day=1) for day, _ in cases}:
        ages = [(last - day).days for day, _ in cases if day.replace(day=1) == month]
        assert got[month].y == len(ages)
        assert math.isclose(got[month].expected, sum(1 / share(age) for age in ages), rel_tol=1e-9)


def test_late_entry_correction_without_entry_dates(spark):
    row = correct_for_late_entry(spark.createDataFrame(
        [(date(2024, 1, 3), None, 1)], "notified date, entered date, confirmed int")).first()
    assert (row.y, row.expected, row.completeness) == (1, 1.0, 1.0)


def test_delay_quantiles_within_rank_bound(spark, small):
    got = {r.Mes: r for r in reporting_delay_by_month(spark, small).collect()}
    typed = typed_cases(source(spark, small), extra_text=("DT_DIGITA",))
    delays = (typed.select(parse_compact_date("DT_NOTIFIC").alias("n"), parse_compact_date("DT_DIGITA").alias("e"))
              .where(F.col("n").isNotNull() & F.col("e").isNotNull())
              .groupBy(month_start("n").alias("Mes"))
              .agg(F.sort_array(F.collect_list(F.datediff("e", "n"))).alias("d")).collect())
    for row in delays:
        values, n = row.d, len(row.d)
        r = got[row.Mes]
        for p, q in ((0.5, r.median_delay_days), (0.9, r.p90_delay_days)):
            target = math.ceil(p * n)
            assert any(abs(i + 1 - target) <= max(0.01 * n, 1) for i, v in enumerate(values) if v == q)
