"""Surveillance timing: reporting delay and epidemiological weeks.

Recent months are incomplete because notifications are entered into the
system days to months after they happen; ``reporting_delay_by_month`` shows
how long that takes for each notification month.  ``weekly_regional_counts``
counts confirmed cases by the system's own reporting unit, the
epidemiological week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions import codebooks
from sentinela.functions.columns import month_start, parse_compact_date
from sentinela.plans.inputs import CASES_CTES_SQL, confirmed_cases, date_sql, source, typed_cases
from sentinela.plans.reports import count_if, ratio

DELAY_ACCURACY = 10_000
PROMPT_DAYS = 30
_EPI_WEEK = r"^[0-9]{6}\z"


def delay_profile(entries: DataFrame, by=("Mes",)) -> DataFrame:
    """Per group: rows, rows with both dates, median and 90th-percentile delay
    in days (approximate, rank error at most n / 10 000), the longest delay,
    and the share entered within ``PROMPT_DAYS`` days."""
    delay = F.col("delay_days")
    q = F.percentile_approx(delay, [0.5, 0.9], DELAY_ACCURACY)
    out = entries.groupBy(*by).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count(delay).alias("with_entry_date"),
        q.alias("_q"),
        F.max(delay).alias("max_delay_days"),
        count_if(delay.between(0, PROMPT_DAYS)).alias("_prompt"))
    return out.select(
        *by, "notifications", "with_entry_date",
        F.col("_q")[0].cast("int").alias("median_delay_days"),
        F.col("_q")[1].cast("int").alias("p90_delay_days"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
        ratio(F.col("_prompt"), F.col("with_entry_date")).alias("entered_within_30d_share"))


def reporting_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from notification to data entry, per notification month.

    Over all rows of the four extracts with a valid notification date,
    repeats counted; the delay needs a valid entry date too (same date rule)."""
    typed = typed_cases(source(spark, data_dir), extra_text=("DT_DIGITA",))
    dated = typed.select(parse_compact_date("DT_NOTIFIC").alias("_n"),
                         parse_compact_date("DT_DIGITA").alias("_e")).where(F.col("_n").isNotNull())
    entries = dated.select(month_start("_n").alias("Mes"), F.datediff("_e", "_n").alias("delay_days"))
    return delay_profile(entries)


def weekly_regional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per region (NULL its own group) and epidemiological
    week, from the exported week text ``yyyyww`` (week 1 to 53); rows with
    another week text are left out."""
    cases = confirmed_cases(source(spark, data_dir), keep=("SEM_NOT",), extra_text=("SEM_NOT",))
    week = F.col("SEM_NOT")
    valid = cases.where(week.rlike(_EPI_WEEK))
    weeks = valid.select("regiao", F.substring(week, 1, 4).cast("int").alias("ano_epi"),
                         F.substring(week, 5, 2).cast("int").alias("semana_epi"))
    return (weeks.where(F.col("semana_epi").between(1, 53))
            .groupBy("regiao", "ano_epi", "semana_epi").agg(F.count(F.lit(1)).alias("cases")))


def correct_for_late_entry(rows: DataFrame) -> DataFrame:
    """Confirmed cases per month and how many to expect once all are entered.

    ``rows`` has ``notified`` and ``entered`` (dates) and ``confirmed`` (0 or 1).
    The share of cases entered within a number of days is estimated from all
    cases old enough to tell, delay by delay, as a product of conditional shares.
    Everything after the first aggregation has at most one row per pair of days.
    Cases without a usable entry date count, but tell nothing about delays."""
    last_entry = F.max("entered").over(Window.partitionBy())
    days = (rows.groupBy("notified", "entered").agg(F.sum("confirmed").alias("cases"))
            .withColumn("_after", F.datediff(last_entry, "notified") + 1)
            .where("notified IS NOT NULL AND cases > 0"))
    delay = F.when(F.col("entered") >= F.col("notified"), F.datediff("entered", "notified"))
    timed, none = F.when(delay.isNotNull(), F.col("cases")).otherwise(0), F.lit(0).cast("long")
    # A case joins those observed at its delay and leaves them when it is too young to tell.
    steps = days.select(F.inline(F.array(
        F.struct(delay.alias("_after"), timed.alias("came"), none.alias("went")),
        F.struct(F.col("_after"), none.alias("came"), timed.alias("went")))))
    steps = steps.where("_after IS NOT NULL").groupBy("_after").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    observed = F.sum(F.col("came") - F.col("went")).over(Window.orderBy("_after"))
    earlier = F.when(F.col("observed") > 0, 1 - F.col("came") / F.col("observed")).otherwise(1.0)
    shares = steps.withColumn("observed", observed).withColumn("earlier", earlier).select(
        "_after", F.product("earlier").over(Window.orderBy(F.desc("_after"))).alias("share"))
    share = F.coalesce("share", F.lit(1.0))
    out = days.join(shares, "_after", "left").groupBy(month_start("notified").alias("Mes")).agg(
        F.sum("cases").alias("y"),
        F.when(F.min(share) > 0, F.sum(F.try_divide("cases", share))).alias("expected"))
    return out.withColumn("completeness", F.try_divide("y", "expected"))


def nowcast_late_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national confirmed series with recent months corrected for late entry."""
    typed = typed_cases(source(spark, data_dir), extra_text=("DT_DIGITA",))
    confirmed = F.coalesce(F.col("CLASSI_FIN") == F.lit(codebooks.CONFIRMED_CODE), F.lit(False))
    return correct_for_late_entry(typed.select(
        parse_compact_date("DT_NOTIFIC").alias("notified"), parse_compact_date("DT_DIGITA").alias("entered"),
        confirmed.cast("int").alias("confirmed")))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, for tests.  Approximate delay quantiles are
# checked against exact ones in the tests instead.

WEEKLY_REGIONAL_COUNTS_SQL = (
    "WITH typed_weeks AS (" + " UNION ALL ".join(
        f"SELECT ID_MUNICIP, SEM_NOT, CASE WHEN typeof(CLASSI_FIN) = 'VARCHAR' THEN "
        f"(CASE WHEN regexp_full_match(CAST(CLASSI_FIN AS VARCHAR), ' *[0-9]+ *') "
        f"THEN TRY_CAST(trim(CAST(CLASSI_FIN AS VARCHAR)) AS INTEGER) END) "
        f"ELSE TRY_CAST(CLASSI_FIN AS INTEGER) END AS CLASSI_FIN FROM notif_{y}"
        for y in (2022, 2023, 2024, 2025)) + "),\n"
    + CASES_CTES_SQL.removeprefix("WITH ") + "\n"
    "SELECT g.regiao, CAST(substr(t.SEM_NOT, 1, 4) AS INTEGER) AS ano_epi, "
    "CAST(substr(t.SEM_NOT, 5, 2) AS INTEGER) AS semana_epi, count(*) AS cases "
    "FROM typed_weeks t LEFT JOIN geo g ON t.ID_MUNICIP = g.id_municipio_6_digitos "
    "WHERE t.CLASSI_FIN = 13 AND regexp_full_match(t.SEM_NOT, '[0-9]{6}') "
    "AND CAST(substr(t.SEM_NOT, 5, 2) AS INTEGER) BETWEEN 1 AND 53 GROUP BY ALL")

REPORTING_DELAY_COUNTS_SQL = (
    "WITH d AS (" + " UNION ALL ".join(
        f"SELECT {date_sql('DT_NOTIFIC')} AS n, {date_sql('DT_DIGITA')} AS e FROM notif_{y}"
        for y in (2022, 2023, 2024, 2025)) + ")\n"
    "SELECT CAST(date_trunc('month', n) AS DATE) AS Mes, count(*) AS notifications, "
    "count(e) AS with_entry_date, CAST(max(e - n) AS INTEGER) AS max_delay_days, "
    "CASE WHEN count(e) = 0 THEN NULL ELSE count(*) FILTER (WHERE e - n BETWEEN 0 AND 30) / count(e) END "
    "AS entered_within_30d_share FROM d WHERE n IS NOT NULL GROUP BY ALL")
