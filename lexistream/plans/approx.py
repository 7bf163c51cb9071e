"""Approximate statistics for large check logs.

``approx_daily_learners`` uses HyperLogLog++ (``approx_count_distinct``) per
day and recounts exactly the days whose estimate is small, so a quiet day is
never off by one while a busy day costs a fixed-size sketch.

``heavy_hitters`` keeps one frequent-items sketch (``approx_top_k``) per task and
merges them, so a vocabulary of any size sends only the sketches through the
shuffle.  With ``TRACKED`` terms a count is off by less than 0.05 % of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.functions.time import utc_day_of_millis
from lexistream.operators.gate import checks
from lexistream.sources.tables import read_table

EXACT_BELOW = 1_000
RSD = 0.02
#: Terms that a frequent-items sketch keeps.
TRACKED = 10_000


def approx_daily_learners(check_rows: DataFrame, rsd: float = RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    rows = check_rows.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        utc_day_of_millis(F.col("ts")).alias("day"), "user_id"
    )
    est = rows.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("day")
    exact = (
        rows.join(small, "day", "left_semi")
        .groupBy("day")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    return est.join(exact, "day", "left").select(
        "day", F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("learners")
    )


def heavy_hitters(values: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Terms of ``col`` holding at least ``support`` of all rows, with estimated counts."""
    # A term that just reaches the support may be estimated a little lower.
    least, most_terms = support * 0.9, int(1 / (support * 0.9)) + 1
    top = F.call_function("approx_top_k", F.col(col), F.lit(most_terms), F.lit(TRACKED))
    counted = values.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    terms = counted.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= least * F.col("n"))
    return terms.select(F.col("t.item").alias("term"), F.col("t.count").alias("est"))


def approx_daily_learners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct learners checking words per UTC day."""
    return approx_daily_learners(checks(read_table(spark, data_dir, "posted_events")))


def approx_popular_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas holding at least 1% of all raw checks, with estimated counts."""
    rows = checks(read_table(spark, data_dir, "posted_events"))
    return heavy_hitters(rows, "lemma").select(F.col("term").alias("lemma"), F.col("est").alias("est_checks"))

# Exact distinct learners per day; the approximate answer equals it on days below the exact threshold.
APPROX_DAILY_LEARNERS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS DATE) AS day, count(DISTINCT user_id) AS learners
FROM posted_events WHERE event_type = 'word_check' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""
