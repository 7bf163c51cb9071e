"""Lookup statistics: the learner's panel and the word-check dashboard.

All panels read the check store (one row per check id), so a redelivered
click counts once.  Time-ranged panels take an explicit ``as_of`` and a
trailing range of ``days``; both ends are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.functions.labels import conjugation_label
from lexistream.functions.time import (
    MS_PER_DAY,
    auto_interval_ms,
    event_time,
    to_epoch_ms,
    utc_day_of_millis,
)
from lexistream.operators.checks import (
    check_store,
    for_user,
    has_field,
    in_range,
    read_days,
    store_output,
    write_day_partitioned,
)
from lexistream.operators.gate import checks
from lexistream.operators.stores import read_checks, upsert_checks
from lexistream.operators.topk import count_terms, rank_top, top_terms
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace

AS_OF = "2026-05-01T00:00:00+00:00"
RANGE_DAYS = 90


def _posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_events")


def _range(as_of: str, days: int) -> tuple[int, int]:
    hi = to_epoch_ms(as_of)
    return hi - days * MS_PER_DAY, hi


# ---------------------------------------------------------------- operators


def user_top_words(store: DataFrame, n: int = 10) -> DataFrame:
    """Each learner's ``n`` most-checked lemmas, all time."""
    return top_terms(store, "lemma", n, by=["user_id"]).select("user_id", "rank", "lemma", "n_checks")


def user_top_conjugations(store: DataFrame, n: int = 10) -> DataFrame:
    """Each learner's ``n`` most-checked conjugation summaries, base forms included."""
    return top_terms(store, "conjugation", n, by=["user_id"]).select(
        "user_id", "rank", "conjugation", conjugation_label(F.col("conjugation")).alias("label"), "n_checks"
    )


def popular_words(store: DataFrame, n: int = 10) -> DataFrame:
    """Global top ``n`` lemmas with the count as a double score (the fallback list)."""
    return top_terms(store, "lemma", n).select(
        "rank", "lemma", F.col("n_checks").cast("double").alias("score")
    )


def top_words(store: DataFrame, as_of: str, user_id: str | None = None, n: int = 50, days: int = RANGE_DAYS) -> DataFrame:
    lo, hi = _range(as_of, days)
    rows = for_user(in_range(store, lo, hi), user_id)
    return top_terms(rows, "lemma", n).select("rank", "lemma", "n_checks")


def top_conjugations(store: DataFrame, as_of: str, user_id: str | None = None, n: int = 20, days: int = RANGE_DAYS) -> DataFrame:
    lo, hi = _range(as_of, days)
    rows = has_field(for_user(in_range(store, lo, hi), user_id), "conjugation")
    return top_terms(rows, "conjugation", n).select("rank", "conjugation", "n_checks")


def pos_distribution(store: DataFrame, as_of: str, n: int = 15, days: int = RANGE_DAYS) -> DataFrame:
    """Top ``n`` English part-of-speech names; this panel ignores the user filter."""
    lo, hi = _range(as_of, days)
    return top_terms(in_range(store, lo, hi), "pos_en", n).select("rank", "pos_en", "n_checks")


def checks_over_time(
    store: DataFrame,
    as_of: str,
    user_id: str | None = None,
    interval_ms: int | None = None,
    days: int = RANGE_DAYS,
) -> DataFrame:
    """Checks per time bucket over the range, empty buckets as zero.

    Buckets start at multiples of the interval from the epoch (UTC).  The
    automatic interval is the smallest candidate giving at most 200 buckets.
    """
    lo, hi = _range(as_of, days)
    step = interval_ms or auto_interval_ms(hi - lo)
    rows = for_user(in_range(store, lo, hi), user_id)
    counts = rows.groupBy(F.floor(F.col("ts") / F.lit(step)).alias("b")).agg(F.count(F.lit(1)).alias("n_checks"))
    spark = store.sparkSession
    spine = spark.range(lo // step, hi // step + 1).withColumnRenamed("id", "b")
    return spine.join(counts, "b", "left").select(
        event_time(F.col("b") * F.lit(step)).alias("bucket_start"),
        F.coalesce(F.col("n_checks"), F.lit(0)).cast("long").alias("n_checks"),
    )


def daily_checks(store: DataFrame, as_of: str, days: int = RANGE_DAYS) -> DataFrame:
    """Checks per UTC day over the range, every day kept (zero when empty)."""
    lo, hi = _range(as_of, days)
    counts = (
        in_range(store, lo, hi)
        .groupBy(F.floor(F.col("ts") / F.lit(MS_PER_DAY)).alias("d"))
        .agg(F.count(F.lit(1)).alias("n_checks"))
    )
    spine = store.sparkSession.range(lo // MS_PER_DAY, hi // MS_PER_DAY + 1).withColumnRenamed("id", "d")
    return spine.join(counts, "d", "left").select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        F.coalesce(F.col("n_checks"), F.lit(0)).cast("long").alias("n_checks"),
    )


def total_checks(store: DataFrame, as_of: str, days: int = RANGE_DAYS) -> DataFrame:
    """Total checks in the range: equals the sum of the daily buckets."""
    lo, hi = _range(as_of, days)
    return in_range(store, lo, hi).agg(F.count(F.lit(1)).alias("n_checks"))


def list_users(posted: DataFrame) -> DataFrame:
    """Every learner id with its number of distinct check ids; no limit."""
    return (
        checks(posted)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("n_checks"))
    )


def learner_stats(store: DataFrame, n: int = 10) -> DataFrame:
    """Per learner, top ``n`` lemmas (kind 'word') and conjugations (kind 'conjugation')."""
    words = count_terms(store, "lemma", ["user_id"]).select(
        "user_id", F.lit("word").alias("kind"), F.col("lemma").alias("term"), "n_checks"
    )
    conj = count_terms(store, "conjugation", ["user_id"]).select(
        "user_id", F.lit("conjugation").alias("kind"), F.col("conjugation").alias("term"), "n_checks"
    )
    ranked = rank_top(words.unionByName(conj), "term", n, by=["user_id", "kind"])
    label = F.when(F.col("kind") == "conjugation", conjugation_label(F.col("term"))).otherwise(F.col("term"))
    return ranked.select("user_id", "kind", "rank", "term", label.alias("label"), "n_checks")


def relooked_words(store: DataFrame) -> DataFrame:
    """Lemmas each learner looked up on more than one UTC day: words they keep forgetting.

    One partial aggregate per (learner, lemma), so a hot learner or lemma is
    reduced before the shuffle.
    """
    rows = store.where(F.col("user_id").isNotNull() & F.col("lemma").isNotNull() & F.col("ts").isNotNull())
    per_word = rows.groupBy("user_id", "lemma").agg(
        F.count_distinct(utc_day_of_millis(F.col("ts"))).alias("n_days"),
        F.count(F.lit(1)).alias("n_checks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_word.where(F.col("n_days") >= 2).select(
        "user_id", "lemma", "n_days", "n_checks",
        event_time(F.col("first_ts")).alias("first_check"), event_time(F.col("last_ts")).alias("last_check"),
    )


def vocabulary_growth(store: DataFrame) -> DataFrame:
    """New lemmas per learner per week: lemmas checked for the first time that week.

    Weeks start on Monday (UTC); the first check of each (learner, lemma) is
    a partial aggregate, then those firsts are counted per week.
    """
    rows = store.where(F.col("user_id").isNotNull() & F.col("lemma").isNotNull() & F.col("ts").isNotNull())
    firsts = rows.groupBy("user_id", "lemma").agg(F.min("ts").alias("first_ts"))
    day = utc_day_of_millis(F.col("first_ts"))
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)  # dayofweek is 1 on Sunday, 2 on Monday
    return firsts.groupBy("user_id", week.alias("week_start")).agg(F.count(F.lit(1)).alias("new_lemmas"))


# ---------------------------------------------------------------- jobs


def user_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's 10 most-checked lemmas over all time, from the check store."""
    return user_top_words(check_store(_posted(spark, data_dir), ["user_id", "lemma"]))


def user_top_conjugations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's 10 most-checked conjugation summaries, base forms relabelled."""
    return user_top_conjugations(check_store(_posted(spark, data_dir), ["user_id", "conjugation"]))


def popular_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global top 10 checked lemmas, all time, scored by count."""
    return popular_words(check_store(_posted(spark, data_dir), ["lemma"]))


def top_words_90d_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF, user_id: str | None = None) -> DataFrame:
    """Dashboard panel: top 50 lemmas in the 90 days ending at ``as_of``."""
    return top_words(check_store(_posted(spark, data_dir), ["user_id", "lemma", "ts"]), as_of, user_id)


def top_conjugations_90d_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF, user_id: str | None = None) -> DataFrame:
    """Dashboard panel: top 20 conjugation summaries in the 90-day range."""
    return top_conjugations(check_store(_posted(spark, data_dir), ["user_id", "conjugation", "ts"]), as_of, user_id)


def pos_distribution_90d_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard panel: checks over the 15 most frequent English part-of-speech names."""
    return pos_distribution(check_store(_posted(spark, data_dir), ["pos_en", "ts"]), as_of)


def checks_over_time_12h_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard panel: checks per automatic (12-hour for 90 days) bucket, zeros kept."""
    return checks_over_time(check_store(_posted(spark, data_dir), ["user_id", "ts"]), as_of)


def daily_checks_90d_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard panel: checks per UTC day over the 90-day range, zeros kept."""
    return daily_checks(check_store(_posted(spark, data_dir), ["ts"]), as_of)


def total_checks_90d_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard panel: total checks in the 90-day range."""
    return total_checks(check_store(_posted(spark, data_dir), ["ts"]), as_of)


def list_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner id for the dashboard's user filter."""
    return list_users(_posted(spark, data_dir))


def relooked_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner, lemmas looked up again on a later day, with days, checks, first and last."""
    return relooked_words(check_store(_posted(spark, data_dir), ["user_id", "lemma", "ts"]))


def vocabulary_growth_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and Monday-start UTC week, the number of lemmas checked for the first time."""
    return vocabulary_growth(check_store(_posted(spark, data_dir), ["user_id", "lemma", "ts"]))


def check_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed check store as a table and read its current rows."""
    store = f"{new_workspace(spark, 'check_store')}/checks"
    upsert_checks(_posted(spark, data_dir), store, batch_id=0)
    return store_output(read_checks(spark, store))


def learner_stats_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-learner panel: top 10 lemmas and top 10 conjugations in one result."""
    return learner_stats(check_store(_posted(spark, data_dir), ["user_id", "lemma", "conjugation"]))


def word_checks_dashboard(store: DataFrame, as_of: str = AS_OF, user_id: str | None = None) -> DataFrame:
    """All dashboard panels over one check store, as one long result.

    Rows are ``(panel, position, key, n_checks)``; each panel scans the
    store, so pass a materialised store rather than a lazy one.
    """
    def shape(df: DataFrame, panel: str, order: str, key) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            F.col(order).cast("string").alias("position"),
            key.cast("string").alias("key"),
            F.col("n_checks").cast("long").alias("n_checks"),
        )

    parts = [
        shape(top_words(store, as_of, user_id), "top_words", "rank", F.col("lemma")),
        shape(top_conjugations(store, as_of, user_id), "top_conjugations", "rank", F.col("conjugation")),
        shape(pos_distribution(store, as_of), "pos_distribution", "rank", F.col("pos_en")),
        shape(checks_over_time(store, as_of, user_id), "checks_over_time", "bucket_start", F.lit(None)),
        shape(daily_checks(store, as_of), "daily_checks", "day", F.lit(None)),
        shape(total_checks(store, as_of).withColumn("p", F.lit(1)), "total_checks", "p", F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def word_checks_dashboard_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Refresh every dashboard panel for the 90 days ending at ``as_of``.

    The check store is written once to the job's workspace, partitioned by
    UTC day, and every panel reads only the days of its range from that
    copy, so the keyed aggregate over the whole log runs once instead of
    once per panel and old days are never scanned again.
    """
    path = f"{new_workspace(spark, 'word_checks_dashboard')}/store"
    write_day_partitioned(check_store(_posted(spark, data_dir), ["user_id", "lemma", "conjugation", "pos_en", "ts"]), path)
    lo, hi = _range(as_of, RANGE_DAYS)
    return word_checks_dashboard(read_days(spark, path, lo, hi), as_of)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

# The check store in SQL: latest copy per check id.
CHECK_STORE_SQL = """
WITH store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
    FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL) WHERE rn = 1)
"""

CHECK_STORE_TABLE_SQL = CHECK_STORE_SQL + """
SELECT id, sentence_id, user_id, lemma, surface, pos, pos_en, cform, conjugation, reading, url,
       make_timestamp(ts * 1000) AS event_time
FROM store
"""

USER_TOP_WORDS_SQL = CHECK_STORE_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, lemma, n_checks FROM (
  SELECT user_id, lemma, n_checks,
         row_number() OVER (PARTITION BY user_id ORDER BY n_checks DESC, lemma ASC) AS rank
  FROM (SELECT user_id, lemma, count(*) AS n_checks FROM store
        WHERE user_id IS NOT NULL AND lemma IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

USER_TOP_CONJUGATIONS_SQL = CHECK_STORE_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, conjugation,
       CASE WHEN conjugation = '' THEN 'base form (no conjugation)' ELSE conjugation END AS label,
       n_checks FROM (
  SELECT user_id, conjugation, n_checks,
         row_number() OVER (PARTITION BY user_id ORDER BY n_checks DESC, conjugation ASC) AS rank
  FROM (SELECT user_id, conjugation, count(*) AS n_checks FROM store
        WHERE user_id IS NOT NULL AND conjugation IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

POPULAR_WORDS_SQL = CHECK_STORE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, lemma ASC) AS INTEGER) AS rank, lemma,
       CAST(n AS DOUBLE) AS score
FROM (SELECT lemma, count(*) AS n FROM store WHERE lemma IS NOT NULL GROUP BY lemma)
QUALIFY rank <= 10
"""

# 2026-05-01 00:00 UTC and the 90 days (7,776,000,000 ms) before it, in epoch milliseconds.
RANGE_SQL = "ts BETWEEN 1777593600000 - 7776000000 AND 1777593600000"

TOP_WORDS_90D_SQL = CHECK_STORE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY n_checks DESC, lemma ASC) AS INTEGER) AS rank, lemma, n_checks
FROM (SELECT lemma, count(*) AS n_checks FROM store WHERE lemma IS NOT NULL AND {RANGE_SQL} GROUP BY lemma)
QUALIFY rank <= 50
"""

TOP_CONJUGATIONS_90D_SQL = CHECK_STORE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY n_checks DESC, conjugation ASC) AS INTEGER) AS rank, conjugation, n_checks
FROM (SELECT conjugation, count(*) AS n_checks FROM store
      WHERE conjugation IS NOT NULL AND {RANGE_SQL} GROUP BY conjugation)
QUALIFY rank <= 20
"""

POS_DISTRIBUTION_90D_SQL = CHECK_STORE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY n_checks DESC, pos_en ASC) AS INTEGER) AS rank, pos_en, n_checks
FROM (SELECT pos_en, count(*) AS n_checks FROM store WHERE pos_en IS NOT NULL AND {RANGE_SQL} GROUP BY pos_en)
QUALIFY rank <= 15
"""

CHECKS_OVER_TIME_12H_SQL = CHECK_STORE_SQL + f"""
, spine AS (SELECT b FROM range((1777593600000 - 7776000000) // 43200000, 1777593600000 // 43200000 + 1) t(b)),
counts AS (SELECT ts // 43200000 AS b, count(*) AS n FROM store WHERE {RANGE_SQL} GROUP BY 1)
SELECT make_timestamp(spine.b * 43200000 * 1000) AS bucket_start, CAST(coalesce(n, 0) AS BIGINT) AS n_checks
FROM spine LEFT JOIN counts USING (b)
"""

DAILY_CHECKS_90D_SQL = CHECK_STORE_SQL + f"""
, spine AS (SELECT d FROM range((1777593600000 - 7776000000) // 86400000, 1777593600000 // 86400000 + 1) t(d)),
counts AS (SELECT ts // 86400000 AS d, count(*) AS n FROM store WHERE {RANGE_SQL} GROUP BY 1)
SELECT CAST(DATE '1970-01-01' + CAST(spine.d AS INTEGER) AS DATE) AS day, CAST(coalesce(n, 0) AS BIGINT) AS n_checks
FROM spine LEFT JOIN counts USING (d)
"""

TOTAL_CHECKS_90D_SQL = CHECK_STORE_SQL + f"""
SELECT count(*) AS n_checks FROM store WHERE {RANGE_SQL}
"""

LIST_USERS_SQL = """
SELECT user_id, count(DISTINCT id) AS n_checks FROM posted_events
WHERE event_type = 'word_check' AND user_id IS NOT NULL GROUP BY user_id
"""

LEARNER_STATS_PANEL_SQL = CHECK_STORE_SQL + """
, counts AS (
  SELECT user_id, 'word' AS kind, lemma AS term, count(*) AS n_checks FROM store
  WHERE user_id IS NOT NULL AND lemma IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT user_id, 'conjugation' AS kind, conjugation AS term, count(*) AS n_checks FROM store
  WHERE user_id IS NOT NULL AND conjugation IS NOT NULL GROUP BY ALL)
SELECT user_id, kind, CAST(rank AS INTEGER) AS rank, term,
       CASE WHEN kind = 'conjugation' AND term = '' THEN 'base form (no conjugation)' ELSE term END AS label,
       n_checks
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, kind ORDER BY n_checks DESC, term ASC) AS rank FROM counts)
WHERE rank <= 10
"""

RELOOKED_WORDS_SQL = CHECK_STORE_SQL + """
SELECT user_id, lemma, count(DISTINCT ts // 86400000) AS n_days, count(*) AS n_checks,
       make_timestamp(min(ts) * 1000) AS first_check, make_timestamp(max(ts) * 1000) AS last_check
FROM store WHERE user_id IS NOT NULL AND lemma IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, lemma HAVING count(DISTINCT ts // 86400000) >= 2
"""

VOCABULARY_GROWTH_WEEKLY_SQL = CHECK_STORE_SQL + """
, firsts AS (
  SELECT user_id, lemma, min(ts) AS first_ts FROM store
  WHERE user_id IS NOT NULL AND lemma IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(date_trunc('week', CAST(make_timestamp(first_ts * 1000) AS DATE)) AS DATE) AS week_start,
       count(*) AS new_lemmas
FROM firsts GROUP BY ALL
"""
