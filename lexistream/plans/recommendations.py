"""Recommendation jobs: training matrices, the ALS fit, publishing and serving.

The retrain job counts checks per learner and lemma, fits implicit-feedback
ALS, publishes each learner's top 10 lemmas to the recommendation store and
saves the model with its id dictionaries.  Serving reads the store and falls
back to the global most-checked lemmas for learners without a stored list.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.functions.labels import score_label
from lexistream.functions.time import event_time
from lexistream.operators.checks import check_store, valid_interactions
from lexistream.operators.envelope import encode
from lexistream.operators.gate import checks
from lexistream.operators.keyed import latest_by_key
from lexistream.operators.recommend import (
    TOP_N,
    collect_recommendations,
    encode_ids,
    factor_table,
    fit_recommender,
    frequency_codes,
    interaction_counts,
    latest_lists,
    raw_interactions,
    recommend,
)
from lexistream.operators.topk import top_terms
from lexistream.sources.files import exists, folders, hadoop_path
from lexistream.sources.logs import write_log
from lexistream.sources.tables import REC_HISTORY, read_table
from lexistream.sources.workspace import new_workspace


REC_LIST = "array<struct<lemma:string,score:float>>"


def _posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_events")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_history")


def _fit(posted: DataFrame):
    pairs = raw_interactions(posted).persist()
    coded, users, lemmas = encode_ids(pairs)
    coded = coded.persist()
    model = fit_recommender(coded)
    return model, coded, users, lemmas


#: Written last into a saved model version; without it a version is ignored.
COMPLETE = "_COMPLETE"

# ---------------------------------------------------------------- operators


def upsert_recommendations(lists: DataFrame, store_path: str) -> None:
    """Append a run's lists to the store's change log; reading takes the latest per learner."""
    lists.select("write_seq", "written_at", "user_id", "recs").write.mode("append").parquet(store_path)


def read_recommendation_store(spark: SparkSession, store_path: str) -> DataFrame:
    return latest_lists(spark.read.schema(REC_HISTORY).parquet(store_path))


def serve(learners: DataFrame, stored: DataFrame, popular: list[tuple[str, float]]) -> DataFrame:
    """Each learner's stored list, else the popularity fallback (``source`` tells which).

    A stored row, even with an empty or NULL list, suppresses the fallback.
    The fallback is a top-``n`` list, so it travels as a small literal array.
    """
    known = stored.join(learners.select("user_id").distinct(), "user_id", "left_semi")
    entries = known.select("user_id", F.posexplode("recs").alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.lemma").alias("lemma"),
        F.col("r.score").cast("double").alias("score"),
        F.lit("model").alias("source"),
    )
    fallback_list = F.array(
        *[F.struct(F.lit(lemma).cast("string").alias("lemma"), F.lit(float(score)).alias("score")) for lemma, score in popular]
    ) if popular else F.array().cast("array<struct<lemma:string,score:double>>")
    missing = learners.join(stored.select("user_id"), "user_id", "left_anti")
    fallback = missing.select("user_id", F.posexplode(fallback_list).alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.lemma").alias("lemma"),
        F.col("r.score").alias("score"),
        F.lit("popular").alias("source"),
    )
    return entries.unionByName(fallback)


def drift(history: DataFrame) -> DataFrame:
    """Lemmas kept, added and dropped between each learner's two latest lists.

    The latest write is found by a partial aggregate, the one before it by a
    second aggregate over the rows older than it, so a learner with many
    writes never has them all in one task.
    """
    rows = history.where(F.col("user_id").isNotNull())
    newest = latest_by_key(rows, "user_id", order=["written_at", "write_seq"], columns=["recs", "written_at", "write_seq"])
    n = newest.select(
        "user_id", F.col("recs").alias("new_recs"), F.col("written_at").alias("new_written_at"), F.col("write_seq").alias("new_seq")
    )
    older = rows.join(n, "user_id").where(
        F.struct("written_at", "write_seq") < F.struct(F.col("new_written_at"), F.col("new_seq"))
    )
    prev = latest_by_key(older, "user_id", order=["written_at", "write_seq"], columns=["recs", "written_at"])
    both = prev.join(n, "user_id")
    new_l, old_l = _lemma_set("new_recs"), _lemma_set("recs")
    return both.select(
        "user_id",
        F.col("written_at").alias("old_written_at"),
        "new_written_at",
        F.size(F.array_intersect(new_l, old_l)).cast("int").alias("n_kept"),
        F.size(F.array_except(new_l, old_l)).cast("int").alias("n_added"),
        F.size(F.array_except(old_l, new_l)).cast("int").alias("n_dropped"),
    )


def _lemma_set(c: str):
    """Distinct lemmas of a list column; a NULL list is empty."""
    return F.array_distinct(F.transform(F.coalesce(F.col(c), F.array().cast(REC_LIST)), lambda r: r["lemma"]))


def flat_history(history: DataFrame) -> DataFrame:
    """Every element of every stored list with its write and 0-based position."""
    rows = history.where(F.col("recs").isNotNull())
    return rows.select("write_seq", "user_id", F.posexplode("recs").alias("pos", "r")).select(
        "write_seq", "user_id", F.col("pos").cast("int").alias("pos"), "r.lemma", "r.score"
    )


# ---------------------------------------------------------------- jobs


def interaction_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw check count per learner and lemma, redeliveries counted each time."""
    return raw_interactions(_posted(spark, data_dir))


def interaction_counts_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check count per learner and lemma from the deduplicated check store."""
    return interaction_counts(check_store(_posted(spark, data_dir), ["user_id", "lemma"]))


def encode_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes of learners and lemmas, most frequent in the pair table first."""
    pairs = valid_interactions(checks(_posted(spark, data_dir))).select("user_id", "lemma")
    _, users, lemmas = encode_ids(pairs)
    return users.select(F.lit("user").alias("kind"), "value", "code", "n_pairs").unionByName(
        lemmas.select(F.lit("lemma").alias("kind"), "value", "code", "n_pairs")
    )


def decode_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recommendation rows encoded to codes and decoded back to strings."""
    flat = flat_history(_history(spark, data_dir).where(F.col("user_id").isNotNull()))
    users = frequency_codes(flat.groupBy(F.col("user_id").alias("value")).agg(F.count(F.lit(1)).alias("n")), "value", "n")
    lemmas = frequency_codes(
        flat.where(F.col("lemma").isNotNull()).groupBy(F.col("lemma").alias("value")).agg(F.count(F.lit(1)).alias("n")), "value", "n"
    )
    coded = (
        flat.join(users.select(F.col("value").alias("user_id"), F.col("code").alias("u")), "user_id", "left")
        .join(lemmas.select(F.col("value").alias("lemma"), F.col("code").alias("l")), "lemma", "left")
        .select("write_seq", "pos", "u", "l", "score")
    )
    decoded = (
        coded.join(users.select(F.col("code").alias("u"), F.col("value").alias("user_id")), "u", "left")
        .join(lemmas.select(F.col("code").alias("l"), F.col("value").alias("lemma")), "l", "left")
    )
    return decoded.select("write_seq", "pos", "user_id", "lemma", "score")


def fit_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on raw check counts, save factors with their dictionaries, return the factors."""
    model, _, users, lemmas = _fit(_posted(spark, data_dir))
    ws = new_workspace(spark, "fit_recommender")
    saved = save_model(model, users, lemmas, f"{ws}/model")
    return spark.read.parquet(f"{saved}/factors")


def _new_version(path: str) -> str:
    return f"{path}/versions/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def _complete(spark: SparkSession, base: str) -> str:
    done, fs = hadoop_path(spark, f"{base}/{COMPLETE}")
    fs.create(done).close()
    return base


def save_model(model, users: DataFrame, lemmas: DataFrame, path: str) -> str:
    """Save a new model version with its learner and lemma dictionaries and labelled factors.

    Versions are folders under ``path/versions`` named by UTC time, so the
    newest one is the latest model; saving never deletes an earlier version.
    Returns the new version's folder.
    """
    base = _new_version(path)
    model.write().save(f"{base}/als")
    users.select("value", "code").write.parquet(f"{base}/users")
    lemmas.select("value", "code").write.parquet(f"{base}/lemmas")
    factor_table(model, users, lemmas).write.parquet(f"{base}/factors")
    return _complete(users.sparkSession, base)


def replace_learners(spark: SparkSession, path: str, factors: DataFrame, users: DataFrame) -> str:
    """Save a new version of the latest model with other learners: their ``(id, features)`` and ``(value, code)``.

    Lemma factors, lemma codes and settings are copied as they are.
    """
    latest, base = latest_model_version(spark, path), _new_version(path)
    for part in ("als/metadata", "als/itemFactors", "lemmas"):
        (source, source_fs), (target, target_fs) = hadoop_path(spark, f"{latest}/{part}"), hadoop_path(spark, f"{base}/{part}")
        target_fs.mkdirs(target.getParent())
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(source_fs, source, target_fs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    factors.select("id", "features").write.parquet(f"{base}/als/userFactors")
    users.select("value", "code").write.parquet(f"{base}/users")
    lemmas = spark.read.parquet(f"{base}/lemmas")
    factor_table(ALSModel.load(f"{base}/als"), spark.read.parquet(f"{base}/users"), lemmas).write.parquet(f"{base}/factors")
    return _complete(spark, base)


def erase_from_model(spark: SparkSession, path: str, user_id: str) -> None:
    """Save a new version of the latest model that doesn't hold the learner; earlier versions are left to expire."""
    found = load_model(spark, path)
    if found is not None:
        model, users, _ = found
        left = users.where(F.col("value") != user_id)
        replace_learners(spark, path, model.userFactors.join(left.select(F.col("code").alias("id")), "id", "left_semi"), left)


def latest_model_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely saved model version under ``path``, or ``None``."""
    names = [n for n in folders(spark, f"{path}/versions") if exists(spark, f"{path}/versions/{n}/{COMPLETE}")]
    return f"{path}/versions/{names[-1]}" if names else None


def load_model(spark: SparkSession, path: str):
    """The latest model with its dictionaries: ``(ALSModel, users, lemmas)``, or ``None``."""
    base = latest_model_version(spark, path)
    if base is None:
        return None
    return ALSModel.load(f"{base}/als"), spark.read.parquet(f"{base}/users"), spark.read.parquet(f"{base}/lemmas")


def recommend_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's 10 highest-scoring lemmas, seen lemmas kept."""
    model, coded, users, lemmas = _fit(_posted(spark, data_dir))
    return recommend(model, coded, users, lemmas, TOP_N)


def recommend_unseen_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's 10 highest-scoring lemmas they have not checked yet."""
    model, coded, users, lemmas = _fit(_posted(spark, data_dir))
    return recommend(model, coded, users, lemmas, TOP_N, exclude_seen=True)


def retrain(
    spark: SparkSession, posted: DataFrame, store_path: str, model_path: str, run_seq: int = 0, dedupe: bool = False
) -> DataFrame | None:
    """Full retrain: fit, publish each learner's top 10, save a new latest model version.

    Training counts every delivered copy of a check by default; with
    ``dedupe`` it counts the check store instead, so a redelivery counts once.
    Empty input writes nothing and leaves the previous model in place.
    Returns the published flat rows, or ``None`` when there was nothing to fit.
    """
    if dedupe:
        pairs = interaction_counts(check_store(posted, ["user_id", "lemma"])).persist()
    else:
        pairs = raw_interactions(posted).persist()
    if pairs.isEmpty():
        pairs.unpersist()
        return None
    coded, users, lemmas = encode_ids(pairs)
    coded = coded.persist()
    model = fit_recommender(coded)
    flat = recommend(model, coded, users, lemmas, TOP_N)
    published = f"{store_path}_runs/run={run_seq}-{uuid.uuid4().hex}"
    flat.write.parquet(published)
    flat = spark.read.parquet(published)
    lists = collect_recommendations(flat).select(
        F.lit(run_seq).cast("long").alias("write_seq"), F.current_timestamp().alias("written_at"), "user_id", "recs"
    )
    upsert_recommendations(lists, store_path)
    write_log(encode(lists, "user_id", ["user_id", "recs"]), f"{store_path}_log")
    save_model(model, users, lemmas, model_path)
    coded.unpersist()
    pairs.unpersist()
    return flat


def retrain_from_check_log(
    spark: SparkSession, log_path: str, store_path: str, model_path: str, run_seq: int = 0, dedupe: bool = False
) -> DataFrame | None:
    """Retrain from the collector's check log: a bounded scan of every retained message.

    Messages are decoded against the check body (malformed ones become NULL
    rows, which the training filter drops) and fed to ``retrain``.
    """
    from lexistream.operators.envelope import decode
    from lexistream.plans.ingest import CHECK_BODY
    from lexistream.sources.logs import read_log

    checks_from_log = decode(read_log(spark, log_path), CHECK_BODY, keep=("offset", "timestamp")).select(
        "*", F.col("offset").alias("post_seq"), F.col("timestamp").alias("received_at")
    )
    return retrain(spark, checks_from_log, store_path, model_path, run_seq, dedupe)


def recommender_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the whole check log and return the published top-10 rows."""
    ws = new_workspace(spark, "recommender_retrain")
    out = retrain(spark, _posted(spark, data_dir), f"{ws}/store", f"{ws}/model")
    if out is None:
        return spark.createDataFrame([], "user_id string, rank int, lemma string, score float")
    return out.select("user_id", "rank", "lemma", "score")


def collect_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored recommendation rows collected into one ordered list per learner."""
    flat = flat_history(_history(spark, data_dir).where(F.col("user_id").isNotNull()))
    return collect_recommendations(flat.select("user_id", "lemma", F.col("score").cast("float").alias("score")))


def recommendation_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored write into a keyed store and read the current list per learner."""
    ws = new_workspace(spark, "recommendation_store")
    upsert_recommendations(_history(spark, data_dir), f"{ws}/store")
    return read_recommendation_store(spark, f"{ws}/store")


def popular_list(posted: DataFrame, n: int = TOP_N) -> list[tuple[str, float]]:
    """The global top ``n`` lemmas of the check store with counts as scores (``n`` rows)."""
    top = top_terms(check_store(posted, ["lemma"]), "lemma", n).orderBy("rank")
    return [(r["lemma"], float(r["n_checks"])) for r in top.collect()]


def serve_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's served list: stored model list, else the popular fallback."""
    posted = _posted(spark, data_dir)
    learners = checks(posted).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    stored = latest_lists(_history(spark, data_dir))
    return serve(learners, stored, popular_list(posted))


def cold_start_learners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners with checks but no stored list, with their first check and check count."""
    rows = checks(_posted(spark, data_dir)).where(F.col("user_id").isNotNull())
    learners = rows.groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.count_distinct("id").alias("n_checks"))
    stored = _history(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return learners.join(stored, "user_id", "left_anti").select(
        "user_id", event_time(F.col("first_ts")).alias("first_check"), "n_checks"
    )


def recommendation_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, added and dropped lemmas between each learner's two latest lists."""
    return drift(_history(spark, data_dir))


def score_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every stored recommendation score."""
    flat = flat_history(_history(spark, data_dir))
    return flat.select("write_seq", "pos", "lemma", score_label(F.col("score")).alias("label"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

INTERACTION_COUNTS_SQL = """
SELECT user_id, lemma, count(*) AS checks FROM posted_events
WHERE event_type = 'word_check' AND user_id IS NOT NULL AND lemma IS NOT NULL GROUP BY ALL
"""

_STORE = """
WITH store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
                 FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL) WHERE rn = 1)
"""

INTERACTION_COUNTS_DEDUP_SQL = _STORE + """
SELECT user_id, lemma, count(*) AS checks FROM store WHERE user_id IS NOT NULL AND lemma IS NOT NULL GROUP BY ALL
"""

ENCODE_IDS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, lemma FROM posted_events
               WHERE event_type = 'word_check' AND user_id IS NOT NULL AND lemma IS NOT NULL),
u AS (SELECT user_id AS value, count(*) AS n_pairs FROM pairs GROUP BY 1),
l AS (SELECT lemma AS value, count(*) AS n_pairs FROM pairs GROUP BY 1)
SELECT 'user' AS kind, value, CAST(row_number() OVER (ORDER BY n_pairs DESC, value) - 1 AS INTEGER) AS code, n_pairs FROM u
UNION ALL
SELECT 'lemma' AS kind, value, CAST(row_number() OVER (ORDER BY n_pairs DESC, value) - 1 AS INTEGER) AS code, n_pairs FROM l
"""

_FLAT = """
WITH flat AS (
  SELECT write_seq, user_id, CAST(p.pos - 1 AS INTEGER) AS pos, recs[p.pos].lemma AS lemma, recs[p.pos].score AS score
  FROM rec_history, LATERAL (SELECT unnest(range(1, len(recs) + 1)) AS pos) p
  WHERE recs IS NOT NULL)
"""

DECODE_IDS_SQL = _FLAT + """
SELECT write_seq, pos, user_id, lemma, score FROM flat WHERE user_id IS NOT NULL
"""

COLLECT_RECOMMENDATIONS_SQL = _FLAT + """
SELECT user_id, list({'lemma': lemma, 'score': score} ORDER BY score DESC NULLS LAST, lemma ASC NULLS LAST) AS recs,
       CAST(count(*) AS INTEGER) AS n
FROM flat WHERE user_id IS NOT NULL GROUP BY user_id
"""

_LATEST_LISTS = """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, write_seq DESC) AS rn
                 FROM rec_history WHERE user_id IS NOT NULL) WHERE rn = 1)
"""

RECOMMENDATION_STORE_SQL = "WITH _ AS (SELECT 1)" + _LATEST_LISTS + """
, items AS (
  SELECT l.user_id, u.r, u.i FROM latest l, LATERAL (SELECT unnest(l.recs) AS r, unnest(range(len(l.recs))) AS i) u)
SELECT l.user_id,
       CASE WHEN l.recs IS NULL THEN NULL
            ELSE coalesce((SELECT list(r ORDER BY r.score DESC NULLS LAST, r.lemma ASC NULLS LAST) FROM items i WHERE i.user_id = l.user_id), []) END AS recs,
       CAST(coalesce(len(l.recs), 0) AS INTEGER) AS n_recs, make_timestamp(epoch_us(l.written_at)) AS written_at
FROM latest l
"""

SERVE_RECOMMENDATIONS_SQL = _STORE + _LATEST_LISTS + """
, learners AS (SELECT DISTINCT user_id FROM posted_events WHERE event_type = 'word_check' AND user_id IS NOT NULL),
popular AS (
  SELECT lemma, CAST(n AS DOUBLE) AS score, CAST(row_number() OVER (ORDER BY n DESC, lemma) AS INTEGER) AS rank
  FROM (SELECT lemma, count(*) AS n FROM store WHERE lemma IS NOT NULL GROUP BY lemma) QUALIFY rank <= 10),
model AS (
  SELECT l.user_id, CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY u.r.score DESC NULLS LAST, u.r.lemma) AS INTEGER) AS rank,
         u.r.lemma AS lemma, CAST(u.r.score AS DOUBLE) AS score, 'model' AS source
  FROM learners x JOIN latest l USING (user_id), LATERAL (SELECT unnest(l.recs) AS r) u)
SELECT * FROM model
UNION ALL
SELECT x.user_id, p.rank, p.lemma, p.score, 'popular' AS source
FROM learners x CROSS JOIN popular p WHERE x.user_id NOT IN (SELECT user_id FROM latest)
"""

COLD_START_LEARNERS_SQL = """
SELECT user_id, make_timestamp(min(ts) * 1000) AS first_check, count(DISTINCT id) AS n_checks
FROM posted_events WHERE event_type = 'word_check' AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM rec_history WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

RECOMMENDATION_DRIFT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, write_seq DESC) AS rn
  FROM rec_history WHERE user_id IS NOT NULL),
n AS (SELECT user_id, written_at, list_distinct(list_transform(coalesce(recs, []), lambda x: x.lemma)) AS l FROM r WHERE rn = 1),
o AS (SELECT user_id, written_at, list_distinct(list_transform(coalesce(recs, []), lambda x: x.lemma)) AS l FROM r WHERE rn = 2)
SELECT n.user_id, make_timestamp(epoch_us(o.written_at)) AS old_written_at, make_timestamp(epoch_us(n.written_at)) AS new_written_at,
       CAST(len(list_intersect(n.l, o.l)) AS INTEGER) AS n_kept,
       CAST(len(list_filter(n.l, lambda x: NOT list_contains(o.l, x))) AS INTEGER) AS n_added,
       CAST(len(list_filter(o.l, lambda x: NOT list_contains(n.l, x))) AS INTEGER) AS n_dropped
FROM n JOIN o USING (user_id)
"""

SCORE_LABELS_SQL = _FLAT + """
SELECT write_seq, pos, lemma,
       CASE WHEN CAST(score AS DOUBLE) = floor(CAST(score AS DOUBLE)) THEN CAST(CAST(score AS DOUBLE) AS BIGINT)::VARCHAR
            ELSE printf('%.2f', CAST(score AS DOUBLE)) END AS label
FROM flat
"""
