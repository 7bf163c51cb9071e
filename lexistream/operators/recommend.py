"""Recommendations: implicit-feedback matrix, id dictionaries, ALS and the stores.

The model is the implicit-feedback ALS of Hu, Koren and Volinsky,
"Collaborative Filtering for Implicit Feedback Datasets" (ICDM 2008), as
MLlib implements it: check counts are confidences, factors are non-negative
and the seed is fixed so a rerun gives the same factors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexistream.operators.checks import valid_interactions
from lexistream.operators.gate import checks
from lexistream.operators.keyed import latest_by_key
from lexistream.sources.workspace import checkpoint_root

RANK = 16
REG = 0.1
ALPHA = 1.0
MAX_ITER = 10
SEED = 42
TOP_N = 10
LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def interaction_counts(check_rows: DataFrame) -> DataFrame:
    """Check count per (user_id, lemma); NULL user or lemma is left out, '' kept."""
    return valid_interactions(check_rows).groupBy("user_id", "lemma").agg(F.count(F.lit(1)).alias("checks"))


def raw_interactions(posted: DataFrame) -> DataFrame:
    """Training matrix from the raw check log: every delivered copy counts."""
    return interaction_counts(checks(posted))


def frequency_codes(counts: DataFrame, value: str, count: str, code: str = "code") -> DataFrame:
    """Gap-free codes 0.. in (count desc, value asc) order without a single-task window.

    The rows are range-sorted across partitions; each row's code is the
    number of rows in earlier partitions plus its position in its own.  The
    per-partition sizes are one row per partition, so broadcasting them is
    bounded by the partition count.  The sorted rows are checkpointed so the
    sizes and the codes come from the same sort.
    """
    checkpoint_root(counts.sparkSession)
    ordered = counts.orderBy(F.col(count).desc(), F.col(value).asc())
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    return tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").select(
        *counts.columns, (F.col("_off") + local).cast("int").alias(code)
    )


def encode_ids(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dictionaries for users and lemmas by number of distinct pairs, and the coded pairs.

    Returns ``(coded_pairs, users, lemmas)``; ``users`` and ``lemmas`` have
    ``value, code, n_pairs``.
    """
    distinct_pairs = pairs.select("user_id", "lemma").distinct()
    users = frequency_codes(
        distinct_pairs.groupBy(F.col("user_id").alias("value")).agg(F.count(F.lit(1)).alias("n_pairs")), "value", "n_pairs"
    )
    lemmas = frequency_codes(
        distinct_pairs.groupBy(F.col("lemma").alias("value")).agg(F.count(F.lit(1)).alias("n_pairs")), "value", "n_pairs"
    )
    coded = (
        pairs.join(users.select(F.col("value").alias("user_id"), F.col("code").alias("user")), "user_id")
        .join(lemmas.select(F.col("value").alias("lemma"), F.col("code").alias("item")), "lemma")
    )
    return coded, users, lemmas


def fit_recommender(coded: DataFrame, rank: int = RANK, reg: float = REG, alpha: float = ALPHA, max_iter: int = MAX_ITER, seed: int = SEED) -> ALSModel:
    """Fit implicit-feedback ALS on coded ``(user, item, checks)`` rows."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        nonnegative=True,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="checks",
        coldStartStrategy="drop",
    )
    return als.fit(coded.select("user", "item", F.col("checks").cast("float").alias("checks")))


def factor_table(model: ALSModel, users: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Factor vectors labelled with their learner or lemma: ``kind, value, features``."""
    u = model.userFactors.join(users.select(F.col("code").alias("id"), "value"), "id").select(
        F.lit("user").alias("kind"), "value", "features"
    )
    i = model.itemFactors.join(lemmas.select(F.col("code").alias("id"), "value"), "id").select(
        F.lit("lemma").alias("kind"), "value", "features"
    )
    return u.unionByName(i)


def sort_recs(recs: Column) -> Column:
    """Order a recommendation list by score descending, then lemma ascending (NULLs last)."""

    def cmp(a, b):
        return (
            F.when(a["score"].isNull() & b["score"].isNotNull(), 1)
            .when(a["score"].isNotNull() & b["score"].isNull(), -1)
            .when(a["score"] > b["score"], -1)
            .when(a["score"] < b["score"], 1)
            .when(a["lemma"].isNull() & b["lemma"].isNotNull(), 1)
            .when(a["lemma"].isNotNull() & b["lemma"].isNull(), -1)
            .when(a["lemma"] < b["lemma"], -1)
            .when(a["lemma"] > b["lemma"], 1)
            .otherwise(0)
        )

    return F.array_sort(recs, cmp)


def _decode_recs(recs: DataFrame, users: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Flatten ``(user, recommendations)`` into decoded ``(user_id, lemma, score)`` rows."""
    flat = recs.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating")
    return (
        flat.join(users.select(F.col("code").alias("user"), F.col("value").alias("user_id")), "user")
        .join(lemmas.select(F.col("code").alias("item"), F.col("value").alias("lemma")), "item")
        .select("user_id", "lemma", F.col("rating").cast("float").alias("score"))
    )


def rank_recs(flat: DataFrame, n: int = TOP_N) -> DataFrame:
    """Keep each learner's top ``n`` by score descending, then lemma ascending, ranked 1..n."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("lemma").asc())
    return flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("user_id", "rank", "lemma", "score")


def recommend(model: ALSModel, coded: DataFrame, users: DataFrame, lemmas: DataFrame, n: int = TOP_N, exclude_seen: bool = False, light_seen: int = 50) -> DataFrame:
    """Top ``n`` lemmas per learner by factor dot product, flattened with rank.

    With ``exclude_seen`` the learner's checked lemmas are removed before the
    cut.  That stays exact without fetching every score: a learner who has
    seen ``s`` lemmas needs at most ``n + s`` candidates.  Learners are put in
    tiers by ``s`` (at most ``light_seen``, then powers of two above it) and
    each tier is scored at the depth its largest ``s`` needs, so a learner's
    candidates stay within about twice ``n + s`` - linear in its own history -
    and no learner is ever scored against every lemma on another's account.
    """
    if not exclude_seen:
        return rank_recs(_decode_recs(model.recommendForAllUsers(n), users, lemmas), n)
    seen = coded.select("user", "item").distinct()
    per_user = seen.groupBy("user").agg(F.count(F.lit(1)).alias("s"))
    tier = F.when(F.col("s") <= light_seen, F.lit(light_seen)).otherwise(
        F.pow(F.lit(2), F.ceil(F.log2(F.col("s")))).cast("long")
    )
    tiered = per_user.withColumn("tier", tier).persist()
    tiers = sorted(r["tier"] for r in tiered.select("tier").distinct().collect())  # a few dozen values at most
    if not tiers:
        return rank_recs(_decode_recs(model.recommendForAllUsers(n).limit(0), users, lemmas), n)
    n_items = lemmas.count()
    parts = [
        model.recommendForUserSubset(tiered.where(F.col("tier") == t).select("user"), int(min(n + t, n_items)))
        for t in tiers
    ]
    cands = parts[0]
    for p in parts[1:]:
        cands = cands.unionByName(p)
    flat = cands.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating")
    unseen = flat.join(seen, ["user", "item"], "left_anti")
    decoded = (
        unseen.join(users.select(F.col("code").alias("user"), F.col("value").alias("user_id")), "user")
        .join(lemmas.select(F.col("code").alias("item"), F.col("value").alias("lemma")), "item")
        .select("user_id", "lemma", F.col("rating").cast("float").alias("score"))
    )
    return rank_recs(decoded, n)


def recommend_to(model: ALSModel, chosen: DataFrame, users: DataFrame, lemmas: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` lemmas of the learners whose ``code`` is in ``chosen``, seen ones kept."""
    return rank_recs(_decode_recs(model.recommendForUserSubset(chosen.select(F.col("code").alias("user")), n), users, lemmas), n)


def collect_recommendations(flat: DataFrame) -> DataFrame:
    """One ordered list per learner from flat ``(user_id, lemma, score)`` rows."""
    lists = flat.groupBy("user_id").agg(F.collect_list(F.struct("lemma", "score")).alias("recs"))
    return lists.select("user_id", sort_recs(F.col("recs")).alias("recs"), F.size("recs").cast("int").alias("n"))


def latest_lists(history: DataFrame) -> DataFrame:
    """The store's current list per learner: latest write wins, absent learners keep theirs."""
    latest = latest_by_key(history, "user_id", order=["written_at", "write_seq"], columns=["recs", "written_at", "write_seq"])
    return latest.select(
        "user_id",
        F.when(F.col("recs").isNotNull(), sort_recs(F.col("recs"))).alias("recs"),
        F.when(F.col("recs").isNull(), 0).otherwise(F.size("recs")).cast("int").alias("n_recs"),
        "written_at",
    )
