"""Judge the recommender on later checks, and keep its lists current between trainings."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.functions.time import to_epoch_ms
from lexistream.operators.checks import check_store, valid_interactions
from lexistream.operators.gate import checks
from lexistream.operators.recommend import (
    ALPHA,
    RANK,
    REG,
    TOP_N,
    collect_recommendations,
    encode_ids,
    fit_recommender,
    frequency_codes,
    interaction_counts,
    recommend,
    recommend_to,
)
from lexistream.operators.topk import top_terms
from lexistream.plans.recommendations import load_model, replace_learners, retrain, upsert_recommendations
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace

# ---------------------------------------------------------------- backtest

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
_BACKTEST = "user_id string, n_relevant long, recommended array<string>, model_hits int, popular_hits int"


def backtest(posted: DataFrame, cutoff: datetime = CUTOFF, n: int = TOP_N) -> DataFrame:
    """How many lemmas that learners check from ``cutoff`` on are among the ``n`` that earlier checks suggest.

    One row for each learner with checks on both sides.  The model is fitted to
    the earlier checks alone and not saved; the popular lemmas are those with the
    most stored checks before the cutoff.
    """
    spark, at = posted.sparkSession, F.lit(to_epoch_ms(cutoff))
    valid = valid_interactions(checks(posted)).where("ts is not null").select("user_id", "lemma", "ts")
    pairs = interaction_counts(valid.where(F.col("ts") < at))
    if pairs.isEmpty():
        return spark.createDataFrame([], _BACKTEST)
    relevant = valid.where(F.col("ts") >= at).select("user_id", "lemma").distinct()
    popular = top_terms(check_store(posted, ["lemma", "ts"]).where(F.col("ts") < at), "lemma", n).select("lemma").collect()
    per_learner = relevant.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_relevant"), F.count_if(F.col("lemma").isin([r["lemma"] for r in popular])).cast("int").alias("popular_hits")
    )
    coded, users, lemmas = encode_ids(pairs)
    listed = recommend(fit_recommender(coded), coded, users, lemmas, n).join(per_learner.select("user_id"), "user_id", "left_semi")
    listed = listed.join(relevant.withColumn("hit", F.lit(1)), ["user_id", "lemma"], "left")
    lists = listed.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "lemma")))["lemma"].alias("recommended"), F.count("hit").cast("int").alias("model_hits")
    )
    return lists.join(per_learner, "user_id").select("user_id", "n_relevant", "recommended", "model_hits", "popular_hits")


def overall_hits(tested: DataFrame) -> DataFrame:
    """The backtest in one row: learners, relevant lemmas, and how many of them each kind of list has."""
    return tested.agg(F.count(F.lit(1)).alias("learners"), *(F.sum(c).alias(c) for c in ("n_relevant", "model_hits", "popular_hits")))


def evaluate_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommender; the overall hits are written beside the rows of the learners."""
    ws = new_workspace(spark, "evaluate_recommender")
    backtest(read_table(spark, data_dir, "posted_events")).write.parquet(f"{ws}/learners")
    tested = spark.read.schema(_BACKTEST).parquet(f"{ws}/learners")
    overall_hits(tested).write.parquet(f"{ws}/overall")
    return tested


# ---------------------------------------------------------------- lists between two trainings

TRAINED_UP_TO = datetime(2026, 4, 30, tzinfo=timezone.utc)
_PAIRS = [(i, j) for i in range(RANK) for j in range(i + 1)]


def nonnegative_solutions(a: np.ndarray, b: np.ndarray, sweeps: int = 1000, enough: float = 1e-7) -> np.ndarray:
    """The x >= 0 that minimises ``x a x / 2 - b x``, for many positive definite systems at once."""
    x = np.zeros_like(b)
    for _ in range(sweeps):
        before = x.copy()
        for k in range(b.shape[1]):
            x[:, k] = np.maximum(0, x[:, k] - (np.einsum("nj,nj->n", a[:, k], x) - b[:, k]) / a[:, k, k])
        if np.abs(x - before).max(initial=0) < enough:
            break
    return x


def learner_factors(counts: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Fit learners to given lemma factors, as one half-step of the training does: (user_id, features).

    ``counts`` has (user_id, lemma, checks), ``lemmas`` (lemma, features).  Each
    learner's equations are sums over their lemmas, added up before the shuffle,
    so a learner with very many checks is no larger row than any other.
    """
    y = [F.get("features", i).cast("double") for i in range(RANK)]
    total = lemmas.agg(*(F.sum(y[i] * y[j]) for i, j in _PAIRS)).first()
    weight = F.lit(ALPHA) * F.col("checks")
    sums = counts.join(lemmas, "lemma").groupBy("user_id").agg(
        F.array(*(F.sum(weight * y[i] * y[j]) for i, j in _PAIRS)).alias("a"), F.array(*(F.sum((weight + 1) * v) for v in y)).alias("b"), F.count(F.lit(1)).alias("n")
    )
    rows, columns = np.array(_PAIRS).T

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a = np.zeros((len(batch), RANK, RANK))
                a[:, rows, columns] = a[:, columns, rows] = np.array(batch["a"].tolist()) + np.array(list(total))
                a[:, range(RANK), range(RANK)] += REG * batch["n"].to_numpy()[:, None]
                found = nonnegative_solutions(a, np.array(batch["b"].tolist()))
                yield pd.DataFrame({"user_id": batch["user_id"], "features": [*found.astype(np.float32)]})

    return sums.mapInPandas(solve, "user_id string, features array<float>")


def refresh(spark: SparkSession, posted: DataFrame, since: datetime, store_path: str, model_path: str, ws: str) -> DataFrame:
    """Fit the learners with checks received from ``since`` on anew and publish their lists.

    The saved model's lemma factors stay as they are; learners new to it join
    it.  A new model version holds all learners.  Only the lists of the learners
    fitted here are written to the store.  Returns (user_id, rank, lemma, score).
    """
    model, users, lemmas = load_model(spark, model_path)
    known = lemmas.join(model.itemFactors, lemmas["code"] == F.col("id")).select(F.col("value").alias("lemma"), "features")
    valid = valid_interactions(checks(posted))
    active = valid.where(F.col("received_at") >= F.lit(since)).select("user_id").distinct()
    learner_factors(interaction_counts(valid.join(active, "user_id", "left_semi")), known).write.parquet(f"{ws}/factors")
    fitted = spark.read.parquet(f"{ws}/factors").withColumnRenamed("user_id", "value")
    new = frequency_codes(fitted.join(users, "value", "left_anti").select("value", F.lit(0).alias("n")), "value", "n")
    first = (users.agg(F.max("code")).first()[0] or 0) + 1
    users = users.select("value", "code").union(new.select("value", F.col("code") + first))
    fitted = fitted.join(users, "value").select("value", "code", "features")
    others = model.userFactors.join(fitted.select(F.col("code").alias("id")), "id", "left_anti")
    replace_learners(spark, model_path, others.union(fitted.select("code", "features")), users)
    model, users, lemmas = load_model(spark, model_path)
    recommend_to(model, fitted, users, lemmas, TOP_N).write.parquet(f"{ws}/lists")
    flat = spark.read.parquet(f"{ws}/lists")
    lists = collect_recommendations(flat).withColumns({"write_seq": F.lit(None).cast("long"), "written_at": F.current_timestamp()})
    upsert_recommendations(lists, store_path)
    return flat


def refresh_recommendations_job(spark: SparkSession, data_dir: str, trained_up_to: datetime = TRAINED_UP_TO) -> DataFrame:
    """Train on the checks received before a time, then refresh the learners with later ones from the saved model."""
    ws, posted = new_workspace(spark, "refresh_recommendations"), read_table(spark, data_dir, "posted_events")
    if retrain(spark, posted.where(F.col("received_at") < F.lit(trained_up_to)), f"{ws}/store", f"{ws}/model") is None:
        return spark.createDataFrame([], "user_id string, rank int, lemma string, score float")
    return refresh(spark, posted, trained_up_to, f"{ws}/store", f"{ws}/model", f"{ws}/refresh")
