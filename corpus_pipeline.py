"""Turn raw documents into clean token ids, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept.  ``run`` writes every stage's result as Parquet under the shared
checkpoint folder and reads it again, so a lost executor never costs more than
the stage at work.

    keep_good_documents      drop documents that the quality model rejects
    drop_repeated_passages   cut passages that an earlier document has; drop documents that have nothing left
    keep_one_of_each_group   of near-duplicate documents, keep the one with the smallest id
    drop_leaked_documents    drop documents that hold benchmark items
    encode_documents         SentencePiece ids, and the text decoded from them

Null and empty texts pass every stage; so do documents without an id, which
can't be told apart in the last two joins.  Further columns are kept whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm import decontaminate, line_dedup, piece_codec, quality, similarity_join
from lexistream.llm.tables import load, stored, with_small


def _packed(docs: DataFrame) -> DataFrame:
    """Key, text, and all other columns in one, where no operator's columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("other_columns"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(F.col("text") if c == "text" else F.col("other_columns")[c].alias(c) for c in columns))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return with_small(docs, stored(ids.where("doc_id is not null").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality.fit(quality.training_rows(docs, load(spark, data_dir, "labels")))
    scored = quality.score_documents(_packed(docs), model)
    return _unpacked(scored.where((F.col("score") >= quality.THRESHOLD) | (F.coalesce("text", F.lit("")) == "")), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    # Stored first: the filter and the new length would otherwise put each text together once more.
    cut = stored(line_dedup.remove_repeated_lines(_packed(docs)), "passages")
    left = _unpacked(cut.where("n_removed = 0 or trim(text) != ''"), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = similarity_join.near_duplicates(docs)
    return _without(docs, groups.where("component_id != doc_id").select("doc_id"))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(docs, decontaminate.find_leaks(docs, load(spark, data_dir, "benchmark")).select("doc_id"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return piece_codec.encode_decode(docs, piece_codec.default_model(), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("sentencepiece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
