"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on everything that the
stage before it kept.  All but the last return documents again, with the same
columns.

The first stage sees to it that every ``doc_id`` occurs once, which the others
rely on.  Of rows with the same ``doc_id`` it takes the one with the longest text.
Rows without a ``doc_id`` take no part, as nothing could tell where their tokens
come from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.near_duplicates import near_duplicates
from barworks.llm.packing import pack_documents
from barworks.llm.queries import vocabulary
from barworks.llm.repeated_passages import remove_repeated_passages
from barworks.llm.rule_ensemble import score_quality
from barworks.llm.secrets import mask_secrets, secret_places
from barworks.llm.storage import read_corpus, store
from barworks.session import checkpoint_dir


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """Drop rows without a ``doc_id``, and all but the longest text of each other one."""
    docs = docs.where("doc_id IS NOT NULL")
    # Stored, as it is mostly empty: the texts are then not shuffled for it.
    repeated = store(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    row = F.struct(F.length("text").alias("length"), F.struct(*docs.columns).alias("row"))
    longest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("longest"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(longest.select("longest.row.*"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, and repeated or missing ids."""
    docs = _one_row_per_id(docs)
    scored = score_quality(docs, read_corpus(spark, base_dir, "labels"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the passages that an earlier document holds.

    A secret that reaches into such a passage goes as a whole, as the next stage
    could not recognise what would be left of it.
    """
    left = remove_repeated_passages(docs, undivided=secret_places).select("doc_id", F.col("kept_text").alias("text"))
    return _with_lengths(docs.drop("text").join(left, "doc_id").select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a mask in the place of every secret."""
    return _with_lengths(mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each of them returns."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
