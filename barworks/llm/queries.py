"""Runnable corpus jobs taking ``(spark, base_dir)`` and returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.byte_pairs import round_trips
from barworks.llm.language_model import score_texts
from barworks.llm.near_duplicates import near_duplicates
from barworks.llm.neighbours import nearest_neighbours
from barworks.llm.packing import pack_documents
from barworks.llm.personal_data import find_personal_data
from barworks.llm.quality_rules import apply_quality_rules
from barworks.llm.repeated_passages import remove_repeated_passages
from barworks.llm.rule_ensemble import score_quality
from barworks.llm.secrets import find_secrets, span_digests
from barworks.llm.simhash import similar_fingerprints
from barworks.llm.storage import read_corpus


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one to keep of each."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents whose SimHash fingerprints nearly agree."""
    return similar_fingerprints(read_corpus(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    kept = remove_repeated_passages(read_corpus(spark, base_dir, "documents"))
    return kept.drop("kept_text")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned quality score of every document."""
    return score_quality(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))


def documents_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form statistics of every document and whether the quality rules keep it."""
    return apply_quality_rules(read_corpus(spark, base_dir, "documents"))


def vocabulary(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trips(spark: SparkSession, base_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trips(read_corpus(spark, base_dir, "documents"), vocabulary(tokenizer))


def training_sequences(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), vocabulary(tokenizer))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document, as counts, a digest and spans."""
    return span_digests(find_secrets(read_corpus(spark, base_dir, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document, as counts, a digest and spans."""
    found = find_personal_data(read_corpus(spark, base_dir, "documents"))
    return span_digests(found, ("email", "ip", "card", "phone"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    return nearest_neighbours(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document under a language model of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_corpus(spark, base_dir, "documents"), held_out)
