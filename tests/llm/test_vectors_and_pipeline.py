"""Vector search against exact distances, the automaton, and the corpus pipeline."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from barworks.llm.automaton import SuffixAutomaton
from barworks.llm.neighbours import nearest_neighbours


def test_neighbours_match_exact_distances(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1500, 24))
    vectors[700:900] = vectors[5]  # a large group of equal vectors
    rows = [(at, vector.tolist(), 1) for at, vector in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] + [1.0] * 23, 1), (5100, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert np.array_equal(distances[own["vec_id"]], own["score"])
        distances[query] = np.inf
        hits += len({*np.argsort(distances, kind="stable")[:10]} & {*own["vec_id"]})
    assert sorted(found["query_id"].unique()) == list(range(0, 1500, 100))
    assert hits >= 0.9 * 150
    few = nearest_neighbours(table.where("vec_id IN (0, 1, 2, 5001)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_automaton_finds_the_longest_known_runs():
    random = np.random.default_rng(4)
    known = [random.integers(0, 3, 40).tolist() for _ in range(4)]
    automaton = SuffixAutomaton()
    for sequence in known:
        automaton.add(sequence)
    text = random.integers(0, 4, 200).tolist()

    def occurs(run: list[int]) -> bool:
        return any(run == own[at : at + len(run)] for own in known for at in range(len(own)))

    for end, length in enumerate(automaton.matches(text), 1):
        longest = max(size for size in range(end + 1) if size == 0 or occurs(text[end - size : end]))
        assert length == longest


def test_pipeline_keeps_columns_until_documents_are_packed(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    packed = corpus_pipeline.run(spark, base)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    masked = corpus_pipeline.hide_secrets(spark, docs, base)
    assert masked.dtypes == docs.dtypes


def test_pipeline_takes_each_id_once_and_no_rows_without_one(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, base)
    some = good.orderBy("doc_id").limit(3)
    shorter = some.withColumn("text", F.expr("left(text, length(text) - 1)"))
    odd = docs.union(some).union(some).union(shorter).union(some.withColumn("doc_id", F.lit(None).cast("long")))
    kept = odd
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, base)
        assert kept.where("doc_id IS NULL").count() == 0
        assert kept.count() == kept.select("doc_id").distinct().count() > 0
    again = corpus_pipeline.keep_good_documents(spark, odd, base)
    assert sorted(map(str, again.collect())) == sorted(map(str, good.collect()))


def test_no_part_of_a_secret_survives_a_passage_cut_within_it(spark):
    # Made-up secrets; each passage that both texts share ends within one.
    lines = [f"{'AbCdEfGh' * 7}{at:08d}" for at in range(30)]
    key = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    talk = " ".join(f"word{at}" for at in range(20))
    texts = [
        "\n".join([talk, *key[:20]]),
        "\n".join([talk, *key, "stays"]),
        f"{talk} upper password: other1",
        f"more {talk} upper password: hunter22 stays",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = corpus_pipeline.hide_secrets(spark, corpus_pipeline.remove_repeats(spark, docs, ""), "")
    left = {row.doc_id: row.text for row in left.collect()}
    assert left[1] == "stays"
    assert left[3] == "more stays"


def test_pipeline_stages_take_odd_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(40)
    odd = docs.withColumn("text", F.expr("CASE doc_id % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE text END"))
    odd = odd.withColumns({"anchor": F.lit(1), "spans": F.lit("s"), "node": F.lit(2), "component_id": F.lit(3)})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), base).count() == 0
        found = stage(spark, odd, base)
        assert found.count() > 0
        if name != "packing":
            assert found.dtypes == odd.dtypes
