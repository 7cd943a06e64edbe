"""Measures and verdicts against plain Python."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import quality

from .rows import SCHEMA, documents, odd_texts, prose


def plain_measures(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures(spark):
    texts = odd_texts() + ["a b c d e f a b c d e f a", "a a a a a a a", "x\ny\nx\n\n\nx \n", "#a * <b>|", prose(30) + " " + prose(30),
                           "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 1 2 3 4 5"]
    docs = documents(spark, texts).withColumn("stratum", F.lit("clash")).withColumn("m", F.lit(1))
    rows = quality.measure_documents(docs).orderBy("doc_id").collect()
    assert [tuple(r.m)[:5] for r in rows] == [plain_measures(text) for text in texts]


def test_binomial(spark):
    cases = [(0, 10), (3, 400), (9, 1000), (0, 100_000), (10, 1000), (40, 10), (0, 0)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.chance_of_at_most(F.col("k"), F.col("n"), 0.01))
    for k, n, found in rows.collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n / 100 else 1
        assert math.isclose(found, exact, rel_tol=1e-9, abs_tol=1e-200)


def text_of(i: int) -> str:
    """Every tenth text is bad."""
    return prose(20, i) if i % 10 else "*** ".join(prose(20, i).split(" "))


def test_cutoffs_are_proven_per_language(spark):
    rows = [(i, text_of(i), "en" if i < 3000 else "fr", None, None) for i in range(3100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).when(F.col("doc_id") % 10 != 5, 1).alias("quality"))
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    # French has too few labelled documents to prove any cutoff, so nothing is rejected there.
    assert ids == {i for i in range(3100) if i % 10 or i >= 3000}


def test_a_few_hundred_labels_prove_a_cutoff(spark):
    docs = spark.createDataFrame([(i, text_of(i), "en" if i < 300 else "fr", None, None) for i in range(600)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    assert {r.doc_id for r in quality.good_documents(docs, labels).select("doc_id").collect()} == {i for i in range(600) if i % 10}


def test_copies_are_no_further_evidence(spark):
    """Forty good documents prove nothing, however often they are repeated."""
    rows = [(i, text_of(i % 44), "en", None, None) for i in range(440)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 44 % 10 > 0).cast("int").alias("quality"))
    assert quality.good_documents(docs, labels).count() == 440


def test_null_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, prose(20), None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(None, None), (1, None)], "doc_id long, quality int")
    assert [r.doc_id for r in quality.good_documents(docs, labels).collect()] == [1]
    assert quality.good_documents(docs.limit(0), labels.limit(0)).count() == 0
