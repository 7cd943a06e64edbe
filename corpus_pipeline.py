"""Turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, data_dir) and works on what the one
before it kept. ``run`` writes every stage's rows as Parquet to the shared folder
and reads them back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, packing, quality, secrets, simhash
from shoplens.session import arrow_batches_of, folders_made, remove_made, write_and_read

#: Workers keep the ids of fewer words than when they only pack: the stages before have taken part of their memory.
MEMO_CHARS = 1_000_000


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return simhash.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted again."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), memo_chars=MEMO_CHARS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. Only the last one's rows stay in the shared folder."""
    docs, last = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    with arrow_batches_of(spark, "8m"):
        for name, stage in STAGES:
            with folders_made() as made:
                docs = write_and_read(stage(spark, docs, data_dir), name.replace(" ", "-"))
            *done, result = made
            remove_made(spark, last + done)
            last = [result]
    return docs
