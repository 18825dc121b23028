"""From raw documents to token digests: the steps that prepare a training corpus, in order.

Each stage takes the documents that its predecessor kept and returns a table.
Stages are written to the shared checkpoint folder and read again, so a later
one never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.llm import bpe, mixing, pii, simhash, toxicity
from ledgerkit.llm.common import texts
from ledgerkit.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go; the model learns from the folder's labels."""
    model = toxicity.learn(texts(spark, folder), texts(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    return simhash.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data in texts gives way to placeholders."""
    return pii.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out, so that sources have their target shares."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids."""
    return bpe.encoded_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("personal data", redact_personal_data),
          ("mixing", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = texts(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
