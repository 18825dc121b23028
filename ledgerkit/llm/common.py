"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.session import checkpoint_dir
from ledgerkit.sources.tables import read_table

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A text table. Arrow batches stay small, so a task never holds many long texts at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    return read_table(spark, folder, name)


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there.

    Later steps neither compute them again nor depend on the executors that did.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def learning_sample(docs: DataFrame, labelled: DataFrame, per_label: int, max_chars: int) -> list:
    """Rows (text, label) to learn from: for each label ``per_label`` texts at most, always the same ones.

    ``labelled`` has columns doc_id and label. Only texts of 1 to ``max_chars``
    characters are taken, whole, so the sample has a known size on the driver. Repeated
    rows count once; of different texts under one id the smallest is taken.
    """
    usable = docs.where(F.length("text").between(1, max_chars))
    known = stored(labelled.where("label is not null").select("doc_id", "label").distinct()
                   .join(usable.select("doc_id"), "doc_id", "left_semi"))
    # Hashes below a bound that follows from the label's size leave about twice the wanted number to be ranked.
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    bound = (F.lit(2.0 * per_label + 100) / F.col("n") - 0.5) * 2.0 ** 64
    few = known.join(sizes, "label").where(F.xxhash64("doc_id").cast("double") <= bound)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("doc_id", "label")
    rows = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]
