"""Mixing sources to target weights.

Each source gets a share of the mix by its weight. From the share follows how
often its documents are taken: all of them some whole times, and a sample of
them once more. The sample is drawn by Pareto order sampling: documents rank by
random odds divided by the odds of their inclusion, and the first ones are
taken until the source has its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import WORD, stored, texts

#: A source's words are taken this many times at most.
MOST = 3
#: Ranks are summed in so many steps by source before documents are looked at one by one.
STEPS = 1 << 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target): each source's share of all words.

    ``sizes`` has columns source and size. Sources by code point, null last,
    take the weights in turn. No target exceeds MOST times its source's words;
    the excess goes to the others by weight. Equal to sharing again and again, each
    target is its limit or weight times one common level, which follows from
    running sums over the sources in the order in which they reach their limits.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))))
    full = F.col("source_size") * MOST / F.col("weight")
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = sources.withColumn("full", full).select(
        "*", ((F.sum("source_size").over(everything) - MOST * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              / F.sum("weight").over(after)).alias("level"))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.least(F.col("source_size") * float(MOST), F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def _draws(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the whole copies and the rank of each row; equal doc_ids rank equally."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.col("rate") - F.col("whole")
    odds = chance / (1 - chance) / (part / (1 - part) * F.col("odds_weight"))
    joined = docs.join(rates, docs["source"].eqNullSafe(rates["rate_source"])).drop("rate_source")
    return joined.withColumn("rank", F.when(part > 0, odds / (1 + odds)))


def mix_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """Per row of ``docs``: doc_id, source, size, source_size, target and copies, how often the mix takes it.

    Reads doc_id, source, size (words) and odds_weight, a factor of a
    document's odds to get the extra copy. Which documents get it depends on
    doc_id alone, so reruns agree. The sum of a source's words misses its
    target by at most half of one document. Rows without words take part with size 0.
    """
    targets = source_targets(docs, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(targets.select(F.col("source").alias("rate_source"), "source_size", "target",
                                  rate.alias("rate"), F.floor(rate).alias("whole")))
    drawn = _draws(docs, rates, seed).withColumn("step", F.floor(F.col("rank") * STEPS))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    order = Window.partitionBy("source").orderBy("step")
    sums = (drawn.where("rank is not null").groupBy("source", "step")
            .agg(F.sum("size").alias("words"), F.first(missing).alias("missing"))
            .withColumn("before", F.sum("words").over(order) - F.col("words")))
    # The step in which a source's missing words run out; only its documents are ranked one by one.
    last = sums.where("before < missing and before + words >= missing").select(
        F.col("source").alias("s"), F.col("step").alias("last"), "before", "missing")
    inside = drawn.join(last, drawn["source"].eqNullSafe(last["s"]) & (F.col("step") == F.col("last")))
    order = Window.partitionBy("s").orderBy("rank", "doc_id")
    taken = inside.withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2).where(F.col("middle") <= F.col("missing"))
    cut = taken.groupBy("s").agg(F.max("rank").alias("cut"))
    ends = stored(last.select("s", "last").join(cut.withColumnRenamed("s", "c"), F.col("s").eqNullSafe(F.col("c")), "left")
                  .select("s", F.coalesce("cut", F.col("last") / STEPS).alias("cut")))
    extra = (F.col("rank").isNotNull() & (F.col("cut").isNull() | (F.col("rank") <= F.col("cut")))).cast("long")
    return (drawn.join(ends, drawn["source"].eqNullSafe(ends["s"]), "left")
            .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and equal odds for every row."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("odds_weight")))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as decided, or not at all. Columns stay as they are."""
    copies = mix_copies(sized(docs)).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    kept = docs.join(copies.where("mixed_copies > 0"), docs["doc_id"].eqNullSafe(F.col("mixed_id")))
    return kept.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int")))
                       .alias("mixed_copy")).drop("mixed_copy")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    return mix_copies(sized(texts(spark, folder))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
