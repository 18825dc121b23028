"""Quality rules whose thresholds follow the data.

Each language and source gets its own limits: quantile sketches of some
figures of its texts are built where the texts are read, merged by group, by
language and overall, and a text is dropped when a figure lies far above what
is usual in its group. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import SPACES, WORD, stored, texts

#: What is measured, and the least value that can count as far above the usual.
FIGURES = {"symbols_per_char": 0.05, "duplicate_lines": 0.3, "repeated_words": 0.2, "chars_per_word": 15.0}
#: A limit lies this many times the distance from the median to the upper quantile above the median.
FAR, UPPER = 4.0, 0.9
#: Groups with fewer texts use the limits of their language, and languages with fewer those of all texts.
ENOUGH = 200


def _words_in_repeats(marked: Column) -> Column:
    """Number of words in three-word windows that a text holds twice or more.

    ``marked``: (hash, position) of all windows in order, so that equal ones are neighbours.
    """
    def again(x, k):
        before = F.when(k > 0, F.get(marked, k - 1)["h"] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(marked, k + 1)["h"] == x["h"], F.lit(False))

    places = F.flatten(F.transform(F.filter(marked, again), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.size(F.array_distinct(places))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of whole texts; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    one = docs.select("doc_id", "lang", "source", words.alias("words"),
                      F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
                      F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"), lines.alias("lines"))
    words = F.col("words")
    windows = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))
    two = one.select("doc_id", "lang", "source", F.size("words").alias("n_words"), "word_chars", "n_symbols",
                     F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                     windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    marked = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    three = two.withColumn("marked", F.when(repeats, marked)).drop("windows")
    return three.select("doc_id", "lang", "source", "n_lines", *(F.col(c).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines")), F.when(F.col("marked").isNull(), 0).otherwise(_words_in_repeats(F.col("marked")))
        .cast("long").alias("n_repeat_words"))


def _figures() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {"symbols_per_char": share("n_symbols", "word_chars"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "chars_per_word": share("word_chars", "n_words")}


def limits(counts: DataFrame) -> DataFrame:
    """For each language and source the value of each figure above which a text is dropped."""
    sketches = stored(counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(f).alias(k) for k, f in _figures().items())))

    def merged(by: list[str], name: str) -> DataFrame:
        limit = []
        for k, least in FIGURES.items():
            at = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(k), F.array(F.lit(0.5), F.lit(UPPER)))
            limit.append(F.greatest(at[0] + FAR * (at[1] - at[0]), F.lit(least)).alias(k))
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.struct(*limit).alias(name))

    group, lang, every = merged(["lang", "source"], "own"), merged(["lang"], "of_lang"), merged([], "of_all")
    lang = lang.select(F.col("lang").alias("l"), F.col("n").alias("n_lang"), "of_lang")
    return group.join(lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(every.drop("n"))).select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"),
        F.when(F.col("n") >= ENOUGH, F.col("own")).when(F.col("n_lang") >= ENOUGH, F.col("of_lang")).otherwise(F.col("of_all")).alias("limit"))


def judged(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its counts, base_failed and kept.

    Reads doc_id, text, lang and source. A text fails the base rules with
    fewer than 50 words or with more than half of them in repeated windows.
    The others are kept unless a figure exceeds the limit of their language
    and source; null is a language and a source of its own.
    """
    counts = stored(measured(docs))
    known = limits(counts.where("n_words >= 50"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = F.lit(False)
    for k, figure in _figures().items():
        far = far | (figure > F.col("limit")[k])
    joined = counts.join(known, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(texts(spark, folder))
