"""Repair of recorded coverage.

Chains are reorganised and records get lost, so a source's segments may prove
less than they claim. Segments whose boundary hashes are canonical stay; what
they leave open of the source's range is ingested again and proven anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.operators.canonical import EVENT_KEY, event_key
from ledgerkit.operators.coverage import AUDIT_BUCKET_BLOCKS, SEGMENT_HASHES, distinct_segments
from ledgerkit.operators.ingest import write_jobs
from ledgerkit.operators.reorgs import latest_headers
from ledgerkit.operators.selection import select_events
from ledgerkit.session import checkpoint_dir, path_exists

RANGE = ["source_id", "start_block", "end_block"]


def repair_coverage(sources: DataFrame, coverage: DataFrame, events: DataFrame, headers: DataFrame, store: str) -> DataFrame:
    """Per source and block range without sound proof: its status and the number of its events.

    A range is 'header_missing' if a boundary block has no header; else it is 'repaired': its events replace what
    ``store``/events holds of it, and then ``store``/coverage is written, with the segments that stay and a new one for each
    repaired range. ``store``/coverage must not be the table that ``coverage`` reads. A repair that stops before
    coverage is written can be repeated. Events are stored by source and first block of their segment.
    """
    spark = sources.sparkSession
    checkpoint_dir(spark)
    canon = latest_headers(headers).select("chain_id", "block_number", normalise_hex("block_hash").alias("hash"),
                                           F.unix_timestamp("block_timestamp").alias("time")).checkpoint()
    segments = distinct_segments(coverage).drop("chain_id").join(sources.select("source_id", "chain_id"), "source_id")
    kept, ranges = _kept_and_open(sources, segments, canon)
    ranges = _with_hashes(ranges.join(sources.select("source_id", "chain_id"), "source_id"), canon)
    whole = F.col("found_parent").isNotNull() & F.col("found_start").isNotNull() & F.col("found_end").isNotNull()
    ranges = ranges.withColumn("status", F.when(whole, "repaired").otherwise("header_missing")).checkpoint()

    found = _events_inside(sources, ranges, events, canon).checkpoint()
    counts = found.groupBy("source_id", F.col("job_start").alias("start_block")).agg(F.count("*").alias("events"))
    report = ranges.join(counts, ["source_id", "start_block"], "left").withColumn("events", F.coalesce("events", F.lit(0))).checkpoint()

    repaired = report.where("status = 'repaired'")
    stored = write_jobs(found.join(repaired.select("source_id", F.col("start_block").alias("job_start")), ["source_id", "job_start"], "left_semi"),
                        f"{store}/events")
    _empty_others(store, stored, kept, report)
    proofs = repaired.select(
        *RANGE, F.col("found_start").alias("start_block_hash"), F.col("found_end").alias("end_block_hash"),
        F.col("found_parent").alias("start_block_parent_hash"), "chain_id",
        F.when(F.col("events") > 0, "complete_with_rows").otherwise("complete_empty").alias("status"), F.col("events").alias("row_count"),
        F.col("found_time").alias("end_block_timestamp"), F.current_timestamp().alias("indexed_at"))
    stay = segments.join(kept, RANGE, "left_semi").transform(lambda df: _sound(df, canon)).select(*proofs.columns)
    stay.dropDuplicates(RANGE).unionByName(proofs).select(*coverage.columns).write.mode("overwrite").parquet(f"{store}/coverage")
    return report.select("source_id", "start_block", "end_block", "status", "events")


def _with_hashes(ranges: DataFrame, canon: DataFrame) -> DataFrame:
    """Add the canonical hashes of the block before each range, its first and its last one, and the last one's time."""
    for name, block in (("parent", F.col("start_block") - 1), ("start", F.col("start_block")), ("end", F.col("end_block"))):
        known = canon.select("chain_id", F.col("block_number").alias("at"), F.col("hash").alias(f"found_{name}"),
                             *([F.col("time").alias("found_time")] if name == "end" else []))
        ranges = ranges.withColumn("at", block).join(known, ["chain_id", "at"], "left").drop("at")
    return ranges


def _sound(segments: DataFrame, canon: DataFrame) -> DataFrame:
    """Segments whose three hashes are canonical."""
    found = dict(zip(SEGMENT_HASHES, ("found_start", "found_end", "found_parent")))
    return _with_hashes(segments, canon).where(" and ".join(f"{c} = {f}" for c, f in found.items())).select(segments.columns)


def _kept_and_open(sources: DataFrame, segments: DataFrame, canon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The segments that stay, and the longest ranges outside them; both as (source_id, start_block, end_block).

    Of sound segments in order each one stays that starts after the last one that stayed. One task reads a
    source's segments as a stream and remembers one block number.
    """
    pinned = F.when(F.col("end_mode") == "pinned", F.col("end_block"))
    tops = segments.groupBy("source_id").agg(F.max("end_block").alias("top"))
    spans = sources.select("source_id", F.col("start_block").alias("first"), pinned.alias("pinned")).join(tops, "source_id") \
        .select("source_id", "first", F.least("top", "pinned").alias("last")).where("first <= last")
    inside = _sound(segments, canon).join(spans, "source_id").where("start_block between first and last")
    # A mark behind each range's last block closes what is still open there.
    marks = spans.select("source_id", (F.col("last") + 1).alias("start_block"), (F.col("last") + 1).alias("end_block"), "first", F.lit(True).alias("mark"))
    rows = inside.select(*RANGE, "first", F.lit(False).alias("mark")).unionByName(marks)
    schema = pa.schema([("source_id", pa.string()), *((c, pa.int64()) for c in ("start_block", "end_block", "free")), ("mark", pa.bool_())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, free = None, 0
        for batch in batches:
            out = []
            for source, start, end, first, mark in zip(*(c.to_pylist() for c in batch.columns)):
                if source != current:
                    current, free = source, first
                if start >= free:
                    out.append(dict(zip(schema.names, (source, start, end, free, mark))))
                    free = end + 1
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    walked = rows.repartition("source_id").sortWithinPartitions("source_id", "start_block", F.desc("end_block")) \
        .mapInArrow(walk, "source_id string, start_block long, end_block long, free long, mark boolean").checkpoint()
    open_ranges = walked.where("free < start_block").select("source_id", F.col("free").alias("start_block"), (F.col("start_block") - 1).alias("end_block"))
    return walked.where("not mark").select(*RANGE), open_ranges


def _events_inside(sources: DataFrame, ranges: DataFrame, events: DataFrame, canon: DataFrame) -> DataFrame:
    """The canonical events that each source selects in its ranges, once per event key; ``job_start`` is the range's first block."""
    bucket = F.floor(F.col("block_number") / AUDIT_BUCKET_BLOCKS)
    parts = ranges.select(*RANGE, F.explode(F.sequence(F.floor(F.col("start_block") / AUDIT_BUCKET_BLOCKS),
                                                       F.floor(F.col("end_block") / AUDIT_BUCKET_BLOCKS))).alias("bucket"))
    limits = ranges.groupBy("source_id").agg(F.min("start_block").alias("range_lo"), F.max("end_block").alias("range_hi"))
    chosen = select_events(sources.join(limits, "source_id"), events)
    rows = chosen.select("source_id", *event_key(chosen), "rindexer_id", "value", normalise_hex("block_hash").alias("hash"), bucket.alias("bucket")) \
        .join(parts, ["source_id", "bucket"]).where("block_number between start_block and end_block") \
        .join(canon.drop("time"), ["chain_id", "block_number", "hash"], "left_semi")
    first = F.min(F.struct("rindexer_id", F.col("value").isNull().alias("no_value"), "value")).alias("r")
    return rows.groupBy("source_id", F.col("start_block").alias("job_start"), *EVENT_KEY).agg(first) \
        .select("source_id", "job_start", *EVENT_KEY, "r.rindexer_id", "r.value")


def _empty_others(store: str, stored: DataFrame, kept: DataFrame, report: DataFrame) -> None:
    """Empty the stored parts whose segment no longer counts, so that no event of a repaired range is left from before."""
    spark = stored.sparkSession
    if not path_exists(spark, f"{store}/events/_SUCCESS"):
        return
    schema = stored.schema
    held = spark.read.schema(schema).parquet(f"{store}/events").select("source_id", "job_start").distinct()
    known = kept.select("source_id", F.col("start_block").alias("job_start")) \
        .unionByName(report.where("status = 'repaired' and events > 0").select("source_id", F.col("start_block").alias("job_start")))
    unproven = report.where("status = 'header_missing'").select("source_id", "start_block", "end_block")
    stale = held.join(known, ["source_id", "job_start"], "left_anti")
    stale = stale.join(unproven, (stale["source_id"] == unproven["source_id"])
                       & stale["job_start"].between(unproven["start_block"], unproven["end_block"]), "left_anti")
    nothing = spark.createDataFrame([], schema).drop("source_id", "job_start")
    for part in stale.toLocalIterator():
        nothing.write.mode("overwrite").parquet(f"{store}/events/source_id={part['source_id']}/job_start={part['job_start']}")
