"""Proof that a source's block range is complete.

Coverage segments record which block ranges an indexer finished, with the
hashes of their boundary blocks. A run of segments proves a range when it
starts exactly at the source's start block, each segment starts right after
the previous one ends, and each segment's parent hash is the previous
segment's end hash.

The walk is distributed: segments get a global position in walk order
(range-partitioned sort), each segment meets its predecessor by an
equi-join on the position, the first unlinked segment of each source is a
grouped minimum, and the proven end is a grouped maximum over the segments
before it. A source with a huge share of the segments is spread over many
tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.operators.canonical import canonical_headers
from ledgerkit.operators.ordering import with_previous, with_running_max_before
from ledgerkit.operators.selection import select_events

SEGMENT_HASHES = ("start_block_hash", "end_block_hash", "start_block_parent_hash")
SEGMENT_IDENTITY = ("source_id", "chain_id", "start_block", "end_block") + SEGMENT_HASHES


def distinct_segments(coverage: DataFrame) -> DataFrame:
    """Coverage rows with hex lowercased and identical segments once.

    Rows that agree on source, blocks and hashes are one segment; of its
    rows the latest indexed one supplies status, row count and timestamps.
    """
    lowered = coverage.select(
        "source_id", "chain_id", "start_block", "end_block",
        *[normalise_hex(c).alias(c) for c in SEGMENT_HASHES],
        "status", "row_count", "end_block_timestamp", "indexed_at")
    latest = F.max(F.struct("indexed_at", "status", "row_count", "end_block_timestamp")).alias("r")
    return lowered.groupBy(*SEGMENT_IDENTITY).agg(latest) \
        .select(*SEGMENT_IDENTITY, "r.status", "r.row_count", "r.end_block_timestamp",
                "r.indexed_at")


def walk_segments(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Each source's segments in walk order with the proven-prefix flag.

    Order: start_block ascending, larger end_block first on equal starts,
    then the hashes as a fixed tie-break. ``seq`` is a global position in
    that order; each segment meets its predecessor by an equi-join on
    ``seq - 1``. ``linked``: the segment extends the run given that every
    earlier one did; ``proven``: it comes before the source's first
    unlinked segment. No step gathers a source's segments into one task.
    """
    segs = distinct_segments(coverage).drop("chain_id")
    src = sources.select("source_id", F.col("start_block").alias("_source_start"))
    rows = segs.join(src, "source_id")
    order = [F.col("source_id"), F.col("start_block"), F.col("end_block").desc(),
             *[F.col(c) for c in SEGMENT_HASHES]]
    paired = with_previous(rows, "source_id", order, ["end_block", "end_block_hash"])
    first = F.col("prev_end_block").isNull()
    linked = F.when(first, F.col("start_block") == F.col("_source_start")).otherwise(
        (F.col("start_block") == F.col("prev_end_block") + 1)
        & F.coalesce(F.col("start_block_parent_hash") == F.col("prev_end_block_hash"), F.lit(False)))
    walked = paired.withColumn("linked", linked)
    breaks = walked.where(~F.col("linked")).groupBy("source_id").agg(F.min("seq").alias("_break"))
    return walked.join(breaks, "source_id", "left") \
        .withColumn("proven", F.col("_break").isNull() | (F.col("seq") < F.col("_break"))) \
        .drop("_break")


def proven_state(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per source: proven end and what stopped the walk.

    Columns: the source's columns, proven_block (start_block - 1 when nothing
    is proven), tail_hash and tail_timestamp (end hash and end timestamp of
    the last proven segment), break_start and break_fits (start of the first
    segment that does not extend, and whether it starts right after the
    proven block), max_segment_end.
    """
    walked = walk_segments(sources, coverage)
    first_break = F.min(F.when(~F.col("proven"), F.struct("seq", "start_block")))
    last_proven = F.max(F.when(F.col("proven"), F.struct(
        "seq", "end_block", "end_block_hash", "end_block_timestamp")))
    per_source = walked.groupBy("source_id").agg(
        last_proven.alias("tail"), first_break.alias("brk"),
        F.max("end_block").alias("max_segment_end"))
    joined = sources.join(per_source, "source_id", "left")
    proven = F.coalesce(F.col("tail.end_block"), F.col("start_block") - 1)
    return joined.select(
        *sources.columns, proven.alias("proven_block"),
        F.col("tail.end_block_hash").alias("tail_hash"),
        F.col("tail.end_block_timestamp").alias("tail_timestamp"),
        F.col("brk.start_block").alias("break_start"),
        (F.col("brk.start_block") == proven + 1).alias("break_fits"),
        "max_segment_end")


def last_proven_block(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per source: the end of the contiguous hash-joined run from its start."""
    return proven_state(sources, coverage).select("source_id", "start_block", "proven_block")


def required_end() -> Column:
    """Pinned end block, or for follow sources the largest segment end."""
    return F.when(F.col("end_mode") == "pinned", F.col("end_block")).otherwise(F.col("max_segment_end"))


def verdicts(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per source: proven state plus required_end, complete and reason."""
    state = proven_state(sources, coverage).withColumn("required_end", required_end())
    done = F.col("proven_block") >= F.col("required_end")
    reason = F.when(F.col("required_end").isNull(), F.lit("not_indexed")) \
        .when(done, F.lit(None).cast("string")) \
        .when(F.col("break_start").isNull(), F.lit("truncated")) \
        .when(F.col("break_fits"), F.lit("hash_join_broken")) \
        .otherwise(F.lit("truncated"))
    return state.withColumn("complete", F.col("required_end").isNotNull() & F.coalesce(done, F.lit(False))) \
        .withColumn("reason", reason)


def coverage_verdict(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    return verdicts(sources, coverage).select("source_id", "required_end", "complete", "reason")


def coverage_report(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Release coverage table: start, proven end, complete / incomplete."""
    return verdicts(sources, coverage).select(
        "source_id", "start_block", "proven_block",
        F.when(F.col("complete"), "complete").otherwise("incomplete").alias("status"), "reason")


def promotion_gate(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Sources whose coverage is not complete, with project and reason."""
    return verdicts(sources, coverage).where(~F.col("complete")) \
        .select("project_id", "source_id", "reason")


class PromotionRefused(RuntimeError):
    """A build or export was refused because coverage is incomplete."""

    def __init__(self, project_id: str, source_id: str, reason: str):
        super().__init__(f"project {project_id}: source {source_id} is not complete ({reason})")
        self.project_id = project_id
        self.source_id = source_id
        self.reason = reason


def assert_promotable(refusals: DataFrame) -> None:
    """Raise naming the first refusing source (in source order), if any.

    Only the first refusal row reaches the driver.
    """
    first = refusals.orderBy("project_id", "source_id").limit(1).collect()
    if first:
        row = first[0]
        raise PromotionRefused(row["project_id"], row["source_id"], row["reason"])


def first_refusals(refusals: DataFrame) -> dict[str, PromotionRefused]:
    """The first refusing source (in source order) of every project that has one."""
    first = refusals.groupBy("project_id").agg(F.min(F.struct("source_id", "reason")).alias("first"))
    return {r["project_id"]: PromotionRefused(r["project_id"], *r["first"]) for r in first.collect()}


def coverage_gaps(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Block intervals in [start_block, required_end] that no segment covers.

    Segments are clipped to the range; two sentinel segments just outside
    the range make the leading and trailing gaps ordinary gaps between
    neighbours. A gap follows a segment whose start lies beyond the largest
    end seen so far (running max over the earlier segments).
    """
    state = verdicts(sources, coverage).where(F.col("required_end").isNotNull()) \
        .select("source_id", F.col("start_block").alias("lo"), F.col("required_end").alias("hi")) \
        .where("hi >= lo")
    segs = distinct_segments(coverage).select("source_id", "start_block", "end_block")
    clipped = segs.join(state, "source_id") \
        .where((F.col("start_block") <= F.col("hi")) & (F.col("end_block") >= F.col("lo"))) \
        .select("source_id", F.greatest("start_block", "lo").alias("s"),
                F.least("end_block", "hi").alias("e"))
    sentinels = state.select("source_id", (F.col("lo") - 1).alias("s"), (F.col("lo") - 1).alias("e")) \
        .unionByName(state.select("source_id", (F.col("hi") + 1).alias("s"), (F.col("hi") + 1).alias("e")))
    pieces = clipped.unionByName(sentinels)
    reached = with_running_max_before(pieces, "source_id",
                                      [F.col("source_id"), F.col("s"), F.col("e")], "e", "_reach")
    gaps = reached.where(F.col("s") > F.col("_reach") + 1)
    return gaps.select("source_id", (F.col("_reach") + 1).alias("gap_start"),
                       (F.col("s") - 1).alias("gap_end")) \
        .withColumn("n_blocks", F.col("gap_end") - F.col("gap_start") + 1)


def freshness(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per source: data-through block, its chain time, latest indexed time.

    Plus one row per project (source_id '*') holding the smallest
    through-block of its sources, so a release never claims more than its
    laggard proves.
    """
    state = proven_state(sources, coverage)
    # Copies of a segment may lack its timestamp, so all rows are asked for it.
    stamp = F.when((F.col("end_block") == F.col("proven_block")) & (F.col("end_block_timestamp") != 0), F.col("end_block_timestamp"))
    proven = coverage.select("source_id", "end_block", "end_block_timestamp", "indexed_at") \
        .join(state.select("source_id", "proven_block"), "source_id").where(F.col("end_block") <= F.col("proven_block")) \
        .groupBy("source_id").agg(F.max("indexed_at").alias("indexed_at"), F.timestamp_seconds(F.max(stamp)).alias("through_time"))
    per_source = state.join(proven, "source_id", "left").select(
        "project_id", "source_id", F.col("proven_block").alias("through_block"),
        "through_time", "indexed_at")
    per_project = per_source.groupBy("project_id").agg(F.min("through_block").alias("through_block")) \
        .select("project_id", F.lit("*").alias("source_id"), "through_block",
                F.lit(None).cast("timestamp").alias("through_time"),
                F.lit(None).cast("timestamp").alias("indexed_at"))
    return per_source.unionByName(per_project)


def attach_boundary_headers(coverage: DataFrame, headers: DataFrame) -> DataFrame:
    """Each segment with checks against its parent, start and end headers.

    Each check is NULL when that header is missing; missing_headers counts
    them. The three lookups are equi-joins on (chain_id, block_number).
    """
    segs = distinct_segments(coverage)
    canon = canonical_headers(headers)

    def lookup(tag: str) -> DataFrame:
        return canon.select("chain_id", F.col("block_number").alias(f"_{tag}_block"),
                            F.col("block_hash").alias(f"_{tag}_hash"),
                            F.col("block_timestamp").alias(f"_{tag}_ts"))

    rows = segs.withColumn("_parent_block", F.col("start_block") - 1) \
        .withColumn("_start_block", F.col("start_block")).withColumn("_end_block", F.col("end_block"))
    for tag in ("parent", "start", "end"):
        rows = rows.join(lookup(tag), ["chain_id", f"_{tag}_block"], "left")
    missing = sum(F.col(f"_{t}_hash").isNull().cast("int") for t in ("parent", "start", "end"))
    return rows.select(
        "source_id", "start_block", "end_block",
        (F.col("_parent_hash") == F.col("start_block_parent_hash")).alias("parent_hash_ok"),
        (F.col("_start_hash") == F.col("start_block_hash")).alias("start_hash_ok"),
        (F.col("_end_hash") == F.col("end_block_hash")).alias("end_hash_ok"),
        missing.cast("int").alias("missing_headers"), F.col("_end_ts").alias("end_timestamp"))


# Width of the block buckets used to match events to segments.
AUDIT_BUCKET_BLOCKS = 50_000


def segment_row_count_audit(sources: DataFrame, coverage: DataFrame, events: DataFrame) -> DataFrame:
    """Recorded row count of each segment against the selected events in it.

    Events count once per event key. Matching events to segment ranges is a
    range join; it is made an equi-join by splitting each segment into the
    fixed-width block buckets it touches and joining on (source, bucket),
    then keeping events inside the segment. Each event meets only the few
    segments of its bucket.
    """
    segs = distinct_segments(coverage).select("source_id", "start_block", "end_block",
                                             F.col("row_count").alias("recorded"))
    selected = select_events(sources, events).select(
        "source_id", "chain_id", normalise_hex("contract_address").alias("c"), "block_number",
        normalise_hex("tx_hash").alias("t"), "log_index").distinct() \
        .withColumn("_bucket", F.floor(F.col("block_number") / AUDIT_BUCKET_BLOCKS))
    buckets = segs.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("start_block") / AUDIT_BUCKET_BLOCKS),
        F.floor(F.col("end_block") / AUDIT_BUCKET_BLOCKS))))
    inside = buckets.join(selected, ["source_id", "_bucket"]) \
        .where(F.col("block_number").between(F.col("start_block"), F.col("end_block")))
    actual = inside.groupBy("source_id", "start_block", "end_block").agg(
        F.count(F.lit(1)).alias("actual"))
    out = segs.join(actual, ["source_id", "start_block", "end_block"], "left") \
        .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("bigint"))
    return out.select("source_id", "start_block", "end_block", "recorded", "actual",
                      (F.col("recorded") == F.col("actual")).alias("matches"))


# DuckDB reference SQL for the walk: the same flags computed with windows.
_SEGMENTS_SQL = """
SELECT DISTINCT source_id, start_block, end_block, lower(start_block_hash) AS sh,
       lower(end_block_hash) AS eh, lower(start_block_parent_hash) AS ph
FROM coverage_segments
"""

WALK_SQL = f"""
WITH seg AS ({_SEGMENTS_SQL}),
w AS (
  SELECT s.source_id, s.start_block AS src_start, g.start_block, g.end_block, g.eh,
         row_number() OVER o AS rn, lag(g.end_block) OVER o AS pe, lag(g.eh) OVER o AS peh, g.ph
  FROM event_sources s JOIN seg g ON g.source_id = s.source_id
  WINDOW o AS (PARTITION BY s.source_id ORDER BY g.start_block, g.end_block DESC, g.sh, g.eh, g.ph)),
l AS (
  SELECT *, CASE WHEN rn = 1 THEN start_block = src_start
                 ELSE start_block = pe + 1 AND ph = peh END AS linked FROM w),
p AS (
  SELECT *, min(linked::INT) OVER (PARTITION BY source_id ORDER BY rn
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1 AS proven
  FROM l),
agg AS (
  SELECT source_id, max(end_block) FILTER (WHERE proven) AS tail_end,
         min(rn) FILTER (WHERE NOT proven) AS brk_rn, max(end_block) AS max_end FROM p
  GROUP BY source_id)
SELECT s.source_id, s.project_id, s.start_block, s.end_mode, s.end_block,
       coalesce(agg.tail_end, s.start_block - 1) AS proven_block,
       b.start_block AS break_start, agg.max_end
FROM event_sources s LEFT JOIN agg ON agg.source_id = s.source_id
LEFT JOIN p b ON b.source_id = s.source_id AND b.rn = agg.brk_rn
"""

LAST_PROVEN_BLOCK_SQL = f"SELECT source_id, start_block, proven_block FROM ({WALK_SQL})"

COVERAGE_VERDICT_SQL = f"""
SELECT source_id, required_end,
       required_end IS NOT NULL AND coalesce(proven_block >= required_end, false) AS complete,
       CASE WHEN required_end IS NULL THEN 'not_indexed'
            WHEN proven_block >= required_end THEN NULL
            WHEN break_start IS NULL THEN 'truncated'
            WHEN break_start = proven_block + 1 THEN 'hash_join_broken'
            ELSE 'truncated' END AS reason
FROM (SELECT *, CASE WHEN end_mode = 'pinned' THEN end_block ELSE max_end END AS required_end
      FROM ({WALK_SQL}))
"""

COVERAGE_REPORT_SQL = f"""
SELECT v.source_id, w.start_block, w.proven_block,
       CASE WHEN v.complete THEN 'complete' ELSE 'incomplete' END AS status, v.reason
FROM ({COVERAGE_VERDICT_SQL}) v JOIN ({WALK_SQL}) w ON v.source_id = w.source_id
"""

PROMOTION_GATE_SQL = f"""
SELECT s.project_id, v.source_id, v.reason
FROM ({COVERAGE_VERDICT_SQL}) v JOIN event_sources s ON s.source_id = v.source_id
WHERE NOT v.complete
"""

COVERAGE_GAPS_SQL = f"""
WITH r AS (SELECT source_id, start_block AS lo, required_end AS hi FROM ({COVERAGE_VERDICT_SQL}) v
           JOIN event_sources USING (source_id) WHERE required_end >= start_block),
pieces AS (
  SELECT r.source_id, greatest(g.start_block, r.lo) AS s, least(g.end_block, r.hi) AS e
  FROM r JOIN ({_SEGMENTS_SQL}) g ON g.source_id = r.source_id
  WHERE g.start_block <= r.hi AND g.end_block >= r.lo
  UNION ALL SELECT source_id, lo - 1, lo - 1 FROM r
  UNION ALL SELECT source_id, hi + 1, hi + 1 FROM r),
q AS (SELECT *, max(e) OVER (PARTITION BY source_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM pieces)
SELECT source_id, reach + 1 AS gap_start, s - 1 AS gap_end, s - 1 - reach AS n_blocks
FROM q WHERE s > reach + 1
"""
