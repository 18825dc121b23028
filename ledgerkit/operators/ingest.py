"""Planning and applying bounded ingest jobs.

A job takes the next budget of blocks after a source's proven block, up to
its target (pinned end block, or the finalized head for follow sources),
selects that range's events, keeps those on canonical blocks, refuses keys
seen under two hashes, and records a coverage segment from the boundary
headers - refused unless it hash-joins the proven tail.

Plans, heads and segments are small per-source tables kept as DataFrames;
the event work is the ``select_events`` join plus key-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.operators.canonical import CANONICAL_HEADERS_SQL, EVENT_KEY, canonical_headers
from ledgerkit.operators.coverage import WALK_SQL, proven_state
from ledgerkit.operators.selection import SELECTED_ROWS_SQL, select_events
from ledgerkit.session import checkpoint_dir, path_exists

DEFAULT_BLOCK_BUDGET = 100_000


def finalized_heads(heads: DataFrame) -> DataFrame:
    """Per chain: finalized_block of the latest poll that reported one."""
    latest = F.max(F.struct("observed_at", "finalized_block")).alias("h")
    return heads.where(F.col("finalized_block").isNotNull()).groupBy("chain_id").agg(latest) \
        .select("chain_id", F.col("h.finalized_block").alias("head_block"))


def highest_finalized(heads: DataFrame) -> DataFrame:
    """Per chain: the largest finalized block ever reported."""
    return heads.groupBy("chain_id").agg(F.max("finalized_block").alias("head_block"))


def finality_filter(sources: DataFrame, networks: DataFrame, heads: DataFrame) -> DataFrame:
    """Per source: highest block it may ingest, with refusals.

    limit = head under 'finalized', head - confirmation_depth under
    'confirmation_depth'. Verdicts in order: 'unsupported' (follow without
    finalized policy), 'unavailable' (no limit), 'below_start' (follow with
    limit < start), 'refused' (pinned end above the limit), 'ok'.
    """
    nets = networks.select("chain_id", "finality_policy", "confirmation_depth")
    rows = sources.join(nets, "chain_id", "left").join(finalized_heads(heads), "chain_id", "left")
    limit = F.when(F.col("finality_policy") == "finalized", F.col("head_block")) \
        .when(F.col("finality_policy") == "confirmation_depth",
              F.col("head_block") - F.col("confirmation_depth"))
    follow = F.col("end_mode") == "follow"
    pinned = F.col("end_mode") == "pinned"
    verdict = F.when(follow & ~F.coalesce(F.col("finality_policy") == "finalized", F.lit(False)),
                     "unsupported") \
        .when(F.col("limit_block").isNull(), "unavailable") \
        .when(follow & (F.col("limit_block") < F.col("start_block")), "below_start") \
        .when(pinned & (F.col("end_block") > F.col("limit_block")), "refused") \
        .otherwise("ok")
    safe = F.when(follow, F.col("limit_block")).otherwise(F.least("end_block", "limit_block"))
    return rows.withColumn("limit_block", limit).withColumn("verdict", verdict) \
        .select("source_id", "limit_block",
                F.when(F.col("verdict") == "ok", safe).alias("safe_end"), "verdict")


def plan_jobs(sources: DataFrame, networks: DataFrame, coverage: DataFrame,
              heads: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Next bounded job per source and whether the plan closes every range.

    job_start = proven + 1; job_end = min(target, job_start + budget - 1),
    or job_start - 1 when nothing is left. closes_range is true on all rows
    of a project exactly when every source reaches its target. ``state`` is
    a precomputed ``proven_state`` to reuse.
    """
    state = (state if state is not None else proven_state(sources, coverage)) \
        .join(finalized_heads(heads), "chain_id", "left")
    target = F.when(F.col("end_mode") == "pinned", F.col("end_block")).otherwise(F.col("head_block"))
    budget = F.coalesce(F.col("block_budget"), F.lit(DEFAULT_BLOCK_BUDGET))
    job_start = F.col("proven_block") + 1
    capped = F.least(F.col("target_end"), job_start + budget - 1)
    job_end = F.when(capped >= job_start, capped).otherwise(job_start - 1)
    planned = state.withColumn("target_end", target).select(
        "source_id", "project_id", job_start.alias("job_start"),
        F.when(F.col("target_end").isNotNull(), job_end).alias("job_end"), "target_end",
        F.when(F.col("target_end").isNotNull(),
               F.greatest(F.lit(0), F.col("target_end") - F.col("proven_block"))).alias("blocks_remaining"))
    reaches = F.coalesce(F.col("job_end") >= F.col("target_end"), F.lit(False))
    closes = planned.groupBy("project_id").agg(F.bool_and(reaches).alias("closes_range"))
    return planned.withColumn("ingest", F.coalesce(F.col("job_start") <= F.col("job_end"), F.lit(False))) \
        .join(closes, "project_id", "left") \
        .select("source_id", "project_id", "job_start", "job_end", "target_end", "blocks_remaining",
                "ingest", "closes_range")


def head_lag(sources: DataFrame, networks: DataFrame, coverage: DataFrame,
             heads: DataFrame) -> DataFrame:
    """Per source: blocks and seconds between its proven block and the head."""
    state = proven_state(sources, coverage).join(finalized_heads(heads), "chain_id", "left") \
        .join(networks.select("chain_id", "block_seconds"), "chain_id", "left")
    lag = F.col("head_block") - F.col("proven_block")
    return state.select("source_id", "proven_block", "head_block", lag.alias("lag_blocks"),
                        (lag * F.col("block_seconds")).cast("bigint").alias("lag_seconds"))


def _ingest_targets(sources: DataFrame, networks: DataFrame, coverage: DataFrame,
                    heads: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Sources with their planned job; follow sources need a finalized policy."""
    plan = plan_jobs(sources, networks, coverage, heads, state).select("source_id", "job_start", "job_end")
    policy = networks.select("chain_id", "finality_policy")
    allowed = sources.join(policy, "chain_id", "left").where(
        (F.col("end_mode") == "pinned") | (F.col("finality_policy") == "finalized")) \
        .drop("finality_policy")
    return allowed.join(plan, "source_id").where(F.col("job_start") <= F.col("job_end"))


def gated_rows(selected: DataFrame, headers: DataFrame) -> DataFrame:
    """Selected (source, event) rows reduced to one row per (source, key).

    A key is kept only when all its selected rows carry one lowercased block
    hash and that hash is the canonical header's; the earliest ingested
    row supplies the value (a copy with a value before one without). Output: source_id, key columns, rindexer_id,
    value, block_hash.
    """
    canon = canonical_headers(headers).select(
        "chain_id", "block_number", F.col("block_hash").alias("_canonical"))
    rows = selected.select(
        "source_id", F.col("chain_id"), normalise_hex("contract_address").alias("contract_address"),
        "block_number", normalise_hex("tx_hash").alias("tx_hash"), "log_index", "rindexer_id",
        "value", normalise_hex("block_hash").alias("block_hash")) \
        .join(canon, ["chain_id", "block_number"], "left")
    per_key = rows.groupBy("source_id", *EVENT_KEY).agg(
        (F.min("block_hash") == F.max("block_hash")).alias("_one_hash"),
        F.min(F.when(F.col("block_hash") == F.col("_canonical"),
                     F.struct("rindexer_id", F.col("value").isNull().alias("_no_value"), "value",
                              "block_hash"))).alias("_r"))
    return per_key.where(F.col("_one_hash") & F.col("_r").isNotNull()) \
        .select("source_id", *EVENT_KEY, "_r.rindexer_id", "_r.value", "_r.block_hash")


def record_segments(sources: DataFrame, networks: DataFrame, coverage: DataFrame,
                    heads: DataFrame, events: DataFrame, headers: DataFrame,
                    state: DataFrame | None = None) -> DataFrame:
    """The next coverage segment per source with a non-empty plan.

    Boundary hashes come from canonical headers of job_start - 1, job_start
    and job_end. accepted: all three exist and the segment starts the source
    or its parent hash is the proven tail's end hash.
    """
    if state is None:
        state = proven_state(sources, coverage)
    plan = plan_jobs(sources, networks, coverage, heads, state) \
        .where(F.col("job_start") <= F.col("job_end")).select("source_id", "job_start", "job_end")
    state = state.select("source_id", "chain_id", "start_block", "tail_hash")
    canon = canonical_headers(headers).select("chain_id", "block_number", "block_hash")

    def hash_at(block: Column, name: str, df: DataFrame) -> DataFrame:
        lookup = canon.withColumnRenamed("block_number", f"_{name}_n") \
            .withColumnRenamed("block_hash", name)
        return df.withColumn(f"_{name}_n", block).join(lookup, ["chain_id", f"_{name}_n"], "left") \
            .drop(f"_{name}_n")

    seg = plan.join(state, "source_id")
    seg = hash_at(F.col("job_start") - 1, "start_block_parent_hash", seg)
    seg = hash_at(F.col("job_start"), "start_block_hash", seg)
    seg = hash_at(F.col("job_end"), "end_block_hash", seg)
    ranged = sources.join(plan.select("source_id", F.col("job_start").alias("range_lo"),
                                      F.col("job_end").alias("range_hi")), "source_id")
    counts = select_events(ranged, events).groupBy("source_id").agg(F.count(F.lit(1)).alias("row_count"))
    seg = seg.join(counts, "source_id", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    headers_ok = F.col("start_block_parent_hash").isNotNull() & F.col("start_block_hash").isNotNull() \
        & F.col("end_block_hash").isNotNull()
    joins_tail = (F.col("job_start") == F.col("start_block")) \
        | F.coalesce(F.col("start_block_parent_hash") == F.col("tail_hash"), F.lit(False))
    return seg.select(
        "source_id", F.col("job_start").alias("start_block"), F.col("job_end").alias("end_block"),
        "start_block_hash", "end_block_hash", "start_block_parent_hash",
        F.when(F.col("row_count") > 0, "complete_with_rows").otherwise("complete_empty").alias("status"),
        F.col("row_count").cast("bigint").alias("row_count"),
        (headers_ok & joins_tail).alias("accepted"))


def append_accepted_segments(segments: DataFrame, sources: DataFrame, coverage_path: str,
                             indexed_at: Column | None = None) -> None:
    """Append accepted segments to a coverage table (Parquet, append mode).

    Call only after the events the segments prove have been written, so a
    reader that trusts proven blocks never sees a segment without its data.
    """
    stamp = indexed_at if indexed_at is not None else F.current_timestamp()
    rows = segments.where("accepted").join(sources.select("source_id", "chain_id"), "source_id") \
        .select("source_id", "chain_id", "start_block", "end_block", "start_block_hash",
                "end_block_hash", "start_block_parent_hash", "status", "row_count",
                F.lit(None).cast("bigint").alias("end_block_timestamp"), stamp.alias("indexed_at"))
    rows.write.mode("append").parquet(coverage_path)


def append_next_segments(sources: DataFrame, networks: DataFrame, coverage: DataFrame, heads: DataFrame, events: DataFrame,
                         headers: DataFrame, store: str) -> DataFrame:
    """Take over the next range of each source: its events first, then the segment that proves them.

    Returns all segments of ``record_segments``. Only accepted ones, and their
    events, are written to ``store``; refused ones leave no trace.
    """
    checkpoint_dir(sources.sparkSession)
    segments = record_segments(sources, networks, coverage, heads, events, headers).checkpoint()
    ranges = segments.where("accepted").select("source_id", F.col("start_block").alias("range_lo"), F.col("end_block").alias("range_hi"))
    rows = gated_rows(select_events(sources.join(ranges, "source_id"), events), headers) \
        .join(ranges.select("source_id", F.col("range_lo").alias("job_start")), "source_id")
    write_jobs(rows, f"{store}/events")
    append_accepted_segments(segments, sources, f"{store}/coverage")
    return segments


def write_jobs(rows: DataFrame, path: str) -> DataFrame:
    """Write gated rows by source and job. A job that is written again replaces itself; others keep their files."""
    stored = rows.select("source_id", "job_start", *EVENT_KEY, "value", "rindexer_id")
    stored.hint("rebalance", "source_id", "job_start") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("source_id", "job_start").parquet(path)
    return stored


def classify_coverage(sources: DataFrame, cursors: DataFrame, events: DataFrame) -> DataFrame:
    """Per (source, event name): cursor against the job end, and row count.

    job_end: pinned end block, or the largest block of the chain's events.
    Status: not_indexed (no cursor), incomplete (cursor below job end),
    complete_empty (no rows), complete_with_rows.
    """
    chain_top = events.groupBy("chain_id").agg(F.max("block_number").alias("_chain_top"))
    per_event = sources.select("source_id", "chain_id", "end_mode", "end_block",
                               F.explode(F.array_distinct("events")).alias("event_name")) \
        .join(chain_top, "chain_id", "left")
    job_end = F.when(F.col("end_mode") == "pinned", F.col("end_block")).otherwise(F.col("_chain_top"))
    cur = cursors.groupBy("source_id", "event_name").agg(F.max("last_synced_block").alias("cursor_block"))
    counted = select_events(sources, events).groupBy("source_id", "event_name") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    rows = per_event.withColumn("_job_end", job_end) \
        .join(cur, ["source_id", "event_name"], "left") \
        .join(counted, ["source_id", "event_name"], "left") \
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
    status = F.when(F.col("cursor_block").isNull(), "not_indexed") \
        .when(F.col("cursor_block") < F.col("_job_end"), "incomplete") \
        .when(F.col("row_count") == 0, "complete_empty").otherwise("complete_with_rows")
    return rows.select("source_id", "event_name", "cursor_block", "row_count", status.alias("status"))


_STATUS_RANK = {"not_indexed": 0, "incomplete": 1, "complete_with_rows": 2, "complete_empty": 3}


def rollup_coverage(classified: DataFrame) -> DataFrame:
    """Per source: worst status, smallest cursor, summed rows."""
    rank = F.create_map(*[F.lit(x) for kv in _STATUS_RANK.items() for x in kv])
    worst = F.min(F.struct(rank[F.col("status")].alias("r"), F.col("status").alias("s")))
    return classified.groupBy("source_id").agg(
        worst.alias("_w"), F.min("cursor_block").alias("min_cursor"),
        F.sum("row_count").cast("bigint").alias("row_count")) \
        .select("source_id", F.col("_w.s").alias("status"), "min_cursor", "row_count")


def snapshot_gate(sources: DataFrame, coverage: DataFrame, events: DataFrame) -> DataFrame:
    """Per (source, event): proven-range rows against distinct event keys.

    Unequal counts mark the pair 'source_inconsistent'; equal counts
    'exported'. Sources with nothing proven report 0 and 0.
    """
    state = proven_state(sources, coverage).select("source_id", F.col("proven_block").alias("range_hi"))
    ranged = sources.join(state, "source_id")
    selected = select_events(ranged, events)
    key = F.struct("chain_id", normalise_hex("contract_address"), "block_number",
                   normalise_hex("tx_hash"), "log_index")
    counted = selected.groupBy("source_id", "event_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("distinct_keys"))
    pairs = sources.select("source_id", F.explode(F.array_distinct("events")).alias("event_name"))
    out = pairs.join(counted, ["source_id", "event_name"], "left") \
        .select("source_id", "event_name",
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))
    return out.withColumn("status", F.when(F.col("total_rows") == F.col("distinct_keys"), "exported")
                          .otherwise("source_inconsistent"))


def export_snapshots(sources: DataFrame, coverage: DataFrame, events: DataFrame,
                     gate: DataFrame, base_path: str) -> DataFrame:
    """Write one Parquet snapshot per exported (source, event) pair.

    Rows are the proven-range selected events with block_number and tx_index
    as bigint and a literal chain_id; refused pairs are not written. Returns
    the gate rows with the row count read back from the written files.
    """
    state = proven_state(sources, coverage).select("source_id", F.col("proven_block").alias("range_hi"))
    selected = select_events(sources.join(state, "source_id"), events)
    exported = gate.where(F.col("status") == "exported").select("source_id", "event_name")
    rows = selected.join(exported, ["source_id", "event_name"], "left_semi") \
        .select("source_id", "event_name", F.col("chain_id").cast("int").alias("chain_id"),
                "contract_address", F.col("block_number").cast("bigint").alias("block_number"),
                "block_hash", "block_timestamp", "tx_hash", F.col("tx_index").cast("bigint").alias("tx_index"),
                "log_index", "value", "rindexer_id")
    # Rebalancing keeps files few and splits a source that holds most rows.
    rows.hint("rebalance", "source_id", "event_name") \
        .write.mode("overwrite").partitionBy("source_id", "event_name").parquet(base_path)
    back = rows.sparkSession.read.schema(rows.schema).parquet(base_path).groupBy("source_id", "event_name") \
        .agg(F.count(F.lit(1)).alias("read_back"))
    checked = gate.join(back, ["source_id", "event_name"], "left") \
        .withColumn("read_back", F.coalesce("read_back", F.lit(0)))
    wrong = checked.where("status = 'exported' AND read_back <> total_rows").head()
    if wrong:
        raise RuntimeError(f"snapshot of {wrong['source_id']} {wrong['event_name']} holds {wrong['read_back']} rows "
                           f"instead of {wrong['total_rows']}")
    return checked


def config_digest(sources: DataFrame) -> Column:
    """SHA-256 of a source's whole configuration row (list order matters)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(sources.columns)])), 256)


def plan_snapshot(sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """What a plan assumes per source: proven block and configuration digest."""
    state = proven_state(sources, coverage).select("source_id", "proven_block")
    digests = sources.select("source_id", config_digest(sources).alias("config_digest"))
    return state.join(digests, "source_id")


def state_drift(snapshot: DataFrame, sources: DataFrame, coverage: DataFrame) -> DataFrame:
    """Sources whose proven block or configuration moved since planning."""
    now = plan_snapshot(sources, coverage).select(
        "source_id", F.col("proven_block").alias("current_proven"),
        F.col("config_digest").alias("_now_digest"))
    then = snapshot.select("source_id", F.col("proven_block").alias("planned_proven"),
                           F.col("config_digest").alias("_then_digest"))
    both = then.join(now, "source_id", "full")
    moved = ~F.col("planned_proven").eqNullSafe(F.col("current_proven"))
    changed_cfg = ~F.col("_then_digest").eqNullSafe(F.col("_now_digest"))
    changed = F.when(moved & changed_cfg, "both").when(moved, "proven_block") \
        .when(changed_cfg, "config")
    return both.withColumn("changed", changed).where(F.col("changed").isNotNull()) \
        .select("source_id", "planned_proven", "current_proven", "changed")



# DuckDB reference SQL for the planning jobs.
_HEADS_SQL = """
SELECT chain_id, finalized_block AS head_block FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id ORDER BY observed_at DESC,
                                                     finalized_block DESC) AS rn
  FROM head_observations WHERE finalized_block IS NOT NULL) WHERE rn = 1
"""

FINALITY_FILTER_SQL = f"""
WITH r AS (
  SELECT s.*, n.finality_policy, h.head_block,
         CASE WHEN n.finality_policy = 'finalized' THEN h.head_block
              WHEN n.finality_policy = 'confirmation_depth' THEN h.head_block - n.confirmation_depth
         END AS limit_block
  FROM event_sources s LEFT JOIN networks n USING (chain_id) LEFT JOIN ({_HEADS_SQL}) h USING (chain_id)),
v AS (
  SELECT *, CASE WHEN end_mode = 'follow' AND coalesce(finality_policy <> 'finalized', true)
                   THEN 'unsupported'
                 WHEN limit_block IS NULL THEN 'unavailable'
                 WHEN end_mode = 'follow' AND limit_block < start_block THEN 'below_start'
                 WHEN end_mode = 'pinned' AND end_block > limit_block THEN 'refused'
                 ELSE 'ok' END AS verdict FROM r)
SELECT source_id, limit_block,
       CASE WHEN verdict = 'ok' THEN CASE WHEN end_mode = 'follow' THEN limit_block
                                          ELSE least(end_block, limit_block) END END AS safe_end,
       verdict FROM v
"""

HEAD_LAG_SQL = """
SELECT w.source_id, w.proven_block, h.head_block, h.head_block - w.proven_block AS lag_blocks,
       ((h.head_block - w.proven_block) * n.block_seconds)::BIGINT AS lag_seconds
FROM ({walk}) w JOIN event_sources s USING (source_id)
LEFT JOIN ({heads}) h ON h.chain_id = s.chain_id LEFT JOIN networks n ON n.chain_id = s.chain_id
"""

PLAN_JOBS_SQL = """
WITH p AS (
  SELECT w.source_id, w.project_id, w.proven_block + 1 AS job_start,
         CASE WHEN w.end_mode = 'pinned' THEN w.end_block ELSE h.head_block END AS target_end,
         coalesce(s.block_budget, 100000) AS budget, w.proven_block
  FROM ({walk}) w JOIN event_sources s USING (source_id)
  LEFT JOIN ({heads}) h ON h.chain_id = s.chain_id),
q AS (
  SELECT *, CASE WHEN target_end IS NULL THEN NULL
                 WHEN least(target_end, job_start + budget - 1) >= job_start
                   THEN least(target_end, job_start + budget - 1)
                 ELSE job_start - 1 END AS job_end FROM p)
SELECT source_id, project_id, job_start, job_end, target_end,
       CASE WHEN target_end IS NOT NULL THEN greatest(0, target_end - proven_block) END
         AS blocks_remaining,
       coalesce(job_start <= job_end, false) AS ingest,
       min(coalesce(job_end >= target_end, false)::INT) OVER (PARTITION BY project_id) = 1
         AS closes_range
FROM q
"""

HEAD_LAG_SQL = HEAD_LAG_SQL.format(walk=WALK_SQL, heads=_HEADS_SQL)
PLAN_JOBS_SQL = PLAN_JOBS_SQL.format(walk=WALK_SQL, heads=_HEADS_SQL)


class PlanOutdated(RuntimeError):
    """Configuration or coverage changed after the plan was made."""


def run_bounded_ingest(spark, sources: DataFrame, networks: DataFrame, coverage: DataFrame,
                       heads: DataFrame, events: DataFrame, headers: DataFrame, store: str,
                       planned: DataFrame | None = None):
    """One plan-and-apply run per source against an event store.

    Coverage is the given segments plus those this store already recorded,
    so a rerun resumes at proven + 1. Rows of the planned job are written to
    ``<store>/events`` by (source_id, job_start) with dynamic overwrite, so
    replaying a run rewrites its own partitions; then accepted segments are
    appended to ``<store>/coverage`` (after the data they prove). Sources
    refused by ``finality_filter`` get no segment: blocks beyond the limit
    may still change, so a later run takes the same range again.

    ``planned`` is the ``plan_snapshot`` that the run was approved on; if a
    source has changed since, nothing is written and PlanOutdated is raised.
    Returns (rows of this run, segments with accepted flags, finality refusals).
    """
    root = store.rstrip("/")
    current = coverage
    if path_exists(spark, f"{root}/coverage"):
        current = coverage.unionByName(spark.read.parquet(f"{root}/coverage").select(*coverage.columns))
    if planned is not None:
        moved = state_drift(planned, sources, current).head()
        if moved:
            raise PlanOutdated(f"source {moved['source_id']} changed since planning: {moved['changed']}")
    state = proven_state(sources, current)
    targets = _ingest_targets(sources, networks, current, heads, state) \
        .withColumnRenamed("job_start", "range_lo").withColumnRenamed("job_end", "range_hi")
    selected = select_events(targets, events)
    rows = gated_rows(selected, headers).join(
        targets.select("source_id", F.col("range_lo").alias("job_start")), "source_id")
    stored = write_jobs(rows, f"{root}/events")
    # Only what was ingested is recorded: a segment of another source would hide missing events.
    refusals = finality_filter(sources, networks, heads).where(F.col("verdict") != "ok")
    taken = sources.join(targets.select("source_id"), "source_id", "left_semi").join(refusals, "source_id", "left_anti")
    segments = record_segments(taken, networks, current, heads, events, headers,
                               state.join(taken.select("source_id"), "source_id", "left_semi"))
    append_accepted_segments(segments, sources, f"{root}/coverage")
    written = spark.read.schema(stored.schema).parquet(f"{root}/events").join(
        targets.select("source_id", F.col("range_lo").alias("job_start")), ["source_id", "job_start"],
        "left_semi")
    return written.select("source_id", *EVENT_KEY, "value"), segments, refusals



def gated_sql(selected: str) -> str:
    """DuckDB reference SQL of ``gated_rows`` over a selected-rows query."""
    return f"""
WITH sel AS ({selected}),
canon AS ({CANONICAL_HEADERS_SQL}),
k AS (
  SELECT sel.source_id, sel.chain_id, lower(sel.contract_address) AS contract_address,
         sel.block_number, lower(sel.tx_hash) AS tx_hash, sel.log_index, sel.value, sel.rindexer_id,
         lower(sel.block_hash) = canon.block_hash AS on_canonical,
         count(DISTINCT lower(sel.block_hash)) OVER key AS n_hashes,
         row_number() OVER (PARTITION BY sel.source_id, sel.chain_id, lower(sel.contract_address),
                            sel.block_number, lower(sel.tx_hash), sel.log_index
                            ORDER BY (lower(sel.block_hash) = canon.block_hash) IS NOT TRUE,
                                     sel.rindexer_id, sel.value IS NULL, sel.value) AS rn
  FROM sel LEFT JOIN canon ON canon.chain_id = sel.chain_id AND canon.block_number = sel.block_number
  WINDOW key AS (PARTITION BY sel.source_id, sel.chain_id, lower(sel.contract_address),
                 sel.block_number, lower(sel.tx_hash), sel.log_index))
SELECT source_id, chain_id, contract_address, block_number, tx_hash, log_index, value
FROM k WHERE rn = 1 AND n_hashes = 1 AND on_canonical
"""


BOUNDED_INGEST_SQL = gated_sql(f"""
SELECT r.* FROM ({SELECTED_ROWS_SQL}) r
JOIN ({PLAN_JOBS_SQL}) p ON p.source_id = r.source_id
JOIN event_sources s ON s.source_id = r.source_id
LEFT JOIN networks n ON n.chain_id = s.chain_id
WHERE (s.end_mode = 'pinned' OR n.finality_policy = 'finalized')
  AND p.job_start <= p.job_end AND r.block_number BETWEEN p.job_start AND p.job_end
""")

SNAPSHOT_EXPORT_SQL = f"""
WITH w AS ({WALK_SQL}),
pairs AS (SELECT source_id, unnest(list_distinct(events)) AS event_name FROM event_sources),
c AS (SELECT r.source_id, r.event_name, count(*) AS total_rows,
             count(DISTINCT {{'a': r.chain_id, 'b': lower(r.contract_address), 'c': r.block_number,
                             'd': lower(r.tx_hash), 'e': r.log_index}}) AS distinct_keys
      FROM ({SELECTED_ROWS_SQL}) r JOIN w ON w.source_id = r.source_id
      WHERE r.block_number <= w.proven_block GROUP BY 1, 2)
SELECT p.source_id, p.event_name, coalesce(c.total_rows, 0)::BIGINT AS total_rows,
       coalesce(c.distinct_keys, 0)::BIGINT AS distinct_keys,
       CASE WHEN coalesce(c.total_rows, 0) = coalesce(c.distinct_keys, 0) THEN 'exported'
            ELSE 'source_inconsistent' END AS status
FROM pairs p LEFT JOIN c USING (source_id, event_name)
"""

CLASSIFY_COVERAGE_SQL = f"""
WITH top AS (SELECT chain_id, max(block_number) AS top FROM (
               SELECT chain_id, block_number FROM transfer_logs
               UNION ALL SELECT chain_id, block_number FROM wrap_logs) GROUP BY 1),
pairs AS (SELECT source_id, chain_id, end_mode, end_block, unnest(list_distinct(events)) AS event_name
          FROM event_sources),
cur AS (SELECT source_id, event_name, max(last_synced_block) AS cursor_block FROM sync_cursors
        GROUP BY 1, 2),
cnt AS (SELECT source_id, event_name, count(*) AS n FROM ({SELECTED_ROWS_SQL}) GROUP BY 1, 2),
j AS (SELECT p.source_id, p.event_name, cur.cursor_block, coalesce(cnt.n, 0)::BIGINT AS row_count,
             CASE WHEN p.end_mode = 'pinned' THEN p.end_block ELSE top.top END AS job_end
      FROM pairs p LEFT JOIN top USING (chain_id) LEFT JOIN cur USING (source_id, event_name)
      LEFT JOIN cnt USING (source_id, event_name))
SELECT source_id, event_name, cursor_block, row_count,
       CASE WHEN cursor_block IS NULL THEN 'not_indexed'
            WHEN cursor_block < job_end THEN 'incomplete'
            WHEN row_count = 0 THEN 'complete_empty' ELSE 'complete_with_rows' END AS status
FROM j
"""

ROLLUP_COVERAGE_SQL = f"""
SELECT source_id,
       ['not_indexed', 'incomplete', 'complete_with_rows', 'complete_empty'][
         min(CASE status WHEN 'not_indexed' THEN 1 WHEN 'incomplete' THEN 2
                         WHEN 'complete_with_rows' THEN 3 ELSE 4 END)] AS status,
       min(cursor_block) AS min_cursor, sum(row_count)::BIGINT AS row_count
FROM ({CLASSIFY_COVERAGE_SQL}) GROUP BY source_id
"""

_DISTINCT_SEGMENTS_SQL = """
SELECT source_id, chain_id, start_block, end_block, sh, eh, ph,
       arg_max(row_count, (indexed_at, status, row_count, end_block_timestamp)) AS row_count,
       max(indexed_at) AS indexed_at
FROM (SELECT *, lower(start_block_hash) AS sh, lower(end_block_hash) AS eh,
             lower(start_block_parent_hash) AS ph FROM coverage_segments)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

ATTACH_BOUNDARY_HEADERS_SQL = f"""
WITH s AS ({_DISTINCT_SEGMENTS_SQL}), c AS ({CANONICAL_HEADERS_SQL})
SELECT s.source_id, s.start_block, s.end_block, p.block_hash = s.ph AS parent_hash_ok,
       a.block_hash = s.sh AS start_hash_ok, e.block_hash = s.eh AS end_hash_ok,
       ((p.block_hash IS NULL)::INT + (a.block_hash IS NULL)::INT + (e.block_hash IS NULL)::INT)::INT
         AS missing_headers,
       e.block_timestamp AS end_timestamp
FROM s LEFT JOIN c p ON p.chain_id = s.chain_id AND p.block_number = s.start_block - 1
LEFT JOIN c a ON a.chain_id = s.chain_id AND a.block_number = s.start_block
LEFT JOIN c e ON e.chain_id = s.chain_id AND e.block_number = s.end_block
"""

SEGMENT_ROW_COUNT_AUDIT_SQL = f"""
WITH s AS ({_DISTINCT_SEGMENTS_SQL}),
k AS (SELECT DISTINCT source_id, chain_id, lower(contract_address) AS c, block_number,
             lower(tx_hash) AS t, log_index FROM ({SELECTED_ROWS_SQL})),
a AS (SELECT s.source_id, s.start_block, s.end_block, count(k.block_number) AS actual
      FROM s LEFT JOIN k ON k.source_id = s.source_id
       AND k.block_number BETWEEN s.start_block AND s.end_block
      GROUP BY s.source_id, s.start_block, s.end_block, s.sh, s.eh, s.ph)
SELECT s.source_id, s.start_block, s.end_block, s.row_count AS recorded, a.actual::BIGINT AS actual,
       s.row_count = a.actual AS matches
FROM s JOIN a ON a.source_id = s.source_id AND a.start_block = s.start_block
 AND a.end_block = s.end_block
"""

RECORD_SEGMENT_SQL = f"""
WITH plan AS (SELECT * FROM ({PLAN_JOBS_SQL}) WHERE job_start <= job_end),
w AS ({WALK_SQL}),
seg AS (SELECT DISTINCT source_id, end_block, lower(end_block_hash) AS eh FROM coverage_segments),
c AS ({CANONICAL_HEADERS_SQL}),
cnt AS (SELECT r.source_id, count(*) AS n FROM ({SELECTED_ROWS_SQL}) r JOIN plan p
          ON p.source_id = r.source_id AND r.block_number BETWEEN p.job_start AND p.job_end
        GROUP BY 1),
j AS (
  SELECT p.source_id, p.job_start, p.job_end, s.start_block AS source_start,
         hp.block_hash AS parent_hash, hs.block_hash AS start_hash, he.block_hash AS end_hash,
         coalesce(cnt.n, 0)::BIGINT AS row_count,
         (SELECT min(eh) FROM seg WHERE seg.source_id = p.source_id AND seg.end_block = w.proven_block
          AND w.proven_block >= w.start_block) AS tail_hash
  FROM plan p JOIN event_sources s USING (source_id) JOIN w USING (source_id)
  LEFT JOIN c hp ON hp.chain_id = s.chain_id AND hp.block_number = p.job_start - 1
  LEFT JOIN c hs ON hs.chain_id = s.chain_id AND hs.block_number = p.job_start
  LEFT JOIN c he ON he.chain_id = s.chain_id AND he.block_number = p.job_end
  LEFT JOIN cnt USING (source_id))
SELECT source_id, job_start AS start_block, job_end AS end_block, start_hash AS start_block_hash,
       end_hash AS end_block_hash, parent_hash AS start_block_parent_hash,
       CASE WHEN row_count > 0 THEN 'complete_with_rows' ELSE 'complete_empty' END AS status, row_count,
       parent_hash IS NOT NULL AND start_hash IS NOT NULL AND end_hash IS NOT NULL
         AND (job_start = source_start OR coalesce(parent_hash = tail_hash, false)) AS accepted
FROM j
"""
