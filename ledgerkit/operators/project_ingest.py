"""One ingest run for each project: all its sources or none.

A run goes through four steps whose order keeps the store sound if it stops in
between. Projects that may not run are set aside before anything is written;
events are appended; then the coverage that they prove is recorded; and projects
that are complete by then get their snapshots. A repeated run writes the
same events to the same place, and finds nothing to do once their coverage is recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.coverage import WALK_SQL, coverage_verdict, proven_state
from ledgerkit.operators.ingest import (BOUNDED_INGEST_SQL, FINALITY_FILTER_SQL, PLAN_JOBS_SQL, export_snapshots, finality_filter,
                                        plan_jobs, run_bounded_ingest, snapshot_gate, state_drift)
from ledgerkit.session import checkpoint_dir, path_exists


def blocked_projects(sources: DataFrame, networks: DataFrame, heads: DataFrame, state: DataFrame, drift: DataFrame | None = None) -> DataFrame:
    """(project_id, blocked_by, reason) of each project that may not run, with the first source that stands in its way.

    A source does if ``finality_filter`` refuses it, unless it is pinned and proven to its end, or if it changed since
    planning (``drift``, a result of ``state_drift``; reason 'outdated').
    """
    proven_to_end = (F.col("end_mode") == "pinned") & (F.col("proven_block") >= F.col("end_block"))
    open_sources = state.where(~F.coalesce(proven_to_end, F.lit(False))).select("source_id")
    blocks = finality_filter(sources, networks, heads).where("verdict <> 'ok'").join(open_sources, "source_id", "left_semi") \
        .select("source_id", F.col("verdict").alias("reason"))
    if drift is not None:
        blocks = drift.select("source_id", F.lit("outdated").alias("reason")).unionByName(blocks)
    first = F.min_by(F.struct(F.col("source_id").alias("blocked_by"), "reason"), F.struct("source_id", F.col("reason") != "outdated"))
    return blocks.join(sources.select("source_id", "project_id"), "source_id") \
        .groupBy("project_id").agg(first.alias("b")).select("project_id", "b.*")


def recorded_coverage(spark: SparkSession, coverage: DataFrame, store: str) -> DataFrame:
    """The given coverage and what runs on this store have recorded since."""
    if not path_exists(spark, f"{store}/coverage"):
        return coverage
    return coverage.unionByName(spark.read.parquet(f"{store}/coverage").select(*coverage.columns))


def run_projects(sources: DataFrame, networks: DataFrame, coverage: DataFrame, heads: DataFrame, events: DataFrame,
                 headers: DataFrame, store: str, planned: DataFrame | None = None) -> DataFrame:
    """Take the next range of every project's sources into ``store``; returns a row for each project.

    Status is 'refused', with the source that blocks the project and why; 'closed' if all sources reach their
    targets; else 'open'. ``planned``: the ``plan_snapshot`` that the runs were approved on. Segments that
    don't join the proven tail aren't recorded, so their range comes up again. Snapshots of closed, complete
    projects go to ``store``/snapshots, in a folder named for the project and for what was proven.
    """
    spark = sources.sparkSession
    checkpoint_dir(spark)
    current = recorded_coverage(spark, coverage, store)
    state = proven_state(sources, current)
    drift = state_drift(planned, sources, current) if planned is not None else None
    blocked = blocked_projects(sources, networks, heads, state, drift).checkpoint()
    plan = plan_jobs(sources, networks, current, heads, state).checkpoint()
    allowed = sources.join(blocked, "project_id", "left_anti").checkpoint()

    rows, _, _ = run_bounded_ingest(spark, allowed, networks, coverage, heads, events, headers, store)
    taken = rows.join(allowed.select("source_id", "project_id"), "source_id").groupBy("project_id").agg(F.count("*").alias("events"))
    planned_sources = plan.groupBy("project_id").agg(F.count_if("ingest").alias("ingested_sources"), F.bool_and("closes_range").alias("closed"))
    runs = planned_sources.join(blocked, "project_id", "left").join(taken, "project_id", "left")
    ran = F.col("blocked_by").isNull()
    report = runs.select(
        "project_id", F.when(~ran, "refused").when(F.col("closed"), "closed").otherwise("open").alias("status"), "blocked_by", "reason",
        F.when(ran, F.col("ingested_sources")).otherwise(0).alias("ingested_sources"),
        F.when(ran, F.coalesce("events", F.lit(0))).otherwise(0).alias("events")).checkpoint()
    _export_complete(allowed.join(report.where("status = 'closed'"), "project_id", "left_semi"),
                     recorded_coverage(spark, coverage, store), events, store)
    return report


def _export_complete(closed: DataFrame, coverage: DataFrame, events: DataFrame, store: str) -> None:
    """Snapshots of the projects whose sources are all complete, unless they exist for the same proven blocks."""
    incomplete = coverage_verdict(closed, coverage).where("not complete").select("source_id")
    short = closed.join(incomplete, "source_id", "left_semi").select("project_id")
    proven = proven_state(closed.join(short, "project_id", "left_anti"), coverage)
    state = F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("source_id", "proven_block")))), 256)
    for project in proven.groupBy("project_id").agg(state.alias("state")).toLocalIterator():
        path = f"{store}/snapshots/{project['project_id']}-{project['state'][:12]}"
        if not path_exists(closed.sparkSession, f"{path}/_SUCCESS"):
            own = closed.where(F.col("project_id") == project["project_id"])
            export_snapshots(own, coverage, events, snapshot_gate(own, coverage, events), path)


PROJECT_INGEST_SQL = f"""
WITH plan AS ({PLAN_JOBS_SQL}), taken AS ({BOUNDED_INGEST_SQL}), walk AS ({WALK_SQL}),
blocks AS (
  SELECT s.project_id, min(s.source_id) AS blocked_by, arg_min(f.verdict, s.source_id) AS reason
  FROM ({FINALITY_FILTER_SQL}) f JOIN event_sources s USING (source_id) JOIN walk w USING (source_id)
  WHERE f.verdict <> 'ok' AND NOT (s.end_mode = 'pinned' AND w.proven_block >= s.end_block) GROUP BY 1),
runs AS (
  SELECT p.project_id, count(*) FILTER (WHERE p.ingest) AS ingested, bool_and(p.closes_range) AS closed,
         (SELECT count(*) FROM taken t JOIN event_sources s USING (source_id) WHERE s.project_id = p.project_id) AS events
  FROM plan p GROUP BY 1)
SELECT r.project_id, CASE WHEN b.blocked_by IS NOT NULL THEN 'refused' WHEN r.closed THEN 'closed' ELSE 'open' END AS status,
       b.blocked_by, b.reason, CASE WHEN b.blocked_by IS NULL THEN r.ingested ELSE 0 END::BIGINT AS ingested_sources,
       CASE WHEN b.blocked_by IS NULL THEN r.events ELSE 0 END::BIGINT AS events
FROM runs r LEFT JOIN blocks b USING (project_id)
"""
