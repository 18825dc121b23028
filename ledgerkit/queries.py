"""Named jobs over a data folder.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
They are the entry points a scheduler or notebook calls; the logic lives in
``ledgerkit.operators``, ``ledgerkit.plans`` and ``ledgerkit.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import (ageing, amount_views, canonical, columns, counts, coverage, coverage_repair as repairs, forks, gates, holders,
                                 ingest, project_ingest as project_runs, release, rings, selection, supply, topk, tracing)
from ledgerkit.session import apply_settings, scratch_path
from ledgerkit.sources import catalog
from ledgerkit.sources.catalog import snapshot_catalog as _catalog
from ledgerkit.sources.tables import PROJECT_TABLES, Tables, table_path


def _t(spark: SparkSession, folder: str) -> Tables:
    # Results must not depend on the caller's session: pin UTC, ANSI and the
    # other settings every job relies on before building any plan.
    apply_settings(spark)
    return Tables(spark, folder)


# ----------------------------------------------------------- amounts

def amount_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer row with its canonical amount text and validity."""
    return amount_views.amount_validate(_t(spark, folder).transfer_logs)


def amount_sort_key(spark: SparkSession, folder: str) -> DataFrame:
    """The 79-character sort key of every distinct valid amount."""
    return amount_views.amount_sort_keys(_t(spark, folder).transfer_logs)


def amount_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Chart magnitude (value / 10^6) of every distinct valid amount."""
    return amount_views.amounts_to_double(_t(spark, folder).transfer_logs)


def round_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct amount rounded from 6 to 2 places, half away from zero."""
    return amount_views.rounded_amounts(_t(spark, folder).transfer_logs)


def scale_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct wrap amount rendered exactly at 18 decimals."""
    return amount_views.scaled_amounts(_t(spark, folder).wrap_logs)


def display_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of every distinct transfer (6 decimals) and wrap (18) amount."""
    t = _t(spark, folder)
    return amount_views.displayed_amounts(t.transfer_logs, t.wrap_logs)


def short_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Display form of every distinct transaction hash."""
    return amount_views.short_hashes(_t(spark, folder).transfer_logs)


def order_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The hot token's canonical transfers with their position in numeric order."""
    t = _t(spark, folder)
    return amount_views.order_by_amount(t.transfer_logs, t.block_headers)


def sort_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw amount texts in a total order: integers first, then text."""
    return amount_views.sort_values(_t(spark, folder).transfer_logs)


# ----------------------------------------------------------- supply

def total_minted(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total minted of the hot token per chain."""
    t = _t(spark, folder)
    return supply.total_minted(t.transfer_logs, t.block_headers)


def total_burned(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total burned of the hot token per chain."""
    t = _t(spark, folder)
    return supply.total_burned(t.transfer_logs, t.block_headers)


def net_change(spark: SparkSession, folder: str) -> DataFrame:
    """Exact minted minus burned of the hot token per chain."""
    t = _t(spark, folder)
    return supply.net_change(t.transfer_logs, t.block_headers)


def daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and UTC day: exact minted and burned amounts and event counts."""
    t = _t(spark, folder)
    return supply.daily_flow(t.transfer_logs, t.block_headers)


def daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and UTC day: mint and burn event counts."""
    t = _t(spark, folder)
    return supply.daily_events(t.transfer_logs, t.block_headers)


def cumulative_net(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: running net issuance."""
    t = _t(spark, folder)
    return supply.cumulative_net(t.transfer_logs, t.block_headers)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per mint or burn event: running supply change in chain order."""
    t = _t(spark, folder)
    return supply.running_total(t.transfer_logs, t.block_headers)


def largest_mints(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 largest mints of the hot token per chain."""
    t = _t(spark, folder)
    return topk.largest_mints(t.transfer_logs, t.block_headers)


# ----------------------------------------------------------- balances


def top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: the 20 addresses with the largest net change."""
    t = _t(spark, folder)
    return topk.top_holders(t.transfer_logs, t.block_headers)


def top_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: the 10 largest canonical transfers."""
    t = _t(spark, folder)
    return topk.top_transfers(t.transfer_logs, t.block_headers)


def holder_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per token and UTC day: holders, what they hold, who came and who went."""
    t = _t(spark, folder)
    return holders.holder_history(t.transfer_logs, t.block_headers)


def minted_token_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per token and address that minted tokens can have reached: the transfer that first brought them."""
    t = _t(spark, folder)
    return tracing.minted_token_trace(t.transfer_logs, t.block_headers)


def coverage_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Block ranges whose proof is missing, broken or outdated, ingested and proven again."""
    t = _t(spark, folder)
    return repairs.repair_coverage(t.event_sources, t.coverage_segments, selection.unified_events(t.transfer_logs, t.wrap_logs),
                                   t.block_headers, scratch_path(spark, "coverage-repair"))


def holding_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per token and day of receipt: what its receivers still hold, oldest receipts spent first."""
    t = _t(spark, folder)
    return ageing.holding_age(t.transfer_logs, t.block_headers)


def circular_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: rings of addresses among which it can go round, and what each member moves inside its ring."""
    t = _t(spark, folder)
    return rings.circular_flows(t.transfer_logs, t.block_headers)


def largest_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: the 5 largest deposits."""
    return topk.largest_deposits(_t(spark, folder).wrap_logs)


# ----------------------------------------------------------- events and gates

def canonical_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transfer events, written by chain and block range and read back."""
    t = _t(spark, folder)
    path = scratch_path(spark, "canonical-events")
    canonical.write_canonical_events(canonical.canonical_events(t.transfer_logs, t.block_headers), path)
    stored = spark.read.parquet(path).withColumn("chain_id", F.col("chain_id").cast("int"))
    return stored.select(*canonical.CANONICAL_COLUMNS)


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dataset (transfer, deposit, withdrawal) and chain."""
    t = _t(spark, folder)
    return counts.event_count(t.transfer_logs, t.wrap_logs)


def cross_dataset_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: transfer rows, wrap rows and their sum."""
    t = _t(spark, folder)
    return counts.cross_dataset_totals(t.transfer_logs, t.wrap_logs)


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain, UTC day and hour: rows and distinct transactions."""
    return counts.hourly_activity(_t(spark, folder).transfer_logs)


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: rows and distinct composite keys, NULL members as values."""
    return gates.distinct_keys(_t(spark, folder).transfer_logs)


def uniqueness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per token: rows against distinct event keys."""
    return gates.uniqueness_gate(_t(spark, folder).transfer_logs)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys repeated under one block hash."""
    return gates.duplicate_keys(_t(spark, folder).transfer_logs)


def reorg_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys of both tables seen under two or more block hashes."""
    t = _t(spark, folder)
    return gates.reorg_conflicts(t.transfer_logs, t.wrap_logs)


def orphaned_block_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and day: rows off the canonical block and rows without a header."""
    t = _t(spark, folder)
    return gates.orphaned_block_events(t.transfer_logs, t.wrap_logs, t.block_headers)


def header_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken parent links between canonical headers and competing headers."""
    return gates.header_chain_check(_t(spark, folder).block_headers)


# ----------------------------------------------------------- columns

HIDDEN_NAMES = ["Network", "CHAIN_ID", "tx_Index", "no_such_column"]
SEARCH_NEEDLE = "  DeAd "
SEARCH_COLUMNS = ["contract_address", "from_address", "to_address", "value", "tx_hash"]


def hide_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The transfer table with named columns hidden, ignoring case."""
    return columns.hide_columns(_t(spark, folder).transfer_logs, HIDDEN_NAMES)


def row_text_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows whose visible text contains the search needle."""
    rows = columns.row_text_filter(_t(spark, folder).transfer_logs, SEARCH_NEEDLE, SEARCH_COLUMNS)
    return rows.select("rindexer_id")


def normalise_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows with addresses and hashes lowercased."""
    rows = columns.normalise_hex_columns(_t(spark, folder).transfer_logs)
    return rows.select("rindexer_id", "contract_address", "from_address", "to_address", "tx_hash",
                       "block_hash", "block_number", "value")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per transfer column: whether it reads as numbers, and its kind."""
    return columns.profile_columns(_t(spark, folder).transfer_logs)


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of every table, read from the schemas."""
    t = _t(spark, folder)
    return _catalog(spark, {name: t.get(name) for name in PROJECT_TABLES})


# ----------------------------------------------------------- selection and coverage

def _events(t: Tables) -> DataFrame:
    return selection.unified_events(t.transfer_logs, t.wrap_logs)


def select_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events each source asks for: one row per (source, event row)."""
    t = _t(spark, folder)
    return selection.select_events(t.event_sources, _events(t)) \
        .select("source_id", "rindexer_id", "event_name", "chain_id", "block_number")


def last_proven_block(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: end of the hash-joined run of segments from its start."""
    t = _t(spark, folder)
    return coverage.last_proven_block(t.event_sources, t.coverage_segments)


def coverage_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: required end, completeness and the reason if incomplete."""
    t = _t(spark, folder)
    return coverage.coverage_verdict(t.event_sources, t.coverage_segments)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: start, proven end and complete or incomplete."""
    t = _t(spark, folder)
    return coverage.coverage_report(t.event_sources, t.coverage_segments)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Block intervals of each source's required range that no segment covers."""
    t = _t(spark, folder)
    return coverage.coverage_gaps(t.event_sources, t.coverage_segments)


def promotion_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Sources whose incomplete coverage blocks a release."""
    t = _t(spark, folder)
    return coverage.promotion_gate(t.event_sources, t.coverage_segments)


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and per project: data-through block, its time, indexing time."""
    t = _t(spark, folder)
    return coverage.freshness(t.event_sources, t.coverage_segments)


def attach_boundary_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: checks against its parent, start and end headers."""
    t = _t(spark, folder)
    return coverage.attach_boundary_headers(t.coverage_segments, t.block_headers)


def segment_row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: recorded row count against the events inside it."""
    t = _t(spark, folder)
    return coverage.segment_row_count_audit(t.event_sources, t.coverage_segments, _events(t))


def classify_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and event: indexer cursor status."""
    t = _t(spark, folder)
    return ingest.classify_coverage(t.event_sources, t.sync_cursors, _events(t))


def rollup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: worst cursor status, smallest cursor, summed rows."""
    return ingest.rollup_coverage(classify_coverage(spark, folder))


# ----------------------------------------------------------- ingest planning

def finality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: highest block it may ingest, or why not."""
    t = _t(spark, folder)
    return ingest.finality_filter(t.event_sources, t.networks, t.head_observations)


def plan_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: the next bounded ingest job."""
    t = _t(spark, folder)
    return ingest.plan_jobs(t.event_sources, t.networks, t.coverage_segments, t.head_observations)


def head_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: blocks and seconds its proven data trails the head."""
    t = _t(spark, folder)
    return ingest.head_lag(t.event_sources, t.networks, t.coverage_segments, t.head_observations)


def record_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per planned source: the next coverage segment and whether it is accepted; accepted ones are stored after their events."""
    t = _t(spark, folder)
    return ingest.append_next_segments(t.event_sources, t.networks, t.coverage_segments, t.head_observations, _events(t),
                                       t.block_headers, scratch_path(spark, "segments"))


def bounded_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One plan-and-apply run per source; returns the rows it appended."""
    t = _t(spark, folder)
    rows, _, _ = ingest.run_bounded_ingest(
        spark, t.event_sources, t.networks, t.coverage_segments, t.head_observations, _events(t),
        t.block_headers, scratch_path(spark, "bounded-ingest"))
    return rows


def project_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One run per project, all its sources or none: what it took in, or which source refused it."""
    t = _t(spark, folder)
    return project_runs.run_projects(t.event_sources, t.networks, t.coverage_segments, t.head_observations, _events(t),
                                     t.block_headers, scratch_path(spark, "project-ingest"))


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Gate every (source, event) and write the snapshots that pass."""
    t = _t(spark, folder)
    events = _events(t)
    gate = ingest.snapshot_gate(t.event_sources, t.coverage_segments, events)
    written = ingest.export_snapshots(t.event_sources, t.coverage_segments, events, gate,
                                      scratch_path(spark, "snapshots"))
    return written.select("source_id", "event_name", "total_rows", "distinct_keys", "status")


# ----------------------------------------------------------- releases

def verify_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: manifest entry against stored file."""
    t = _t(spark, folder)
    return release.verify_release_files(t.release_entries, t.stored_objects)


def import_release(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: imported, with its datasets as sources, or refused with the first failing reason."""
    t = _t(spark, folder)
    return release.take_over_releases(t.release_entries, t.stored_objects, scratch_path(spark, "imports"))


def fork_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Per release document: forked, or refused with the first failing check."""
    t = _t(spark, folder)
    return forks.write_forks(t.release_documents, t.stored_objects, scratch_path(spark, "forks"))


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: files, bytes, dataset bytes and the size refusal."""
    return release.release_manifest(_t(spark, folder).release_entries)


def content_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: one SHA-256 over project, mode and sorted file checksums."""
    return release.content_digest(_t(spark, folder).release_entries)


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-insensitive content fingerprint of each event table."""
    t = _t(spark, folder)
    return release.dataset_fingerprint(t.transfer_logs, "transfer_logs") \
        .unionByName(release.dataset_fingerprint(t.wrap_logs, "wrap_logs"))


# ----------------------------------------------------------- models, policies, batches


def amount_columns_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Declared raw-amount columns of every query."""
    return catalog.amount_columns_catalog(_t(spark, folder).project_queries)


LOG_COLUMNS = ["tx_hash", "block_number", "block_timestamp", "block_hash", "network", "tx_index", "log_index", "chain_id"]
TRANSFER_COLUMNS = ["rindexer_id", "contract_address", "from_address", "to_address", "value", *LOG_COLUMNS]
WRAP_COLUMNS = ["rindexer_id", "contract_address", "event_name", "account", "wad", *LOG_COLUMNS]


def assert_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Declared row count and column list checks per dataset."""
    t = _t(spark, folder)
    checks = [("transfer_logs", t.transfer_logs, 1000, TRANSFER_COLUMNS),
              ("wrap_logs", t.wrap_logs, 1000, WRAP_COLUMNS)]
    return catalog.assert_datasets(checks)


# ----------------------------------------------------------- streams
