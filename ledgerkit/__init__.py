"""Exact analytics over decoded contract events, built on Spark.

The package reads indexer output (event tables, block headers, coverage
segments, configuration and release listings) and expresses every job as
DataFrame operations, so the work is planned by Catalyst and runs on the
executors:

* ``functions``  - Column expressions: exact 256-bit amounts as decimal text,
  sort keys, hex and time helpers.
* ``sources``    - table loading, dataset catalogs, snapshot export.
* ``operators``  - relational jobs: canonical events, supply flows, balances,
  top-k, quality gates, coverage proofs, ingest planning, releases.
* ``plans``      - model ordering, SQL admission and ordering policies,
  query batches with deadlines and row limits.
* ``streaming``  - Structured Streaming jobs for backfill, following a
  finalized head, idempotent appends and incremental daily totals.
"""

from ledgerkit.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
