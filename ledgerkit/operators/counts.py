"""Headline counts: per dataset, across datasets, per UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.functions.timefmt import utc_day, utc_hour


def event_count(transfers: DataFrame, wraps: DataFrame) -> DataFrame:
    """Rows per (dataset, chain); counts as decimal text like all results."""
    t = transfers.groupBy("chain_id").count().select(F.lit("transfer").alias("dataset"), "chain_id", "count")
    w = wraps.where(F.col("event_name").isin("Deposit", "Withdrawal")) \
        .groupBy(F.lower("event_name").alias("dataset"), "chain_id").count()
    return t.unionByName(w).select("dataset", "chain_id", F.col("count").cast("string").alias("n"))


def cross_dataset_totals(transfers: DataFrame, wraps: DataFrame) -> DataFrame:
    """Per chain in either table: transfers, wraps and their sum, as text."""
    t = transfers.groupBy("chain_id").agg(F.count(F.lit(1)).alias("t"))
    w = wraps.groupBy("chain_id").agg(F.count(F.lit(1)).alias("w"))
    both = t.join(w, "chain_id", "full")
    tc, wc = F.coalesce("t", F.lit(0)), F.coalesce("w", F.lit(0))
    return both.select("chain_id", tc.cast("string").alias("transfers"),
                       wc.cast("string").alias("wraps"), (tc + wc).cast("string").alias("total"))


def hourly_activity(transfers: DataFrame) -> DataFrame:
    """Per (chain, UTC day, UTC hour): rows and distinct lowercased tx hashes."""
    return transfers.groupBy("chain_id", utc_day("block_timestamp").alias("day"),
                             utc_hour("block_timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_distinct(normalise_hex("tx_hash")).alias("distinct_tx"))


EVENT_COUNT_SQL = """
SELECT 'transfer' AS dataset, chain_id, count(*)::VARCHAR AS n FROM transfer_logs GROUP BY chain_id
UNION ALL
SELECT lower(event_name), chain_id, count(*)::VARCHAR FROM wrap_logs
WHERE event_name IN ('Deposit', 'Withdrawal') GROUP BY 1, 2
"""

CROSS_DATASET_TOTALS_SQL = """
WITH t AS (SELECT chain_id, count(*) AS n FROM transfer_logs GROUP BY 1),
     w AS (SELECT chain_id, count(*) AS n FROM wrap_logs GROUP BY 1)
SELECT coalesce(t.chain_id, w.chain_id) AS chain_id, coalesce(t.n, 0)::VARCHAR AS transfers,
       coalesce(w.n, 0)::VARCHAR AS wraps, (coalesce(t.n, 0) + coalesce(w.n, 0))::VARCHAR AS total
FROM t FULL OUTER JOIN w ON t.chain_id = w.chain_id
"""

HOURLY_ACTIVITY_SQL = """
SELECT chain_id, strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
       hour(block_timestamp AT TIME ZONE 'UTC')::BIGINT AS hour, count(*)::BIGINT AS n,
       count(DISTINCT lower(tx_hash))::BIGINT AS distinct_tx
FROM transfer_logs GROUP BY 1, 2, 3
"""
