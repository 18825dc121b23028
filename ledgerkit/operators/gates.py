"""Quality gates over event tables: uniqueness, copies, reorgs, orphans.

Every gate is a group-by on the event key or a coarser key with
partial aggregation; distinct counts are planned by Spark as a two-level
aggregation, so a hot contract does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.functions.timefmt import utc_day
from ledgerkit.operators.canonical import (CANONICAL_HEADERS_SQL, EVENT_KEY, canonical_headers,
                                           event_key)


def keyed(df: DataFrame, *extra) -> DataFrame:
    """Event key columns plus the lowercased block hash and extra columns."""
    return df.select(*event_key(df), normalise_hex("block_hash").alias("block_hash"), *extra)


def uniqueness_gate(transfers: DataFrame) -> DataFrame:
    """Per (chain, lower contract): rows against distinct event keys."""
    rows = keyed(transfers)
    return rows.groupBy("chain_id", "contract_address").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct("block_number", "tx_hash", "log_index")).alias("distinct_keys")) \
        .withColumn("consistent", F.col("total_rows") == F.col("distinct_keys"))


def distinct_keys(transfers: DataFrame) -> DataFrame:
    """Per chain: rows and distinct composite keys, NULL members as values.

    The key is compared as a struct, so a NULL member is a value rather than
    a reason to skip the row.
    """
    key = F.struct("contract_address", "block_number", "tx_hash", "log_index")
    return transfers.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_distinct(key).alias("distinct_keys"))


def duplicate_keys(transfers: DataFrame) -> DataFrame:
    """Keys with two or more rows, all under one block hash: copies to drop."""
    per_key = keyed(transfers).groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.min("block_hash") == F.max("block_hash")).alias("_one_hash"))
    return per_key.where((F.col("n_rows") >= 2) & F.col("_one_hash")).drop("_one_hash")


def reorg_keys(df: DataFrame) -> DataFrame:
    """Keys of one table seen under two or more distinct block hashes."""
    per_key = keyed(df).groupBy(*EVENT_KEY).agg(
        F.count_distinct("block_hash").alias("n_hashes"), F.count(F.lit(1)).alias("n_rows"))
    return per_key.where(F.col("n_hashes") >= 2)


def reorg_conflicts(transfers: DataFrame, wraps: DataFrame) -> DataFrame:
    """Reorganised keys of both event tables, tagged with their table."""
    t = reorg_keys(transfers).select(F.lit("transfer_logs").alias("source_table"), "*")
    w = reorg_keys(wraps).select(F.lit("wrap_logs").alias("source_table"), "*")
    return t.unionByName(w)


def reorg_free_wraps(wraps: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Wrap rows with exact copies collapsed and reorganised keys removed.

    Copies (same rindexer_id) collapse in a partial aggregation, so even a
    key repeated a billion times leaves each map task as one row; keys whose
    rows carry more than one block hash (smallest differs from largest) are
    dropped with a semi-join. Among copies a row with an amount wins;
    ``extra`` columns of that row are carried along.
    """
    rows = keyed(wraps, "rindexer_id", "event_name", "wad", *extra)
    pick = F.min(F.struct(F.col("wad").isNull().alias("_no_wad"), "wad", "event_name",
                          "block_hash", *extra)).alias("r")
    once = rows.groupBy(*EVENT_KEY, "rindexer_id").agg(pick) \
        .select(*EVENT_KEY, "rindexer_id", "r.event_name", "r.wad", "r.block_hash",
                *[f"r.{c}" for c in extra])
    single = once.groupBy(*EVENT_KEY).agg(F.min("block_hash").alias("_lo"),
                                          F.max("block_hash").alias("_hi")) \
        .where(F.col("_lo") == F.col("_hi")).select(*EVENT_KEY)
    return once.join(single, list(EVENT_KEY), "left_semi") \
        .select(*EVENT_KEY, "rindexer_id", "event_name", "wad", *extra)


def orphaned_block_events(transfers: DataFrame, wraps: DataFrame,
                          headers: DataFrame) -> DataFrame:
    """Per (chain, UTC day): rows off the canonical block and rows unheaded."""
    cols = ["chain_id", "block_number", "block_hash", "block_timestamp"]
    rows = transfers.select(*cols).unionByName(wraps.select(*cols))
    canon = canonical_headers(headers).select(
        "chain_id", "block_number", F.col("block_hash").alias("_canonical"))
    joined = rows.join(canon, ["chain_id", "block_number"], "left")
    unheaded = F.col("_canonical").isNull()
    orphaned = ~unheaded & (normalise_hex("block_hash") != F.col("_canonical"))
    out = joined.groupBy("chain_id", utc_day("block_timestamp").alias("day")).agg(
        F.count(F.when(orphaned, 1)).alias("orphaned"),
        F.count(F.when(unheaded, 1)).alias("unheaded"))
    return out.where((F.col("orphaned") > 0) | (F.col("unheaded") > 0))


def header_chain_check(headers: DataFrame) -> DataFrame:
    """Broken parent links between canonical headers, and competing hashes.

    'broken_link': the predecessor block has a canonical header whose hash
    is not this header's parent. 'competing': two or more distinct hashes
    were fetched for one block.
    """
    canon = canonical_headers(headers)
    prev = canon.select("chain_id", (F.col("block_number") + 1).alias("block_number"),
                        F.col("block_hash").alias("_prev_hash"))
    broken = canon.join(prev, ["chain_id", "block_number"]) \
        .where(F.col("parent_hash") != F.col("_prev_hash")) \
        .select("chain_id", "block_number", F.lit("broken_link").alias("kind"))
    competing = headers.groupBy("chain_id", "block_number") \
        .agg(F.count_distinct(normalise_hex("block_hash")).alias("_n")) \
        .where(F.col("_n") >= 2).select("chain_id", "block_number", F.lit("competing").alias("kind"))
    return broken.unionByName(competing)


_KEY_SQL = "chain_id, lower(contract_address) AS contract_address, block_number, lower(tx_hash) AS tx_hash, log_index"

UNIQUENESS_GATE_SQL = """
SELECT chain_id, lower(contract_address) AS contract_address, count(*)::BIGINT AS total_rows,
       count(DISTINCT (block_number, lower(tx_hash), log_index))::BIGINT AS distinct_keys,
       count(*) = count(DISTINCT (block_number, lower(tx_hash), log_index)) AS consistent
FROM transfer_logs GROUP BY 1, 2
"""

DISTINCT_KEYS_SQL = """
SELECT chain_id, count(*)::BIGINT AS total,
       count(DISTINCT {'a': contract_address, 'b': block_number, 'c': tx_hash, 'd': log_index})::BIGINT
         AS distinct_keys
FROM transfer_logs GROUP BY 1
"""

DUPLICATE_KEYS_SQL = f"""
SELECT {_KEY_SQL}, count(*)::BIGINT AS n_rows FROM transfer_logs GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 2 AND count(DISTINCT lower(block_hash)) = 1
"""

REORG_CONFLICTS_SQL = f"""
SELECT 'transfer_logs' AS source_table, {_KEY_SQL},
       count(DISTINCT lower(block_hash))::BIGINT AS n_hashes, count(*)::BIGINT AS n_rows
FROM transfer_logs GROUP BY 2, 3, 4, 5, 6 HAVING count(DISTINCT lower(block_hash)) >= 2
UNION ALL
SELECT 'wrap_logs', {_KEY_SQL}, count(DISTINCT lower(block_hash))::BIGINT, count(*)::BIGINT
FROM wrap_logs GROUP BY 2, 3, 4, 5, 6 HAVING count(DISTINCT lower(block_hash)) >= 2
"""

ORPHANED_BLOCK_EVENTS_SQL = f"""
WITH r AS (SELECT chain_id, block_number, block_hash, block_timestamp FROM transfer_logs
           UNION ALL SELECT chain_id, block_number, block_hash, block_timestamp FROM wrap_logs)
SELECT r.chain_id, strftime(r.block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
       count(*) FILTER (WHERE h.block_hash IS NOT NULL AND lower(r.block_hash) <> h.block_hash)::BIGINT
         AS orphaned,
       count(*) FILTER (WHERE h.block_hash IS NULL)::BIGINT AS unheaded
FROM r LEFT JOIN ({CANONICAL_HEADERS_SQL}) h
  ON r.chain_id = h.chain_id AND r.block_number = h.block_number
GROUP BY 1, 2 HAVING orphaned > 0 OR unheaded > 0
"""

HEADER_CHAIN_CHECK_SQL = f"""
WITH c AS ({CANONICAL_HEADERS_SQL})
SELECT h.chain_id, h.block_number, 'broken_link' AS kind FROM c h JOIN c p
  ON h.chain_id = p.chain_id AND h.block_number - 1 = p.block_number
WHERE h.parent_hash <> p.block_hash
UNION ALL
SELECT chain_id, block_number, 'competing' FROM block_headers GROUP BY 1, 2
HAVING count(DISTINCT lower(block_hash)) >= 2
"""
