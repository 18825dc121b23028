"""Canonical blocks and canonical events.

An indexer leaves repeated rows, rows of reorganised blocks and rows whose
block header is missing. The canonical header of a block is its most
recently fetched header row; an event is kept only when it carries that
header's hash, and one row per event key survives (the earliest ingested).

At scale both steps are hash aggregations with map-side partial
aggregation (``max`` of a struct, ``min`` of a struct), joined on
(chain_id, block_number), so no step funnels a block, key or contract into a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import ZERO_ADDRESS, parse_amount
from ledgerkit.functions.hexutil import normalise_hex

EVENT_KEY = ("chain_id", "contract_address", "block_number", "tx_hash", "log_index")


def event_key(df: DataFrame) -> list[Column]:
    """(chain_id, lower contract, block_number, lower tx_hash, log_index)."""
    return [df["chain_id"].alias("chain_id"),
            normalise_hex(df["contract_address"]).alias("contract_address"),
            df["block_number"].alias("block_number"),
            normalise_hex(df["tx_hash"]).alias("tx_hash"),
            df["log_index"].alias("log_index")]


def canonical_headers(headers: DataFrame) -> DataFrame:
    """One row per (chain_id, block_number): the latest fetched header.

    Columns: chain_id, block_number, block_hash, parent_hash (lowercased),
    block_timestamp. Ties on fetched_at go to the larger hash so the choice
    is deterministic.
    """
    latest = F.max(F.struct(
        F.col("fetched_at"),
        normalise_hex("block_hash").alias("block_hash"),
        normalise_hex("parent_hash").alias("parent_hash"),
        F.col("block_timestamp"))).alias("h")
    return (headers.groupBy("chain_id", "block_number").agg(latest)
            .select("chain_id", "block_number", "h.block_hash", "h.parent_hash",
                    "h.block_timestamp"))


CANONICAL_COLUMNS = ("chain_id", "contract_address", "block_number", "tx_hash", "log_index",
                     "rindexer_id", "from_address", "to_address", "value", "block_timestamp")


def canonical_events(transfers: DataFrame, headers: DataFrame,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean transfer events: one row per event key on the canonical block.

    Rows whose lowercased block_hash differs from the canonical header hash,
    and rows of blocks without a header, are dropped; among the rest the row
    with the smallest rindexer_id represents its key. Hex columns are
    lowercased; value is kept as given. ``extra`` columns of the chosen row
    (such as tx_index) are carried along.
    """
    canon = canonical_headers(headers).select(
        "chain_id", "block_number", F.col("block_hash").alias("_canonical_hash"))
    rows = transfers.select(
        *event_key(transfers), "rindexer_id",
        normalise_hex("from_address").alias("from_address"),
        normalise_hex("to_address").alias("to_address"),
        "value", "block_timestamp", *extra, normalise_hex("block_hash").alias("_hash"))
    kept = rows.join(canon, ["chain_id", "block_number"]) \
        .where(F.col("_hash") == F.col("_canonical_hash"))
    carried = ("rindexer_id", "from_address", "to_address", "value", "block_timestamp", *extra)
    first = F.min(F.struct(*carried)).alias("r")
    return (kept.groupBy(*EVENT_KEY).agg(first)
            .select(*EVENT_KEY, *[f"r.{c}" for c in carried]))


def write_canonical_events(events: DataFrame, path: str, block_span: int = 100_000,
                           mode: str = "overwrite", only_these_ranges: bool = False, in_ranges: bool = False) -> None:
    """Write clean events partitioned by chain and block range.

    Each block range of ``block_span`` blocks becomes one folder per chain, so
    block-range filters prune whole folders and per-range rewrites stay
    local. With ``only_these_ranges``, ranges without events here keep their files.
    Events that come from such a table lie by range already; ``in_ranges`` writes them without moving them between tasks.
    """
    ranged = events.withColumn("block_range", F.floor(F.col("block_number") / block_span).cast("bigint"))
    ((ranged if in_ranges else ranged.hint("rebalance", "chain_id", "block_range"))
     .sortWithinPartitions("block_number")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_these_ranges else "static")
     .partitionBy("chain_id", "block_range").parquet(path))


def hot_token(transfers: DataFrame) -> DataFrame:
    """One row: the most frequent lowercased contract_address (ties: smallest).

    The count per contract is a partial aggregation; only the distinct
    contracts reach the top-1 step.
    """
    counts = transfers.groupBy(normalise_hex("contract_address").alias("contract_address")).count()
    return counts.orderBy(F.col("count").desc(), F.col("contract_address").asc()) \
        .limit(1).select("contract_address")


def only_hot_token(transfers: DataFrame) -> DataFrame:
    """Transfer rows of the hot token only.

    The contract is part of the event key, so filtering before
    canonicalisation keeps exactly the same events while the key shuffle
    carries only the hot token's rows. The filter side is one row.
    """
    hot = F.broadcast(hot_token(transfers).withColumnRenamed("contract_address", "_hot"))
    return transfers.join(hot, normalise_hex(transfers["contract_address"]) == F.col("_hot"),
                          "left_semi")


def hot_token_flows(transfers: DataFrame, headers: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Canonical events of the hot token with mint and burn flags.

    Columns of ``canonical_events`` plus ``amount`` (canonical value or
    NULL), ``is_mint`` (from the zero address) and ``is_burn`` (to the zero
    address). A transfer from and to the zero address is both.
    """
    token = canonical_events(only_hot_token(transfers), headers, extra)
    return (token
            .withColumn("amount", parse_amount("value"))
            .withColumn("is_mint", F.col("from_address") == ZERO_ADDRESS)
            .withColumn("is_burn", F.col("to_address") == ZERO_ADDRESS)
            .where(F.col("is_mint") | F.col("is_burn")))


# Reference SQL (DuckDB) shared by the tests of the jobs in this package.
CANONICAL_HEADERS_SQL = """
SELECT chain_id, block_number, block_hash, parent_hash, block_timestamp FROM (
  SELECT chain_id, block_number, lower(block_hash) AS block_hash, lower(parent_hash) AS parent_hash,
         block_timestamp,
         row_number() OVER (PARTITION BY chain_id, block_number
                            ORDER BY fetched_at DESC, lower(block_hash) DESC) AS rn
  FROM block_headers) WHERE rn = 1
"""

CANONICAL_ROWS_SQL = f"""
SELECT chain_id, contract_address, block_number, tx_hash, log_index, rindexer_id,
       from_address, to_address, value, block_timestamp, tx_index FROM (
  SELECT t.chain_id, lower(t.contract_address) AS contract_address, t.block_number,
         lower(t.tx_hash) AS tx_hash, t.log_index, t.rindexer_id,
         lower(t.from_address) AS from_address, lower(t.to_address) AS to_address, t.value,
         t.block_timestamp, t.tx_index,
         row_number() OVER (PARTITION BY t.chain_id, lower(t.contract_address), t.block_number,
                            lower(t.tx_hash), t.log_index ORDER BY t.rindexer_id) AS rn
  FROM transfer_logs t JOIN ({CANONICAL_HEADERS_SQL}) h
    ON t.chain_id = h.chain_id AND t.block_number = h.block_number
   AND lower(t.block_hash) = h.block_hash) WHERE rn = 1
"""

HOT_TOKEN_SQL = """
SELECT lower(contract_address) AS contract_address FROM transfer_logs
GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1
"""

# DuckDB spelling of parse_amount: canonical integer text or NULL.
CANONICAL_AMOUNT_SQL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'),"
    " '^-?[0-9]+$') THEN regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
    "::BIGNUM::VARCHAR END")


def canonical_amount_sql(column: str) -> str:
    return CANONICAL_AMOUNT_SQL.format(c=column)


HOT_FLOWS_SQL = f"""
SELECT e.*, {canonical_amount_sql('e.value')} AS amount,
       e.from_address = '{ZERO_ADDRESS}' AS is_mint, e.to_address = '{ZERO_ADDRESS}' AS is_burn
FROM ({CANONICAL_ROWS_SQL}) e
WHERE e.contract_address = ({HOT_TOKEN_SQL})
  AND (e.from_address = '{ZERO_ADDRESS}' OR e.to_address = '{ZERO_ADDRESS}')
"""

CANONICAL_EVENTS_SQL = f"SELECT {', '.join(CANONICAL_COLUMNS)} FROM ({CANONICAL_ROWS_SQL})"
