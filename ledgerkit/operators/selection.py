"""Which decoded events each event source asks for.

A source names a chain, 1-21 contracts, event names, an inclusive block
range (open-ended for 'follow' sources) and allow-lists for indexed
arguments 1-3. The sources are exploded into one selector row per
(source, contract, event) and equi-joined to the events on
(chain_id, contract, event_name). The selector table grows with the number
of sources, not with the events. Adaptive execution broadcasts it if it is measured
to be small enough, and else splits hot contracts of a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex

EVENT_COLUMNS = ("rindexer_id", "event_name", "chain_id", "contract_address", "block_number",
                 "block_hash", "block_timestamp", "tx_hash", "tx_index", "log_index", "value",
                 "arg_1", "arg_2", "arg_3")


def unified_events(transfers: DataFrame | None, wraps: DataFrame | None) -> DataFrame:
    """Both event tables in one shape.

    Transfer: arg_1 = from_address, arg_2 = to_address. Deposit and
    Withdrawal: arg_1 = account. Missing positions are NULL; value is the
    raw amount text (value or wad).
    """
    parts = []
    none = F.lit(None).cast("string")
    if transfers is not None:
        parts.append(transfers.select(
            "rindexer_id", F.lit("Transfer").alias("event_name"), "chain_id", "contract_address",
            "block_number", "block_hash", "block_timestamp", "tx_hash", "tx_index", "log_index",
            "value", F.col("from_address").alias("arg_1"), F.col("to_address").alias("arg_2"),
            none.alias("arg_3")))
    if wraps is not None:
        parts.append(wraps.select(
            "rindexer_id", "event_name", "chain_id", "contract_address", "block_number",
            "block_hash", "block_timestamp", "tx_hash", "tx_index", "log_index",
            F.col("wad").alias("value"), F.col("account").alias("arg_1"), none.alias("arg_2"),
            none.alias("arg_3")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lowered(c: str) -> Column:
    return F.transform(F.col(c), lambda x: normalise_hex(x))


_LIST_COLUMNS = ("addresses", "events", "indexed_1", "indexed_2", "indexed_3")


def source_selectors(sources: DataFrame) -> DataFrame:
    """One row per (source, lowercased contract, event name).

    Repeated addresses or events inside one source count once, so they do
    not repeat the source's rows. Other source columns are kept.
    """
    keep = [c for c in sources.columns if c not in _LIST_COLUMNS]
    upper = F.when(F.col("end_mode") == "pinned", F.col("end_block"))
    return (sources
            .select(*keep, upper.alias("upper_block"),
                    F.explode(F.array_distinct(_lowered("addresses"))).alias("_contract"),
                    F.array_distinct(F.col("events")).alias("_events"),
                    _lowered("indexed_1").alias("_i1"), _lowered("indexed_2").alias("_i2"),
                    _lowered("indexed_3").alias("_i3"))
            .select("*", F.explode("_events").alias("event_name")).drop("_events"))


def _allowed(list_col: str, arg: str) -> Column:
    hit = F.array_contains(F.col(list_col), normalise_hex(arg))
    return F.col(list_col).isNull() | F.coalesce(hit, F.lit(False))


def select_events(sources: DataFrame, events: DataFrame) -> DataFrame:
    """Events matching each source: one row per (source, event row) pair.

    ``events`` has the ``unified_events`` shape. The block range is
    [start_block, end_block] for pinned sources and [start_block, inf) for
    follow sources. Optional ``range_lo`` / ``range_hi`` columns on
    ``sources`` narrow it further (a planned job, a proven prefix). Source
    columns other than the lists are carried into the output. Repeated input
    rows stay repeated.
    """
    selectors = source_selectors(sources)
    keyed = events.withColumn("_contract", normalise_hex("contract_address"))
    joined = keyed.join(selectors, ["chain_id", "_contract", "event_name"])
    block = F.col("block_number")
    in_range = (block >= F.col("start_block")) \
        & (F.col("upper_block").isNull() | (block <= F.col("upper_block")))
    if "range_lo" in sources.columns:
        in_range = in_range & (block >= F.col("range_lo"))
    if "range_hi" in sources.columns:
        in_range = in_range & (block <= F.col("range_hi"))
    wanted = in_range & _allowed("_i1", "arg_1") & _allowed("_i2", "arg_2") \
        & _allowed("_i3", "arg_3")
    return joined.where(wanted).drop("_contract", "_i1", "_i2", "_i3", "upper_block")


SELECTED_ROWS_SQL = """
WITH ev AS (
  SELECT rindexer_id, 'Transfer' AS event_name, chain_id, contract_address, block_number, tx_hash,
         log_index, block_hash, value, from_address AS a1, to_address AS a2, NULL::VARCHAR AS a3
  FROM transfer_logs
  UNION ALL
  SELECT rindexer_id, event_name, chain_id, contract_address, block_number, tx_hash, log_index,
         block_hash, wad, account, NULL, NULL
  FROM wrap_logs),
src AS (
  SELECT s.source_id, s.chain_id, s.start_block, s.end_mode, s.end_block,
         CASE WHEN s.end_mode = 'pinned' THEN s.end_block END AS upper_block,
         list_transform(s.indexed_1, lambda x: lower(x)) AS i1,
         list_transform(s.indexed_2, lambda x: lower(x)) AS i2,
         list_transform(s.indexed_3, lambda x: lower(x)) AS i3, a.addr, e.ev
  FROM event_sources s,
       (SELECT source_id, unnest(list_distinct(list_transform(addresses, lambda x: lower(x)))) AS addr
        FROM event_sources) a,
       (SELECT source_id, unnest(list_distinct(events)) AS ev FROM event_sources) e
  WHERE a.source_id = s.source_id AND e.source_id = s.source_id)
SELECT src.source_id, src.end_mode, ev.*
FROM ev JOIN src ON ev.chain_id = src.chain_id AND lower(ev.contract_address) = src.addr
 AND ev.event_name = src.ev
WHERE ev.block_number >= src.start_block
  AND (src.upper_block IS NULL OR ev.block_number <= src.upper_block)
  AND (src.i1 IS NULL OR coalesce(list_contains(src.i1, lower(ev.a1)), false))
  AND (src.i2 IS NULL OR coalesce(list_contains(src.i2, lower(ev.a2)), false))
  AND (src.i3 IS NULL OR coalesce(list_contains(src.i3, lower(ev.a3)), false))
"""

SELECT_EVENTS_SQL = f"""
SELECT source_id, rindexer_id, event_name, chain_id, block_number FROM ({SELECTED_ROWS_SQL})
"""
