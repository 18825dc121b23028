"""Top-k per group in true numeric order of exact amounts.

The ranking is ``row_number`` (or ``dense_rank``) over a window limited to
the first k rows; Spark plans this with a partial window-group limit before
the shuffle, so each map task forwards at most k rows per group and a group
holding a third of the data costs no more than any other. The order is
numeric, never that of the raw text; sums may have any number of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import numeric_order, parse_amount, sort_key
from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.functions.timefmt import utc_day
from ledgerkit.operators.balances import ADDRESS_NET_FLOW_SQL, address_net_flow
from ledgerkit.operators.canonical import (CANONICAL_EVENTS_SQL, HOT_FLOWS_SQL, canonical_amount_sql,
                                           canonical_events, hot_token_flows)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          name: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (first is best)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranking = (F.dense_rank() if dense else F.row_number()).over(w)
    return df.withColumn(name, ranking).where(F.col(name) <= k) \
        .withColumn(name, F.col(name).cast("int"))


def _as_int(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)")


def largest_mints(transfers: DataFrame, headers: DataFrame, k: int = 15) -> DataFrame:
    """The k largest mints of the hot token per chain."""
    mints = hot_token_flows(transfers, headers, extra=("tx_index",)) \
        .where(F.col("is_mint") & F.col("amount").isNotNull())
    order = [sort_key("amount").desc(), F.col("block_number"), F.col("tx_index"),
             _as_int("log_index"), F.col("tx_hash"), F.col("log_index")]
    ranked = top_k(mints, ["chain_id"], order, k)
    return ranked.select("chain_id", "rank", F.col("amount").alias("value"),
                         F.col("to_address").alias("recipient"), "block_number",
                         utc_day("block_timestamp").alias("day"))


def largest_deposits(wraps: DataFrame, k: int = 5) -> DataFrame:
    """The k largest deposits per chain; exact copies count once."""
    deposits = wraps.where(F.col("event_name") == "Deposit") \
        .select("chain_id", "rindexer_id", "block_number", "tx_index", "log_index",
                normalise_hex("tx_hash").alias("tx_hash"), parse_amount("wad").alias("wad")) \
        .where(F.col("wad").isNotNull())
    order = [sort_key("wad").desc(), F.col("block_number"), F.col("tx_index"),
             _as_int("log_index"), F.col("rindexer_id")]
    # Copies share every ordering column, so they share a dense rank; the
    # few surviving copies are collapsed after the limit.
    ranked = top_k(deposits, ["chain_id"], order, k, name="_dense", dense=True) \
        .dropDuplicates(["chain_id", "rindexer_id"])
    return top_k(ranked, ["chain_id"], order, k).select("chain_id", "rank", "wad", "tx_hash")


def top_transfers(transfers: DataFrame, headers: DataFrame, k: int = 10) -> DataFrame:
    """The k largest canonical transfers per token contract."""
    events = canonical_events(transfers, headers).withColumn("amount", parse_amount("value")) \
        .where(F.col("amount").isNotNull())
    order = [sort_key("amount").desc(), F.col("block_number"), F.col("tx_hash"),
             _as_int("log_index"), F.col("log_index")]
    ranked = top_k(events, ["chain_id", "contract_address"], order, k)
    return ranked.select("chain_id", "contract_address", "rank", F.col("amount").alias("value"),
                         "tx_hash", "block_number")


def top_holders(transfers: DataFrame, headers: DataFrame, k: int = 20) -> DataFrame:
    """Per token, the k addresses with the largest exact net balance change."""
    flows = address_net_flow(transfers, headers)
    ranked = top_k(flows, ["chain_id", "contract_address"],
                   [*(key.desc() for key in numeric_order("net")), F.col("address")], k)
    return ranked.select("chain_id", "contract_address", "rank", "address", "net")


LARGEST_MINTS_SQL = f"""
WITH f AS ({HOT_FLOWS_SQL})
SELECT chain_id, rank::INTEGER AS rank, value, recipient, block_number, day FROM (
  SELECT chain_id, amount AS value, to_address AS recipient, block_number,
         strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
         row_number() OVER (PARTITION BY chain_id ORDER BY amount::BIGNUM DESC, block_number,
                            tx_index, log_index::DECIMAL(38,0), tx_hash, log_index) AS rank
  FROM f WHERE is_mint AND amount IS NOT NULL) WHERE rank <= 15
"""

LARGEST_DEPOSITS_SQL = f"""
SELECT chain_id, rank::INTEGER AS rank, wad, tx_hash FROM (
  SELECT chain_id, wad, tx_hash, row_number() OVER (PARTITION BY chain_id ORDER BY wad::BIGNUM DESC,
         block_number, tx_index, log_index::DECIMAL(38,0), rindexer_id) AS rank
  FROM (SELECT DISTINCT ON (rindexer_id) chain_id, rindexer_id, block_number, tx_index, log_index,
               lower(tx_hash) AS tx_hash, {canonical_amount_sql('wad')} AS wad
        FROM wrap_logs WHERE event_name = 'Deposit' ORDER BY rindexer_id)
  WHERE wad IS NOT NULL) WHERE rank <= 5
"""

TOP_TRANSFERS_SQL = f"""
SELECT chain_id, contract_address, rank::INTEGER AS rank, value, tx_hash, block_number FROM (
  SELECT chain_id, contract_address, a AS value, tx_hash, block_number,
         row_number() OVER (PARTITION BY chain_id, contract_address ORDER BY a::BIGNUM DESC,
                            block_number, tx_hash, log_index::DECIMAL(38,0), log_index) AS rank
  FROM (SELECT *, {canonical_amount_sql('value')} AS a FROM ({CANONICAL_EVENTS_SQL}))
  WHERE a IS NOT NULL) WHERE rank <= 10
"""

TOP_HOLDERS_SQL = f"""
SELECT chain_id, contract_address, rank::INTEGER AS rank, address, net FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id, contract_address
                               ORDER BY net::BIGNUM DESC, address) AS rank
  FROM ({ADDRESS_NET_FLOW_SQL})) WHERE rank <= 20
"""
