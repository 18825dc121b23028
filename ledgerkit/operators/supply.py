"""Supply of the hot token: mints, burns, daily flows and running balances.

The hot token is the most frequent contract of the transfer table. Mints
come from the zero address, burns go to it; a transfer from and to the zero
address is both. All sums are exact (limb sums, see ``functions.amounts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import (Limbs, LIMB_TYPE, limb_sums, to_limbs,
                                         with_limb_difference, with_limb_text)
from ledgerkit.functions.timefmt import utc_day
from ledgerkit.operators.canonical import HOT_FLOWS_SQL, hot_token_flows
from ledgerkit.operators.ordering import with_running_sum


def _side(flag: str):
    return F.when(F.col(flag), F.col("amount"))


def total_minted(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per chain with a mint: exact total minted of the hot token."""
    flows = hot_token_flows(transfers, headers).where("is_mint")
    return with_limb_text(flows.groupBy("chain_id").agg(*limb_sums("amount", "m")), "m", "minted")


def total_burned(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per chain with a burn: exact total burned of the hot token."""
    flows = hot_token_flows(transfers, headers).where("is_burn")
    return with_limb_text(flows.groupBy("chain_id").agg(*limb_sums("amount", "b")), "b", "burned")


def net_change(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per chain with a mint or burn: minted minus burned, exact and signed."""
    flows = hot_token_flows(transfers, headers)
    sums = flows.groupBy("chain_id").agg(*limb_sums(_side("is_mint"), "m"),
                                         *limb_sums(_side("is_burn"), "b"))
    net = with_limb_difference(sums, "m", "b", "d").drop(*[f"{x}_{p}" for x in "mb" for p in "hml"])
    return with_limb_text(net, "d", "net_change")


def daily_flow(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Per (chain, UTC day) with a mint or burn: exact sums and event counts.

    Invalid amounts are skipped in the sums but counted as events.
    """
    flows = hot_token_flows(transfers, headers).withColumn("day", utc_day("block_timestamp"))
    sums = flows.groupBy("chain_id", "day").agg(
        *limb_sums(_side("is_mint"), "m"), *limb_sums(_side("is_burn"), "b"),
        F.count(F.when(F.col("is_mint"), 1)).alias("mint_events"),
        F.count(F.when(F.col("is_burn"), 1)).alias("burn_events"))
    out = with_limb_text(with_limb_text(sums, "m", "minted"), "b", "burned")
    return out.select("chain_id", "day", "minted", "burned", "mint_events", "burn_events")


def daily_events(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """The day and event-count columns of the daily flow."""
    return daily_flow(transfers, headers).select("chain_id", "day", "mint_events", "burn_events")


def cumulative_net(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Running net issuance by day: cumulative minted minus burned per chain.

    The window runs over the daily rows (chains x days), not over events.
    """
    flows = hot_token_flows(transfers, headers).withColumn("day", utc_day("block_timestamp"))
    signed = to_limbs(_side("is_mint")).coalesce_zero() - to_limbs(_side("is_burn")).coalesce_zero()
    daily = flows.groupBy("chain_id", "day").agg(*signed.sum().alias("d"))
    upto = Window.partitionBy("chain_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = Limbs(*[F.sum(F.col(f"d_{p}")).over(upto).cast(LIMB_TYPE) for p in "hml"])
    return with_limb_text(daily.select("chain_id", "day", *running.alias("c")), "c", "cumulative_net")


def running_total(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Event-grain running supply change of the hot token in chain order.

    Mints add, burns subtract, invalid amounts count as 0. Order within a
    chain: block_number, tx_index, log_index as integer, tx_hash. Spread
    over range partitions (see ``ordering.with_running_sum``).
    """
    rows = hot_token_flows(transfers, headers, extra=("tx_index",))
    amount = F.coalesce(F.col("amount"), F.lit("0"))
    zero = F.lit("0")
    signed = to_limbs(F.when(F.col("is_mint"), amount).otherwise(zero)) \
        - to_limbs(F.when(F.col("is_burn"), amount).otherwise(zero))
    order = [F.col("chain_id"), F.col("block_number"), F.col("tx_index"),
             F.col("log_index").cast("decimal(38,0)"), F.col("tx_hash"), F.col("log_index")]
    result = with_running_sum(rows, "chain_id", order, signed)
    return result.select("chain_id", "block_number", "tx_hash", "log_index", "running")


def _hot_flows_view(body: str) -> str:
    return f"WITH f AS ({HOT_FLOWS_SQL})\n{body}"


TOTAL_MINTED_SQL = _hot_flows_view(
    "SELECT chain_id, coalesce(sum(amount::BIGNUM), 0::BIGNUM)::VARCHAR AS minted "
    "FROM f WHERE is_mint GROUP BY chain_id")
TOTAL_BURNED_SQL = _hot_flows_view(
    "SELECT chain_id, coalesce(sum(amount::BIGNUM), 0::BIGNUM)::VARCHAR AS burned "
    "FROM f WHERE is_burn GROUP BY chain_id")
NET_CHANGE_SQL = _hot_flows_view(
    "SELECT chain_id, (coalesce(sum(CASE WHEN is_mint THEN amount::BIGNUM END), 0::BIGNUM) - "
    "coalesce(sum(CASE WHEN is_burn THEN amount::BIGNUM END), 0::BIGNUM))::VARCHAR AS net_change "
    "FROM f GROUP BY chain_id")
DAILY_FLOW_SQL = _hot_flows_view(
    "SELECT chain_id, strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, "
    "coalesce(sum(CASE WHEN is_mint THEN amount::BIGNUM END), 0::BIGNUM)::VARCHAR AS minted, "
    "coalesce(sum(CASE WHEN is_burn THEN amount::BIGNUM END), 0::BIGNUM)::VARCHAR AS burned, "
    "count(CASE WHEN is_mint THEN 1 END)::BIGINT AS mint_events, "
    "count(CASE WHEN is_burn THEN 1 END)::BIGINT AS burn_events FROM f GROUP BY 1, 2")
DAILY_EVENTS_SQL = (f"SELECT chain_id, day, mint_events, burn_events FROM ({DAILY_FLOW_SQL})")
CUMULATIVE_NET_SQL = _hot_flows_view(
    "SELECT chain_id, day, (sum(net) OVER (PARTITION BY chain_id ORDER BY day ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND CURRENT ROW))::VARCHAR AS cumulative_net FROM ("
    "SELECT chain_id, strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, "
    "coalesce(sum(CASE WHEN is_mint THEN amount::BIGNUM END), 0::BIGNUM) - "
    "coalesce(sum(CASE WHEN is_burn THEN amount::BIGNUM END), 0::BIGNUM) AS net "
    "FROM f GROUP BY 1, 2)")
RUNNING_TOTAL_SQL = _hot_flows_view(
    "SELECT chain_id, block_number, tx_hash, log_index, (sum(CASE WHEN is_mint THEN "
    "coalesce(amount, '0')::BIGNUM ELSE 0::BIGNUM END - CASE WHEN is_burn THEN "
    "coalesce(amount, '0')::BIGNUM ELSE 0::BIGNUM END) OVER (PARTITION BY chain_id ORDER BY "
    "block_number, tx_index, log_index::DECIMAL(38,0), tx_hash, log_index ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW))::VARCHAR AS running FROM f")
