"""How the holders of each token develop from day to day.

An address keeps its balance from one change to the next, so a day's holders
follow from the changes alone: each changed balance enters with what it is and
leaves with what it was, and running totals over a token's days add these up.
No row is made for an address on a day without transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import (LIMB_TYPE, ZERO_ADDRESS, is_positive, limb_sums, limbs_of, parse_amount,
                                         with_limb_difference, with_limb_text)
from ledgerkit.operators.canonical import CANONICAL_EVENTS_SQL, canonical_amount_sql, canonical_events
from ledgerkit.operators.ordering import by_group_size
from ledgerkit.session import checkpoint_dir

TOKEN = ("chain_id", "contract_address")
HOLDER = [*TOKEN, "address"]


def holder_history(transfers: DataFrame, headers: DataFrame, divided_from: int = 100_000) -> DataFrame:
    """Per token and UTC day with transfers of valid amounts: holders, what they hold, who came and who went.

    A holder has received more than sent, over all days so far. ``gained`` counts those who were none at the end of
    the day before, ``lost`` those who no longer are. The zero address holds nothing.
    Sums are exact at any width. One token's transfers are spread over tasks by address.

    The transfers of most addresses fit into one task, so they are moved once, to their address. An address with more than
    ``divided_from`` of them, and more than an average task has, is summed up by day in several tasks first.
    """
    events = canonical_events(transfers, headers).withColumn("amount", parse_amount("value")) \
        .where(F.col("amount").isNotNull()) \
        .select(*TOKEN, F.col("block_timestamp").cast("date").alias("day"), "amount", "from_address", "to_address")
    checkpoint_dir(transfers.sparkSession)
    leg = F.explode(F.array(F.struct(F.col("to_address").alias("address"), F.lit(True).alias("incoming")),
                            F.struct(F.col("from_address").alias("address"), F.lit(False).alias("incoming"))))
    legs = events.checkpoint().select(*TOKEN, "day", "amount", leg.alias("leg")) \
        .select(*TOKEN, "day", "leg.*", F.when(F.col("leg.address") != ZERO_ADDRESS, F.col("amount")).alias("amount"))
    whole, divided = by_group_size(legs, HOLDER, divided_from)
    entered = _entered(whole.repartition(*HOLDER)).unionByName(_entered(divided))

    per_day = entered.groupBy(*TOKEN, "day").agg(
        F.count_if(F.col("holds") & ~F.col("held_before")).alias("gained"),
        F.count_if(~F.col("holds") & F.col("held_before")).alias("lost"), *limbs_of("d").sum().alias("d"))
    until = Window.partitionBy(*TOKEN).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(*TOKEN, "day", F.sum(F.col("gained") - F.col("lost")).over(until).alias("holders"),
                            *limbs_of("d").sum().over(until).alias("t"), "gained", "lost")
    return with_limb_text(totals, "t", "held").select(*TOKEN, "day", "holders", "held", "gained", "lost")


def _entered(legs: DataFrame) -> DataFrame:
    """Per address and day with transfers: whether it holds something, whether it did before, and by how much that changed."""
    # What is sent counts as the opposite number, so that there is one sum for each day.
    opposite = F.when(F.col("amount").startswith("-"), F.substring("amount", 2, 1 << 20)).otherwise(F.concat(F.lit("-"), F.col("amount")))
    signed = legs.select(*HOLDER, F.date_format("day", "yyyy-MM-dd").alias("day"),
                         F.when(F.col("incoming"), F.col("amount")).otherwise(opposite).alias("amount"))
    changes = signed.groupBy(*HOLDER, "day").agg(*limb_sums("amount", "c"))
    days = Window.partitionBy(*HOLDER).orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = changes.select(*HOLDER, "day", *limbs_of("c").sum().over(so_far).alias("b")) \
        .withColumn("holds", is_positive(limbs_of("b")))
    nothing = F.lit(0).cast(LIMB_TYPE)
    held = balances.select(*HOLDER, "day", "holds", *[F.when(F.col("holds"), F.col(f"b_{p}")).otherwise(nothing).alias(f"h_{p}") for p in "hml"])
    both = held.select(*TOKEN, "day", "holds", F.lag("holds", 1, False).over(days).alias("held_before"), *limbs_of("h").alias("h"),
                       *[F.lag(f"h_{p}", 1, 0).over(days).alias(f"before_{p}") for p in "hml"])
    return with_limb_difference(both, "h", "before", "d").drop(*[f"{n}_{p}" for n in ("h", "before") for p in "hml"])


HOLDER_HISTORY_SQL = f"""
WITH e AS (
  SELECT chain_id, contract_address, from_address, to_address, {canonical_amount_sql('value')} AS amount,
         strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
  FROM ({CANONICAL_EVENTS_SQL})),
valid AS (SELECT * FROM e WHERE amount IS NOT NULL),
days AS (SELECT DISTINCT chain_id, contract_address, day FROM valid),
legs AS (SELECT chain_id, contract_address, to_address AS address, day, amount::BIGNUM AS a FROM valid
         UNION ALL SELECT chain_id, contract_address, from_address, day, -(amount::BIGNUM) FROM valid),
moved AS (SELECT chain_id, contract_address, address, day, sum(a) AS a FROM legs
          WHERE address <> '{ZERO_ADDRESS}' GROUP BY ALL),
ends AS (
  SELECT d.chain_id, d.contract_address, d.day, m.address, sum(m.a) AS balance,
         coalesce(sum(m.a) FILTER (WHERE m.day < d.day), 0::BIGNUM) AS before
  FROM days d JOIN moved m ON m.chain_id = d.chain_id AND m.contract_address = d.contract_address AND m.day <= d.day
  GROUP BY ALL)
SELECT d.chain_id, d.contract_address, d.day, count(*) FILTER (WHERE balance > 0::BIGNUM)::BIGINT AS holders,
       coalesce(sum(balance) FILTER (WHERE balance > 0::BIGNUM), 0::BIGNUM)::VARCHAR AS held,
       count(*) FILTER (WHERE balance > 0::BIGNUM AND before <= 0::BIGNUM)::BIGINT AS gained,
       count(*) FILTER (WHERE balance <= 0::BIGNUM AND before > 0::BIGNUM)::BIGINT AS lost
FROM days d LEFT JOIN ends e ON e.chain_id = d.chain_id AND e.contract_address = d.contract_address AND e.day = d.day
GROUP BY 1, 2, 3
"""
