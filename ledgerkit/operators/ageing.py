"""How long the supply of each token has lain still.

What an address receives is a lot, and what it sends uses up its lots, oldest
first. So the lots that are left follow from two running sums of the address:
a lot is gone when all that was received up to it is no more than what was
spent in the end. No queue of lots is kept anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import (ZERO_ADDRESS, Limbs, comparable, constant_limbs, limbs_of, parse_amount, to_limbs,
                                         with_limb_text)
from ledgerkit.operators.canonical import canonical_events
from ledgerkit.operators.ordering import by_group_size, with_running_limbs
from ledgerkit.session import checkpoint_dir

TOKEN = ("chain_id", "contract_address")
HOLDER = [*TOKEN, "address"]
ORDER = ("block_number", "log", "tx")


def _fields(struct: str) -> Limbs:
    return Limbs(*[F.col(f"{struct}.{p}") for p in "hml"])


def _when(condition, yes: Limbs, no: Limbs) -> Limbs:
    return Limbs(*[F.when(condition, getattr(yes, p)).otherwise(getattr(no, p)) for p in ("high", "mid", "low")])


def holding_age(transfers: DataFrame, headers: DataFrame, divided_from: int = 100_000) -> DataFrame:
    """Per token and UTC day of receipt: what is left of that day's lots, their number and that of their holders.

    Canonical transfers with a valid amount above 0 count, by block, log index and transaction; those from an
    address to itself change nothing. The zero address has no lots. What an address sends beyond its lots is
    ignored, also when it receives more later. Sums are exact at any width.

    The transfers of most addresses fit into one task, so they are moved once, to their address. An address with more than
    ``divided_from`` of them, and more than an average task has, is spread over tasks.
    """
    # A block's events lie together here, by transaction: numbering them now saves moving the long hashes for their order.
    in_block = Window.partitionBy(*TOKEN, "block_number").orderBy("tx_hash")
    moves = canonical_events(transfers, headers).withColumn("amount", parse_amount("value")) \
        .where((F.col("amount") != "0") & ~F.col("amount").startswith("-") & (F.col("from_address") != F.col("to_address"))) \
        .where(F.col("contract_address").isNotNull()) \
        .select(*TOKEN, "block_number", F.col("log_index").cast("decimal(38,0)").alias("log"), F.row_number().over(in_block).alias("tx"),
                F.col("block_timestamp").cast("date").alias("day"), "amount", "from_address", "to_address")
    checkpoint_dir(transfers.sparkSession)
    leg = F.explode(F.array(F.struct(F.col("to_address").alias("address"), F.lit(True).alias("incoming")),
                            F.struct(F.col("from_address").alias("address"), F.lit(False).alias("incoming"))))
    legs = moves.checkpoint().select(*TOKEN, *ORDER, "day", "amount", leg.alias("leg")) \
        .select("*", "leg.*").drop("leg").where(F.col("address") != ZERO_ADDRESS)
    whole, divided = by_group_size(legs, HOLDER, divided_from)
    by_holder = _left_of_whole(whole).unionByName(_left_of_divided(divided))
    by_day = by_holder.groupBy(*TOKEN, "day").agg(
        F.sum("lots").alias("lots"), F.count("*").alias("holders"), *limbs_of("t").sum().alias("t"))
    return with_limb_text(by_day, "t", "held").select(*TOKEN, F.date_format("day", "yyyy-MM-dd").alias("day"), "held", "lots", "holders")


def _signed(legs: DataFrame) -> DataFrame:
    """Amounts as limbs: ``a``, what it adds to the balance as ``net``, and to all that was received as ``got``."""
    a = limbs_of("a")
    return legs.select("*", *to_limbs("amount").alias("a")).drop("amount").select(
        "*", *_when(F.col("incoming"), a, -a).alias("net"), *_when(F.col("incoming"), a, constant_limbs(0)).alias("got"))


# Of an address, once its sums are running: all it sent, and the deepest point of its balance.
def _sent() -> Limbs:
    return _when(F.col("incoming"), constant_limbs(0), limbs_of("a")).sum()


def _lowest():
    return F.min(comparable(limbs_of("net")))


def _left_of_whole(legs: DataFrame) -> DataFrame:
    """What each address has left by day of receipt; all transfers of an address come to one task."""
    own = Window.partitionBy(*HOLDER)
    so_far = own.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Amounts are moved as text, which is much shorter than their limbs.
    summed = _signed(legs.repartition(*HOLDER)).select(
        *HOLDER, "day", "incoming", *limbs_of("a").alias("a"), *[c for n in ("net", "got") for c in limbs_of(n).sum().over(so_far).alias(n)])
    return _left(summed.select("*", *_sent().over(own).alias("sent"), _lowest().over(own).alias("lowest")))


def _left_of_divided(legs: DataFrame) -> DataFrame:
    """The same for addresses whose transfers are spread over tasks."""
    summed = with_running_limbs(_signed(legs), HOLDER, [F.col(c) for c in ORDER], ["net", "got"])
    accounts = summed.groupBy(*HOLDER).agg(*_sent().alias("sent"), _lowest().alias("lowest"))
    return _left(summed.join(accounts, HOLDER))


def _left(summed: DataFrame) -> DataFrame:
    # An address can't spend what it hasn't got: the deepest point of its balance below zero is what it sent in excess.
    none = comparable(constant_limbs(0))
    lots = summed.where("incoming").withColumn("lowest", F.least(F.col("lowest"), none))
    spent = limbs_of("sent") + _fields("lowest")
    a = F.struct(*[F.col(f"a_{p}").alias(p) for p in "hml"])
    unspent = lots.select(*HOLDER, "day", a.alias("a"), *(limbs_of("got") - spent).alias("u")) \
        .withColumn("unspent", comparable(limbs_of("u")))
    left = unspent.withColumn("left", F.when(F.col("unspent") > none, F.least("unspent", "a")))
    # Days with nothing left go only now: a filter on lots would work out several times what is left of each.
    return left.groupBy(*TOKEN, "day", "address").agg(F.count("left").alias("lots"), *_fields("left").sum().alias("t")).where("lots > 0")
