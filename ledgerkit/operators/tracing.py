"""Where minted tokens can have gone: reachability along transfers that follow each other in time.

An address passes tokens on only after it has been reached, so a token's
transfers must be followed in their order. They are cut into slices of equal
length, each scanned in order by one task. What a slice finds depends on
earlier slices only: the first round finds all that starts inside each slice,
and further rounds carry addresses reached in one slice into later ones, until
nothing changes. A path of any length inside a slice takes one round, and
tokens that lie within one slice take no further one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import ZERO_ADDRESS, parse_amount
from ledgerkit.operators.canonical import canonical_events
from ledgerkit.operators.ordering import with_global_position
from ledgerkit.session import checkpoint_dir

TOKEN = ["chain_id", "contract_address"]
#: Transfers that one task scans in a row.
SLICE = 200_000


def minted_token_trace(transfers: DataFrame, headers: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """Per token and address that minted tokens can have reached: the transfer that first brought them, and its hops.

    Canonical transfers with a valid amount above 0 count, by block, log index and transaction. A mint is one hop;
    any other transfer carries minted tokens if its sender was reached before, and is one hop more than that.
    """
    amount = parse_amount("value")
    moves = canonical_events(transfers, headers).where((amount != "0") & ~amount.startswith("-")) \
        .select(*TOKEN, "block_number", "tx_hash", "log_index", "from_address", "to_address")
    order = [*map(F.col, TOKEN), F.col("block_number"), F.col("log_index").cast("decimal(38,0)"), F.col("tx_hash")]
    moves = _kept(with_global_position(moves, order).withColumn("slice", _slice("pos", slice_rows)))
    return _first_arrivals(moves, slice_rows).join(moves.select("pos", "block_number", "tx_hash", "log_index"), "pos") \
        .select(*TOKEN, "address", "block_number", "tx_hash", "log_index", "hops")


def _slice(position: str, slice_rows: int) -> Column:
    return F.floor((F.col(position) - 1) / slice_rows)


def _first_arrivals(moves: DataFrame, slice_rows: int) -> DataFrame:
    """(token, address, pos, hops) of the first carrying transfer to each address."""
    within = _kept(_scanned(moves.withColumn("known", F.lit(None).cast("int"))))
    # A border between slices divides one token at most, so these are few.
    divided = moves.groupBy(*TOKEN).agg(F.min("slice").alias("a"), F.max("slice").alias("b")).where("a < b").select(*TOKEN)
    open_moves = _kept(moves.join(divided, TOKEN, "left_semi"))
    if open_moves.isEmpty():
        return within
    reached = within.join(divided, TOKEN, "left_semi")
    while True:
        earlier = reached.select(*TOKEN, F.col("address").alias("from_address"), F.col("hops").alias("known"),
                                 _slice("pos", slice_rows).alias("since"))
        passed_on = open_moves.join(earlier, [*TOKEN, "from_address"], "left") \
            .withColumn("known", F.when(F.col("since") < F.col("slice"), F.col("known"))).drop("since")
        further = _kept(_scanned(passed_on))
        if further.join(reached, further.columns, "left_anti").isEmpty():
            return within.join(divided, TOKEN, "left_anti").unionByName(further)
        reached = further


def _scanned(moves: DataFrame) -> DataFrame:
    """First arrivals when each slice is scanned in order; ``known``: hops of senders that earlier slices reached."""
    def scan(part: pa.Table) -> pa.Table:
        part = part.sort_by("pos")
        reached: dict[tuple, int] = {}
        found = []
        for chain, contract, pos, sender, receiver, known in zip(*(part[c].to_pylist() for c in needed)):
            hops = 0 if sender == ZERO_ADDRESS else known or reached.get((chain, contract, sender))
            if hops is not None and receiver != ZERO_ADDRESS and (chain, contract, receiver) not in reached:
                reached[chain, contract, receiver] = hops + 1
                found.append((chain, contract, receiver, pos, hops + 1))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 5, schema)], schema=schema)

    needed = [*TOKEN, "pos", "from_address", "to_address", "known"]
    schema = pa.schema([("chain_id", pa.int32()), ("contract_address", pa.string()), ("address", pa.string()),
                        ("pos", pa.int64()), ("hops", pa.int32())])
    arrivals = moves.select("slice", *needed).groupBy("slice").applyInArrow(
        scan, "chain_id int, contract_address string, address string, pos long, hops int")
    return arrivals.groupBy(*TOKEN, "address").agg(F.min(F.struct("pos", "hops")).alias("first")) \
        .select(*TOKEN, "address", "first.*")


def _kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the checkpoint folder, so that each round reads them instead of starting over."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
