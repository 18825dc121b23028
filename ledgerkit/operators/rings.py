"""Rings of addresses among which a token can go round.

Two addresses are in one ring if transfers lead from each to the other. Tokens
with few pairs of sender and receiver are searched by one task each. The pairs
of larger tokens are first divided: every address learns the smallest address
that leads to it and the smallest one that it leads to. A ring never lies across
addresses that differ in these, so each part is searched on its own, again
divided if it is still large.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import ZERO_ADDRESS, limb_sums, parse_amount, with_limb_text
from ledgerkit.operators.canonical import canonical_events
from ledgerkit.session import checkpoint_dir

TOKEN = ["chain_id", "contract_address"]
PART = [*TOKEN, "part"]
#: Pairs of sender and receiver that one task searches.
PAIRS = 200_000


def circular_flows(transfers: DataFrame, headers: DataFrame, most_pairs: int = PAIRS) -> DataFrame:
    """Per token and address in a ring of two or more: the ring, its size, and what the address sent and received inside it.

    Canonical transfers with a valid amount above 0 count, but for mints, burns and those from an address to itself.
    ``ring`` is the smallest address of the ring. Sums are exact at any width.
    """
    amount = parse_amount("value")
    moves = canonical_events(transfers, headers).withColumn("amount", amount).where(
        (F.col("amount") != "0") & ~F.col("amount").startswith("-") & (F.col("from_address") != F.col("to_address"))
        & (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS))
    pairs = _kept(moves.groupBy(*TOKEN, "from_address", "to_address").agg(*limb_sums("amount", "a")))
    rings = ring_members(pairs.select(*TOKEN, F.col("from_address").alias("a"), F.col("to_address").alias("b")), most_pairs)
    inside = pairs
    for side in ("from", "to"):
        inside = inside.join(rings.select(*TOKEN, F.col("address").alias(f"{side}_address"), F.col("ring").alias(f"{side}_ring")),
                             [*TOKEN, f"{side}_address"])
    inside = inside.where("from_ring = to_ring")
    leg = F.explode(F.array(F.struct(F.col("from_address").alias("address"), F.lit(True).alias("sends")),
                            F.struct(F.col("to_address").alias("address"), F.lit(False).alias("sends"))))
    legs = inside.select(*TOKEN, F.col("from_ring").alias("ring"), "a_h", "a_m", "a_l", leg.alias("leg")).select("*", "leg.*")
    sums = legs.groupBy(*TOKEN, "ring", "address").agg(*[
        F.sum(F.when(F.col("sends") == sends, F.col(f"a_{p}")).otherwise(0)).cast("decimal(38,0)").alias(f"{name}_{p}")
        for name, sends in (("s", True), ("r", False)) for p in "hml"])
    sizes = rings.groupBy(*TOKEN, "ring").agg(F.count("*").alias("members"))
    return with_limb_text(with_limb_text(sums, "s", "sent"), "r", "received").join(sizes, [*TOKEN, "ring"]) \
        .select(*TOKEN, "address", "ring", "members", "sent", "received")


def ring_members(pairs: DataFrame, most_pairs: int = PAIRS) -> DataFrame:
    """(token, address, ring) of all addresses in rings of two or more; ``pairs`` holds each pair a -> b of a token once."""
    found = []
    pairs = pairs.withColumn("part", F.lit(""))
    while True:
        large = pairs.groupBy(*PART).count().where(F.col("count") > most_pairs).select(*PART)
        found.append(_kept(_searched(pairs.join(large, PART, "left_anti"))))
        pairs = _kept(pairs.join(large, PART, "left_semi"))
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, found)
        members, pairs = _divided(pairs)
        found.append(members)


def _divided(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ring of each part's smallest address, and the pairs that may belong to other rings, in smaller parts."""
    before = _smallest_leading_to(pairs)
    same = _between_equals(pairs, before)
    after = _smallest_leading_to(same.select(*PART, F.col("b").alias("a"), F.col("a").alias("b")))
    # A part's smallest address leads to all others, so those that lead back to it form its ring.
    members = after.where(F.col("least") == F.element_at(F.split("part", ">"), -1)) \
        .select(*TOKEN, F.col("address"), F.col("least").alias("ring"))
    others = members.where("address <> ring").select(*TOKEN, "ring").distinct()
    members = members.join(others, [*TOKEN, "ring"], "left_semi").select(*TOKEN, "address", "ring")
    rest = _between_equals(same, after).where(F.element_at(F.split("part", ">"), -1) != F.element_at(F.split("part", ">"), -2))
    return _kept(members), _kept(rest)


def _between_equals(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Pairs whose addresses have the same smallest one, which then names their part."""
    for side in "ab":
        pairs = pairs.join(least.select(*PART, F.col("address").alias(side), F.col("least").alias(f"least_{side}")), [*PART, side])
    return _kept(pairs.where("least_a = least_b").select(*TOKEN, F.concat_ws(">", "part", "least_a").alias("part"), "a", "b"))


def _smallest_leading_to(pairs: DataFrame) -> DataFrame:
    """(part, address, least): the smallest address from which pairs lead to each address, itself included.

    Each round looks one pair back, and then at what is known of the smallest address so far, which
    shortens long chains.
    """
    ends = pairs.select(*PART, F.explode(F.array("a", "b")).alias("address")).distinct()
    known = _kept(ends.withColumn("least", F.col("address")))
    while True:
        passed = pairs.join(known.withColumnRenamed("address", "a"), [*PART, "a"]) \
            .select(*PART, F.col("b").alias("address"), "least", F.lit(None).cast("string").alias("old"))
        nearer = known.withColumn("old", F.col("least")).unionByName(passed) \
            .groupBy(*PART, "address").agg(F.min("least").alias("least"), F.max("old").alias("old"))
        jump = known.select(*PART, F.col("address").alias("least"), F.col("least").alias("further"))
        following = _kept(nearer.join(jump, [*PART, "least"]).select(*PART, "address", F.least("least", "further").alias("least"), "old"))
        known = following.drop("old")
        if following.where("least <> old").isEmpty():
            return known


def _searched(pairs: DataFrame) -> DataFrame:
    """Rings of parts that fit one task each."""
    schema = pa.schema([("chain_id", pa.int32()), ("contract_address", pa.string()), ("address", pa.string()), ("ring", pa.string())])

    def search(part: pa.Table) -> pa.Table:
        rings = _rings(zip(part["a"].to_pylist(), part["b"].to_pylist()))
        token = [part[c][0].as_py() for c in TOKEN]
        return pa.Table.from_pylist([dict(zip(schema.names, (*token, address, ring))) for address, ring in rings], schema=schema)

    return pairs.groupBy(*PART).applyInArrow(search, "chain_id int, contract_address string, address string, ring string")


def _rings(pairs) -> list[tuple[str, str]]:
    """(address, smallest address of its ring) for rings of two or more.

    A first search notes addresses when all that they lead to is done. A second one goes
    backward from the last noted; what it newly meets from one start is a ring.
    """
    ahead, back = defaultdict(list), defaultdict(list)
    for a, b in pairs:
        ahead[a].append(b)
        back[b].append(a)
    done, seen = [], set()
    for start in ahead:
        path = [] if start in seen else [(start, iter(ahead[start]))]
        seen.add(start)
        while path:
            address, rest = path[-1]
            step = next((b for b in rest if b not in seen), None)
            if step is None:
                done.append(path.pop()[0])
            else:
                seen.add(step)
                path.append((step, iter(ahead.get(step, ()))))
    out, met = [], set()
    for start in reversed(done):
        ring = [] if start in met else [start]
        met.add(start)
        for address in ring:
            new = [a for a in dict.fromkeys(back.get(address, ())) if a not in met]
            met.update(new)
            ring.extend(new)
        if len(ring) > 1:
            out += [(address, min(ring)) for address in ring]
    return out


def _kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the checkpoint folder, so that each round reads them instead of starting over."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
