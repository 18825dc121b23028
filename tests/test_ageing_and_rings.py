"""What is left of old receipts, and rings of addresses, on random transfers against plain versions."""

import random
from collections import defaultdict, deque

import pytest

from ledgerkit.functions.amounts import ZERO_ADDRESS
from ledgerkit.operators import ageing, rings

from test_tracing import HEADERS, START, TRANSFERS, events, tables


def left_by_day(rows):
    lots = defaultdict(deque)
    for token, sender, receiver, value, *_, when in events(rows):
        if sender == receiver or not value:
            continue
        due, queue = value, lots[token, sender]
        while due and queue:
            used = min(due, queue[0][1])
            due -= used
            queue[0][1] -= used
            if not queue[0][1]:
                queue.popleft()
        if receiver != ZERO_ADDRESS:
            lots[token, receiver].append([when.strftime("%Y-%m-%d"), value])
    days = defaultdict(list)
    for (token, address), queue in lots.items():
        for day, left in queue:
            days[token, day].append((address, left))
    return sorted((1, *key, str(sum(v for _, v in found)), len(found), len({a for a, _ in found})) for key, found in days.items())


def test_oldest_receipts_are_spent_first(tables):
    rows, transfers, headers = tables
    want = left_by_day(rows)
    assert max(len(w[3]) for w in want) > 77 and max(w[4] for w in want) > 1
    assert sorted(map(tuple, ageing.holding_age(transfers, headers).collect())) == want


def flows_in_rings(rows):
    ahead, moved = defaultdict(set), defaultdict(int)
    for token, sender, receiver, value, *_ in events(rows):
        if value and sender != receiver and ZERO_ADDRESS not in (sender, receiver):
            ahead[token, sender].add((token, receiver))
            moved[token, sender, receiver] += value

    def reached(start):
        found, todo = set(), [start]
        while todo:
            new = ahead.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return found

    reach = {a: reached(a) for a in list(ahead)}
    ring = {a: {b for b in reach[a] if a in reach.get(b, ())} for a in reach if a in reach[a]}
    return sorted((1, token, a, min(ring[token, a])[1], len(ring[token, a]),
                   str(sum(v for (t, s, r), v in moved.items() if (t, s) == (token, a) and (t, r) in ring[token, a])),
                   str(sum(v for (t, s, r), v in moved.items() if (t, r) == (token, a) and (t, s) in ring[token, a])))
                  for token, a in ring)


@pytest.mark.parametrize("most_pairs", [10 ** 6, 100])
def test_rings_and_what_goes_round_in_them(tables, most_pairs):
    rows, transfers, headers = tables
    want = flows_in_rings(rows)
    assert len({w[3] for w in want}) > 3
    assert sorted(map(tuple, rings.circular_flows(transfers, headers, most_pairs).collect())) == want


@pytest.mark.parametrize("most_pairs", [10 ** 6, 30])
def test_rings_joined_by_one_way_pairs(spark, most_pairs):
    draw = random.Random(5)
    names = [f"{n:03d}" for n in range(60)]
    draw.shuffle(names)
    groups = [names[i:i + 6] for i in range(0, 60, 6)]
    pairs = {(a, b) for g in groups[:8] for a, b in zip(g, g[1:] + g[:1])}
    pairs |= {(a[0], b[3]) for a, b in zip(groups, groups[1:])} | {(a, b) for g in groups[8:] for a, b in zip(g, g[1:])}
    df = spark.createDataFrame([(1, "0xaa", a, b) for a, b in sorted(pairs)], "chain_id int, contract_address string, a string, b string")
    found = {(r.address, r.ring) for r in rings.ring_members(df, most_pairs).collect()}
    assert found == {(a, min(g)) for g in groups[:8] for a in g}


def test_no_transfers(spark):
    transfers, headers = spark.createDataFrame([], TRANSFERS), spark.createDataFrame([(1, "0xh", "", START, 1, START)], HEADERS)
    assert ageing.holding_age(transfers, headers).count() == 0
    assert rings.circular_flows(transfers, headers).count() == 0


def test_addresses_spread_over_tasks_spend_alike(tables, monkeypatch):
    rows, transfers, headers = tables
    spark, divide, parts = transfers.sparkSession, ageing.by_group_size, []
    monkeypatch.setattr(ageing, "by_group_size", lambda *args: parts.extend(divide(*args)) or parts)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")  # an average partition has fewer transfers than some addresses
    try:
        assert sorted(map(tuple, ageing.holding_age(transfers, headers, divided_from=1).collect())) == left_by_day(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert all(part.count() for part in parts)


def test_transfers_are_moved_to_their_addresses_once_and_without_hashes(tables):
    _, transfers, headers = tables
    plan = ageing.holding_age(transfers, headers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "tx_hash" not in plan


def test_transfers_without_a_token_are_left_out(spark):
    # Rows made up for this test: real transfers name their contract.
    rows = [(i, token, ZERO_ADDRESS, "0x1", "5", f"0xt{i}", 1, START, "0xa1", "n", 0, "0", 1) for i, token in enumerate(["0xAA", None])]
    headers = spark.createDataFrame([(1, "0xa1", "0x", START, 1, START)], HEADERS)
    got = ageing.holding_age(spark.createDataFrame(rows, TRANSFERS), headers).collect()
    assert [tuple(r) for r in got] == [(1, "0xaa", START.strftime("%Y-%m-%d"), "5", 1, 1)]
