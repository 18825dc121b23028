"""Traces of minted tokens and histories of holders on random transfers, against plain versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerkit.functions.amounts import ZERO_ADDRESS
from ledgerkit.operators import holders, tracing

START = dt.datetime(2025, 2, 1)
TRANSFERS = ("rindexer_id long, contract_address string, from_address string, to_address string, value string, tx_hash string, "
             "block_number long, block_timestamp timestamp, block_hash string, network string, tx_index long, log_index string, chain_id int")
HEADERS = "block_number long, block_hash string, parent_hash string, block_timestamp timestamp, chain_id int, fetched_at timestamp"


def made_up_transfers(seed, rows=900, people=40):
    """Random transfers with cycles, transfers to oneself, several in a block, repeated rows and one token with most rows."""
    draw = random.Random(seed)
    out = []
    for i in range(rows):
        token = "0xaa" if draw.random() < 0.7 else f"0xb{draw.randrange(4)}"
        low = max(i // 30 - 3, 0)  # tokens wander from address to address, so paths get long
        sender, receiver = (f"0x{draw.randrange(low, low + people // 4):04x}" for _ in range(2))
        if draw.random() < 0.03:
            sender = ZERO_ADDRESS
        if draw.random() < 0.05:
            receiver = ZERO_ADDRESS
        value = draw.choice(["0", "7", " 12 ", "x", None, str(draw.randrange(10 ** 77)), "5", "9" * 78])
        block = i // 7
        out.append((i, token, sender, receiver, value, f"0xT{draw.randrange(3)}", block, START + dt.timedelta(hours=block * 5),
                    f"0xH{block}", "n", 0, str(i), 1))
    draw.shuffle(out)
    return out + out[:50]


@pytest.fixture(scope="module", params=[1, 2])
def tables(spark, request):
    rows = made_up_transfers(request.param)
    heads = {(r[6], r[8].upper().replace("0X", "0x"), "", r[7], 1, START) for r in rows}
    return rows, spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame(list(heads), HEADERS)


def events(rows):
    """Distinct transfers with a valid amount, in order."""
    good = {r[0]: (r[1], r[2], r[3], int(r[4]), r[5].lower(), r[6], r[11], r[7]) for r in rows if r[4] and r[4].strip().isdigit()}
    return sorted(good.values(), key=lambda e: (e[5], int(e[6]), e[4]))


def traced(rows):
    reached = {}
    for token, sender, receiver, value, tx, block, log, _ in events(rows):
        hops = 0 if sender == ZERO_ADDRESS else reached.get((token, sender), [None])[-1]
        if value and hops is not None and receiver != ZERO_ADDRESS:
            reached.setdefault((token, receiver), (block, tx, log, hops + 1))
    return sorted((1, *key, *first) for key, first in reached.items())


@pytest.mark.parametrize("slice_rows", [10 ** 6, 60])
def test_minted_tokens_are_followed_in_time(tables, slice_rows):
    rows, transfers, headers = tables
    want = traced(rows)
    assert max(w[-1] for w in want) > 5
    assert sorted(map(tuple, tracing.minted_token_trace(transfers, headers, slice_rows).collect())) == want


def test_a_long_chain_and_an_address_reached_too_late(spark):
    chain = [ZERO_ADDRESS, *(f"0x{i:04x}" for i in range(150))]
    rows = [(i, "0xaa", a, b, "1", "0xt", i + 1, START, "0xh", "n", 0, "0", 1) for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    rows.append((999, "0xaa", "0x0005", "0xbeef", "1", "0xt", 0, START, "0xh", "n", 0, "0", 1))
    headers = spark.createDataFrame([(i, "0xh", "", START, 1, START) for i in range(151)], HEADERS)
    found = {r.address: r.hops for r in tracing.minted_token_trace(spark.createDataFrame(rows, TRANSFERS), headers, 40).collect()}
    assert found == {a: i + 1 for i, a in enumerate(chain[1:])}


def test_holders_by_day(tables):
    rows, transfers, headers = tables
    balance, want = defaultdict(lambda: defaultdict(int)), {}
    for token, sender, receiver, value, *_, when in events(rows):
        day, held = when.strftime("%Y-%m-%d"), balance[token]
        if (token, day) not in want:
            want[token, day] = [{a for a, b in held.items() if b > 0}]
        held[receiver] += value * (receiver != ZERO_ADDRESS)
        held[sender] -= value * (sender != ZERO_ADDRESS)
        now = {a for a, b in held.items() if b > 0}
        want[token, day][1:] = [now, sum(held[a] for a in now)]
    want = sorted((1, token, day, len(now), str(total), len(now - before), len(before - now))
                  for (token, day), (before, now, total) in want.items())
    got = holders.holder_history(transfers, headers)
    assert sorted(map(tuple, got.collect())) == want
    assert max(len(w[4]) for w in want) > 78


def test_no_transfers_leave_no_trace(tables):
    _, transfers, headers = tables
    assert tracing.minted_token_trace(transfers.limit(0), headers).count() == 0
    assert holders.holder_history(transfers.limit(0), headers).count() == 0


def test_addresses_summed_up_in_several_tasks_have_the_same_history(tables, monkeypatch):
    _, transfers, headers = tables
    usual_way = holders.holder_history(transfers, headers)
    assert usual_way._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    spark, divide, parts = transfers.sparkSession, holders.by_group_size, []
    monkeypatch.setattr(holders, "by_group_size", lambda *args: parts.extend(divide(*args)) or parts)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")  # an average partition has fewer transfers than some addresses
    try:
        got = holders.holder_history(transfers, headers, divided_from=1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sorted(got) == sorted(usual_way.collect()) and all(part.count() for part in parts)
