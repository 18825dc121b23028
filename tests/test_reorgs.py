"""Repairing an event table: only changed block ranges are written, and interrupted repairs can be finished."""

import datetime as dt
import glob
import os

import pytest

from ledgerkit.operators import reorgs
from ledgerkit.operators.canonical import EVENT_KEY, write_canonical_events

from test_tracing import HEADERS, TRANSFERS

DAY = dt.datetime(2025, 2, 1)
SPAN = 10


def transfer(i, block, block_hash, tx=None):
    return (i, "0xAA", "0x1", "0x2", "5", tx or f"0xt{i}", block, DAY, block_hash, "n", 0, "0", 1)


def header(block, block_hash, hours=0):
    return (block, block_hash, "0x", DAY, 1, DAY + dt.timedelta(hours=hours))


@pytest.fixture()
def tables(spark):
    rows = [transfer(1, 1, "0xa1"), transfer(2, 1, "0xA1"), transfer(3, 2, "0xa2"), transfer(4, 2, "0xB2"), transfer(5, 2, "0xb2", "0xt3"),
            transfer(6, 15, "0xa15"), transfer(7, 25, "0xa25"), transfer(8, 35, "0xb35"), transfer(9, 36, "0xa36"), transfer(10, 45, "0xa45")]
    first = [header(1, "0xa1"), header(2, "0xa2"), header(15, "0xa15"), header(25, "0xa25"), header(35, "0xa35"), header(36, "0xa36"), header(45, "0xa45")]
    later = [header(2, "0xB2", 1), header(25, "0xb25", 1), header(35, "0xb35", 1), header(45, "0xA45", 1)]
    return (spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame(first, HEADERS), spark.createDataFrame(first + later, HEADERS))


def files(path, block_range):
    return {(f, os.stat(f).st_mtime_ns) for f in glob.glob(f"{path}/chain_id=1/block_range={block_range}/*.parquet")}


def changes(df):
    return sorted((r.tx_hash, r.action, r.old_hash, r.new_hash) for r in df.collect())


WANT = [("0xt3", "replaced", "0xa2", "0xb2"), ("0xt4", "added", None, "0xb2"), ("0xt7", "removed", "0xa25", None), ("0xt8", "added", None, "0xb35")]


def test_repair_rewrites_changed_ranges_only(spark, tables, workdir):
    transfers, first, headers = tables
    path = f"{workdir}/events"
    write_canonical_events(reorgs.hashed_events(transfers, first), path, SPAN)
    before = {r: files(path, r) for r in range(5)}
    assert changes(reorgs.repair_events(path, transfers, headers, f"{workdir}/one", SPAN)) == WANT
    assert all(files(path, r) == before[r] and before[r] for r in (1, 4)) and files(path, 0) != before[0]
    right = reorgs.hashed_events(transfers, headers)
    wanted = right.select(*EVENT_KEY, "block_hash", "rindexer_id").collect()
    assert sorted(wanted) == sorted(reorgs.stored_events(spark, path).select(*EVENT_KEY, "block_hash", "rindexer_id").collect())
    after = {r: files(path, r) for r in range(5)}
    assert reorgs.repair_events(path, transfers, headers, f"{workdir}/two", SPAN).count() == 0
    assert {r: files(path, r) for r in range(5)} == after


def test_interrupted_repair_is_finished(spark, tables, workdir, monkeypatch):
    transfers, first, headers = tables
    path = f"{workdir}/events"
    write_canonical_events(reorgs.hashed_events(transfers, first), path, SPAN)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(reorgs, "_replace_ranges", stop)
        reorgs.repair_events(path, transfers, headers, f"{workdir}/one", SPAN)
    assert reorgs.stored_events(spark, path).where("block_hash = '0xb2'").count() == 0
    assert changes(reorgs.repair_events(path, transfers, headers, f"{workdir}/one", SPAN)) == WANT
    assert reorgs.stored_events(spark, path).where("block_hash = '0xb2'").count() == 2


def test_repair_moves_only_events_of_contested_blocks(spark, tables, workdir, monkeypatch):
    transfers, first, headers = tables
    path = f"{workdir}/events"
    write_canonical_events(reorgs.hashed_events(transfers, first), path, SPAN)
    compare, plans = reorgs.event_changes, []

    def watch(*args):
        found, right = compare(*args)
        plans.append(right._jdf.queryExecution().executedPlan().toString())
        return found, right

    monkeypatch.setattr(reorgs, "event_changes", watch)
    assert changes(reorgs.repair_events(path, transfers, headers, f"{workdir}/one", SPAN)) == WANT
    lookups = [line for line in plans[0].splitlines() if "LeftSemi" in line]
    assert lookups and all("BroadcastHashJoin" in line for line in lookups)
    assert sorted(r.block_number for r in spark.read.parquet(f"{workdir}/one/contested").collect()) == [2, 25, 35]


def test_repair_reads_each_table_once_for_contested_blocks(spark, tables, workdir, monkeypatch):
    transfers, first, headers = tables
    path = f"{workdir}/events"
    write_canonical_events(reorgs.hashed_events(transfers, first), path, SPAN)
    transfers.write.parquet(f"{workdir}/transfers")
    compare, sources = reorgs.event_changes, []

    def watch(*args):
        found, right = compare(*args)
        sources.extend([*found.inputFiles(), *right.inputFiles()])
        return found, right

    monkeypatch.setattr(reorgs, "event_changes", watch)
    assert changes(reorgs.repair_events(path, spark.read.parquet(f"{workdir}/transfers"), headers, f"{workdir}/one", SPAN)) == WANT
    assert sources and all(f"{workdir}/one/" in file for file in sources)


def test_repair_leaves_events_without_a_whole_key_as_they_are(spark, tables, workdir):
    transfers, first, headers = tables
    path = f"{workdir}/events"
    # A row made up for this test: its log index is missing, so it can't be told which stored event it is.
    unkeyed = spark.createDataFrame([(*transfer(11, 2, "0xb2")[:11], None, 1)], TRANSFERS)
    write_canonical_events(reorgs.hashed_events(transfers.union(unkeyed), headers), path, SPAN)
    found = changes(reorgs.repair_events(path, transfers.union(unkeyed), headers, f"{workdir}/one", SPAN))
    assert found == [("0xt11", "added", None, "0xb2"), ("0xt11", "removed", "0xb2", None)]
    assert reorgs.stored_events(spark, path).where("tx_hash = '0xt11'").count() == 1
