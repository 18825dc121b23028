"""Repair of coverage: sound segments stay, all else is ingested and proven again."""

import datetime as dt

import pytest

from ledgerkit.operators.coverage import last_proven_block
from ledgerkit.operators.coverage_repair import repair_coverage
from ledgerkit.operators.selection import unified_events

from test_project_ingest import SEGMENTS, SOURCES, WRAPS, source
from test_tracing import HEADERS, TRANSFERS

DAY = dt.datetime(2025, 2, 1)


def segment(name, start, end, last=None):
    return (name, 1, start, end, f"0xH{start}", last or f"0xh{end}", f"0xh{start - 1}", "complete_with_rows", 1, None, DAY)


@pytest.fixture(scope="module")
def given(spark):
    """One transfer for each source and block; block 35 has no header, block 20 was replaced."""
    names = ["a", "b", "c", "d", "e"]
    rows = [(b * 10 + i, f"0x{n}", "0x1", "0x2", "5", f"0xT{b}{n}", b, DAY, f"0xh{b}", "n", 0, "0", 1) for b in range(1, 41) for i, n in enumerate(names)]
    rows += [(999, "0xa", "0x1", "0x2", "5", "0xgone", 20, DAY, "0xold20", "n", 0, "0", 1)]
    heads = [(b, f"0xH{b}", "", DAY, 1, DAY) for b in range(41) if b != 35] + [(20, "0xold20", "", DAY, 1, DAY - dt.timedelta(days=1))]
    sources = spark.createDataFrame([source(n, "p", end) for n, end in zip(names, (None, 30, None, None, 10))], SOURCES)
    coverage = [segment("a", 1, 10), segment("a", 11, 20, "0xold20"), segment("a", 21, 30),  # one lost its last block
                segment("b", 3, 12), segment("b", 3, 9), segment("b", 10, 15), segment("b", 13, 14), segment("b", 28, 40),  # overlaps
                segment("c", 1, 34), segment("c", 37, 39),  # a header is missing in between
                segment("e", 1, 15)]
    return sources, spark.createDataFrame(coverage + coverage[:3], SEGMENTS), \
        unified_events(spark.createDataFrame(rows + rows[:60], TRANSFERS), spark.createDataFrame([], WRAPS)), spark.createDataFrame(heads, HEADERS)


def test_open_ranges_are_repaired_once(spark, given, workdir):
    sources, coverage, events, headers = given
    found = repair_coverage(sources, coverage, events, headers, f"{workdir}/one")
    missing = ("c", 35, 36, "header_missing", 1)
    assert sorted(map(tuple, found.collect())) == [
        ("a", 11, 20, "repaired", 10), ("b", 1, 2, "repaired", 2), ("b", 15, 27, "repaired", 13), missing]
    stored = spark.read.parquet(f"{workdir}/one/events")
    assert {(r.source_id, r.job_start, r["count"]) for r in stored.groupBy("source_id", "job_start").count().collect()} == {
        ("a", 11, 10), ("b", 1, 2), ("b", 15, 13)}
    mended = spark.read.parquet(f"{workdir}/one/coverage")
    assert {r.source_id: r.proven_block for r in last_proven_block(sources, mended).collect()} == {"a": 30, "b": 40, "c": 34, "d": 0, "e": 15}
    assert list(map(tuple, repair_coverage(sources, mended, events, headers, f"{workdir}/two").collect())) == [missing]


def test_stored_events_of_other_ranges_stay(spark, given, workdir):
    sources, coverage, events, headers = given
    old = [("a", 1, "kept"), ("a", 11, "replaced"), ("a", 14, "inside a repaired range"), ("c", 35, "not proven")]
    spark.createDataFrame([(s, j, 1, "0x", j, note, "0", "1", 1) for s, j, note in old],
                          "source_id string, job_start long, chain_id int, contract_address string, block_number long, tx_hash string, "
                          "log_index string, value string, rindexer_id long").write.partitionBy("source_id", "job_start").parquet(f"{workdir}/store/events")
    repair_coverage(sources, coverage, events, headers, f"{workdir}/store")
    left = {r.tx_hash for r in spark.read.parquet(f"{workdir}/store/events").collect()}
    assert left & {note for *_, note in old} == {"kept", "not proven"}
