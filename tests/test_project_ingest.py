"""Runs of whole projects: refusals write nothing, interrupted and repeated runs add nothing twice."""

import datetime as dt

import pytest

from ledgerkit.operators import ingest, project_ingest
from ledgerkit.operators.selection import unified_events
from ledgerkit.session import path_exists

from test_tracing import HEADERS, TRANSFERS

DAY = dt.datetime(2025, 2, 1)
SOURCES = ("source_id string, project_id string, chain_id int, addresses array<string>, events array<string>, start_block long, end_mode string, "
           "end_block long, indexed_1 array<string>, indexed_2 array<string>, indexed_3 array<string>, block_budget long")
SEGMENTS = ("source_id string, chain_id int, start_block long, end_block long, start_block_hash string, end_block_hash string, "
            "start_block_parent_hash string, status string, row_count long, end_block_timestamp long, indexed_at timestamp")
WRAPS = ("rindexer_id long, contract_address string, event_name string, account string, wad string, tx_hash string, block_number long, "
         "block_timestamp timestamp, block_hash string, network string, tx_index long, log_index string, chain_id int")


def source(name, project, end=None, start=1, budget=None, chain=1):
    return (name, project, chain, [f"0x{name}"], ["Transfer"], start, "pinned" if end else "follow", end, None, None, None, budget)


@pytest.fixture()
def store(spark, workdir):
    """Runs over 40 blocks with one transfer for each source in each; the head is at block 30. Chain 2 has no finalized head."""
    names = ["a1", "a2", "b1", "b2", "c1", "d1", "d2"]
    transfers = [(b * 10 + i, f"0x{n}", "0x1", "0x2", "5", f"0xt{b}{n}", b, DAY, f"0xh{b}", "n", 0, "0", 1)
                 for b in range(1, 41) for i, n in enumerate(names)]
    headers = [(b, f"0xh{b}", f"0xh{b - 1}", DAY, 1, DAY) for b in range(41)]
    tables = {
        "networks": spark.createDataFrame([(1, "n", "finalized", None, 12, None), (2, "m", "confirmation_depth", 5, 12, None)],
                                          "chain_id int, network string, finality_policy string, confirmation_depth int, block_seconds int, rpc_secret string"),
        "coverage": spark.createDataFrame([("d1", 1, 1, 35, "0xh1", "0xh35", "0xh0", "complete_with_rows", 35, None, DAY)], SEGMENTS),
        "heads": spark.createDataFrame([(1, DAY, 40, 30, "")], "chain_id int, observed_at timestamp, latest_block long, finalized_block long, rpc_endpoint string"),
        "events": unified_events(spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame([], WRAPS)),
        "headers": spark.createDataFrame(headers, HEADERS)}
    # a takes two runs; b asks for blocks above the head; c can't be followed; d has one source proven above the head.
    wanted = [source("a1", "a", 20, budget=12), source("a2", "a"), source("b1", "b", 20), source("b2", "b", 33), source("c1", "c", chain=2),
              source("d1", "d", 35), source("d2", "d", 25)]

    class Store:
        path, coverage = f"{workdir}/store", tables["coverage"]
        sources = spark.createDataFrame(wanted, SOURCES)

        def run(self, planned=None, configured=None):
            rows = project_ingest.run_projects(configured or self.sources, store=self.path, planned=planned, **tables).collect()
            return {r.project_id: tuple(r)[1:] for r in rows}

        def count(self, part):
            return spark.read.parquet(f"{self.path}/{part}").groupBy("source_id").count().rdd.collectAsMap()

    return Store()


FIRST = {"a": ("open", None, None, 2, 12 + 30), "b": ("refused", "b2", "refused", 0, 0), "c": ("refused", "c1", "unsupported", 0, 0),
         "d": ("closed", None, None, 1, 25)}


def test_runs_take_all_sources_of_a_project_or_none(spark, store, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):  # after the events, before their coverage
        broken.setattr(ingest, "append_accepted_segments", stop)
        store.run()
    assert store.count("events") == {"a1": 12, "a2": 30, "d2": 25} and not path_exists(spark, f"{store.path}/coverage")
    assert store.run() == FIRST
    assert store.count("events") == {"a1": 12, "a2": 30, "d2": 25} and store.count("coverage") == {"a1": 1, "a2": 1, "d2": 1}
    exported = spark.read.parquet(f"{store.path}/snapshots/*").groupBy("source_id").count().rdd.collectAsMap()
    assert exported == {"d1": 35, "d2": 25}
    assert store.run() == FIRST | {"a": ("closed", None, None, 1, 8), "d": ("closed", None, None, 0, 0)}
    assert store.count("events") == {"a1": 20, "a2": 30, "d2": 25} and store.count("coverage") == {"a1": 2, "a2": 1, "d2": 1}


def test_outdated_plans_stop_their_project_only(spark, store):
    planned = ingest.plan_snapshot(store.sources, store.coverage)
    rows = [tuple(r) for r in store.sources.collect()]
    changed = spark.createDataFrame([(*r[:-1], 5) if r[0] == "a2" else r for r in rows], SOURCES)
    assert store.run(planned, changed) == FIRST | {"a": ("refused", "a2", "outdated", 0, 0)}
    assert store.count("events") == {"d2": 25}
    assert store.run(planned)["d"] == ("refused", "d2", "outdated", 0, 0)
    assert store.count("events") == {"a1": 12, "a2": 30, "d2": 25} and store.count("coverage") == {"a1": 1, "a2": 1, "d2": 1}
