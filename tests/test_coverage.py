"""Coverage proofs on hand-built segments (hash of block n is '0x' + hex(n))."""

import pytest

from ledgerkit.operators import coverage, ingest


def H(n):
    return "0x" + format(n, "064x")


SOURCES = "source_id string, project_id string, chain_id int, addresses array<string>, " \
          "events array<string>, start_block bigint, end_mode string, end_block bigint, " \
          "indexed_1 array<string>, indexed_2 array<string>, indexed_3 array<string>, block_budget bigint"
SEGMENTS = "source_id string, chain_id int, start_block bigint, end_block bigint, " \
           "start_block_hash string, end_block_hash string, start_block_parent_hash string, " \
           "status string, row_count bigint, end_block_timestamp bigint, indexed_at timestamp"


def seg(src, s, e, parent=None, end_hash=None):
    import datetime
    return (src, 1, s, e, H(s), end_hash or H(e), parent or H(s - 1), "complete_empty", 0, 1000 + e,
            datetime.datetime(2025, 1, 1) + datetime.timedelta(seconds=e))


def source(sid, start, end, mode="pinned", project="p"):
    return (sid, project, 1, ["0xa"], ["Transfer"], start, mode, end if mode == "pinned" else None,
            None, None, None, None)


@pytest.fixture()
def case(spark):
    sources = [source("none", 100, 200), source("one", 100, 150), source("front_gap", 100, 200),
               source("joined", 100, 300), source("wrong_parent", 100, 300), source("gap", 100, 300),
               source("follow", 100, None, mode="follow"), source("follow_empty", 100, None, "follow")]
    segs = [seg("one", 100, 150),
            seg("front_gap", 110, 200),
            seg("joined", 100, 199), seg("joined", 200, 300),
            seg("wrong_parent", 100, 199), seg("wrong_parent", 200, 300, parent="0xbad"),
            seg("gap", 100, 149), seg("gap", 200, 300),
            seg("follow", 100, 180), seg("follow", 181, 250), seg("follow", 181, 250)]
    return spark.createDataFrame(sources, SOURCES), spark.createDataFrame(segs, SEGMENTS)


def test_last_proven_block(case):
    sources, segs = case
    got = {r.source_id: r.proven_block for r in coverage.last_proven_block(sources, segs).collect()}
    assert got == {"none": 99, "one": 150, "front_gap": 99, "joined": 300, "wrong_parent": 199,
                   "gap": 149, "follow": 250, "follow_empty": 99}


def test_verdicts(case):
    sources, segs = case
    got = {r.source_id: (r.required_end, r.complete, r.reason)
           for r in coverage.coverage_verdict(sources, segs).collect()}
    assert got == {"none": (200, False, "truncated"), "one": (150, True, None),
                   "front_gap": (200, False, "truncated"), "joined": (300, True, None),
                   "wrong_parent": (300, False, "hash_join_broken"), "gap": (300, False, "truncated"),
                   "follow": (250, True, None), "follow_empty": (None, False, "not_indexed")}


def test_gaps(case):
    sources, segs = case
    got = sorted((r.source_id, r.gap_start, r.gap_end, r.n_blocks)
                 for r in coverage.coverage_gaps(sources, segs).collect())
    assert got == [("front_gap", 100, 109, 10), ("gap", 150, 199, 50), ("none", 100, 200, 101)]


def test_promotion_gate_raises_on_first_refusal(case):
    sources, segs = case
    refusals = coverage.promotion_gate(sources, segs)
    with pytest.raises(coverage.PromotionRefused) as err:
        coverage.assert_promotable(refusals)
    assert err.value.source_id == "follow_empty"


def test_plan_jobs_budget_and_noop(spark, case):
    sources, segs = case
    nets = spark.createDataFrame([(1, "n", "finalized", None, 12, None)],
                                 "chain_id int, network string, finality_policy string, "
                                 "confirmation_depth int, block_seconds int, rpc_secret string")
    import datetime
    heads = spark.createDataFrame([(1, datetime.datetime(2025, 1, 2), 500, 400, "a")],
                                  "chain_id int, observed_at timestamp, latest_block bigint, "
                                  "finalized_block bigint, rpc_endpoint string")
    plan = {r.source_id: r for r in ingest.plan_jobs(sources, nets, segs, heads).collect()}
    assert (plan["joined"].job_start, plan["joined"].job_end, plan["joined"].ingest) == (301, 300, False)
    assert (plan["gap"].job_start, plan["gap"].job_end, plan["gap"].blocks_remaining) == (150, 300, 151)
    assert (plan["follow"].job_start, plan["follow"].job_end, plan["follow"].target_end) == (251, 400, 400)
    assert plan["gap"].closes_range is True
