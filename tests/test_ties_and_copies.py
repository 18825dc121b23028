"""Rows that tell numeric from textual order, and copies of coverage segments that lack a timestamp."""

import datetime as dt

from ledgerkit import queries as q
from ledgerkit.operators import amount_views, coverage

from test_tracing import HEADERS, TRANSFERS

DAY = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def test_equal_amounts_follow_by_numeric_log_index(spark):
    rows = [(i, "0xa", "0x1", "0x2", "5", "0xt", 1, DAY, "0xh", "n", 0, log, 1) for i, log in enumerate(["10", "9", "100"])]
    headers = spark.createDataFrame([(1, "0xh", "", DAY, 1, DAY)], HEADERS)
    got = amount_views.order_by_amount(spark.createDataFrame(rows, TRANSFERS), headers).orderBy("pos")
    assert [r.log_index for r in got.collect()] == ["9", "10", "100"]


def test_freshness_looks_at_all_copies_of_a_segment(spark):
    sources = spark.createDataFrame([("p", "s", 1, 10, "follow", None)],
                                    "project_id string, source_id string, chain_id int, start_block long, end_mode string, end_block long")
    rows = [(10, 19, 500, 1), (20, 29, 700, 2), (20, 29, None, 3), (20, 29, 0, 4), (40, 49, 900, 5)]
    segments = [("s", 1, a, b, f"0x{a}", f"0x{b}", f"0x{a - 1}", "complete_empty", 0, stamp, DAY + dt.timedelta(hours=h)) for a, b, stamp, h in rows]
    covered = spark.createDataFrame(segments, "source_id string, chain_id int, start_block long, end_block long, start_block_hash string, "
                                    "end_block_hash string, start_block_parent_hash string, status string, row_count long, "
                                    "end_block_timestamp long, indexed_at timestamp")
    row = coverage.freshness(sources, covered).where("source_id = 's'").select(
        "through_block", "through_time", "indexed_at").selectExpr("through_block", "unix_seconds(through_time) t", "hour(indexed_at) h").first()
    assert tuple(row) == (29, 700, 4)


def test_both_event_tables_have_their_own_columns(spark, sf001):
    assert {r.dataset: r.columns_match for r in q.assert_dataset(spark, sf001).collect()} == {"transfer_logs": True, "wrap_logs": True}
