"""Sums of any width, admission before execution, and stores that grow between runs."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import numeric_order, parse_amount
from ledgerkit.functions.hexutil import short_hex
from ledgerkit.operators import ingest
from ledgerkit.operators.selection import unified_events
from ledgerkit.operators.topk import top_holders
from ledgerkit.sources.tables import Tables, read_table

TOKEN, ZERO, RICH, POOR = ("0x" + c * 40 for c in "a0bc")


def test_numeric_order_has_no_width_limit(spark):
    values = [0, -1, 5, -12, 10 ** 90, -10 ** 90, 10 ** 78, 99]
    df = spark.createDataFrame([(str(v),) for v in values], "v string")
    assert [int(r.v) for r in df.orderBy(*numeric_order("v")).collect()] == sorted(values)


def test_holders_rank_when_balances_exceed_the_width_of_one_amount(spark, sf001):
    # Made up: ten transfers of the largest possible amount to one address.
    transfers, headers = read_table(spark, sf001, "transfer_logs"), read_table(spark, sf001, "block_headers")
    base = transfers.limit(1).drop("rindexer_id", "log_index", "contract_address", "from_address", "to_address", "value",
                                   "block_hash", "block_number", "chain_id")
    rows = spark.range(11).select(
        F.col("id").alias("rindexer_id"), F.col("id").cast("string").alias("log_index"), F.lit(TOKEN).alias("contract_address"),
        F.lit(ZERO).alias("from_address"), F.when(F.col("id") < 10, RICH).otherwise(POOR).alias("to_address"),
        F.lit(str(2 ** 256 - 1)).alias("value"), F.lit("0x" + "1" * 64).alias("block_hash"),
        F.lit(5).cast("long").alias("block_number"), F.lit(1).alias("chain_id"))
    made = transfers.limit(0).unionByName(rows.crossJoin(base))
    header = headers.limit(1).withColumns({"chain_id": F.lit(1), "block_number": F.lit(5).cast("long"), "block_hash": F.lit("0x" + "1" * 64)})
    got = {r.address: (r["rank"], int(r.net)) for r in top_holders(made, header).collect()}
    assert got == {RICH: (1, 10 * (2 ** 256 - 1)), POOR: (2, 2 ** 256 - 1)}


@pytest.mark.parametrize("end", [" ", "\u0085", "\n"])
def test_line_ends_are_no_part_of_numbers_or_hashes(spark, end):
    row = spark.createDataFrame([("12" + end, "0x" + "a" * 40 + end)], "v string, h string") \
        .select(parse_amount("v").alias("v"), short_hex("h").alias("h")).first()
    assert row.v == ("12" if end == "\n" else None)
    assert row.h == "0x" + "a" * 40 + end


def test_ingest_records_only_final_ranges_of_an_unchanged_plan(spark, sf001, workdir):
    t = Tables(spark, sf001)
    events = unified_events(t.transfer_logs, t.wrap_logs)

    def run(store, planned):
        return ingest.run_bounded_ingest(spark, t.event_sources, t.networks, t.coverage_segments, t.head_observations,
                                         events, t.block_headers, f"{workdir}/{store}", planned)

    planned = ingest.plan_snapshot(t.event_sources, t.coverage_segments)
    _, segments, refusals = run("kept", planned)
    refused = {r.source_id for r in refusals.collect()}
    assert refused and refused.isdisjoint(r.source_id for r in segments.collect())
    with pytest.raises(ingest.PlanOutdated):
        run("stale", planned.withColumn("proven_block", F.col("proven_block") - 1))
    assert not os.path.exists(f"{workdir}/stale")
