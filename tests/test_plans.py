"""Physical plan shapes the package relies on at scale."""

from ledgerkit import queries as q


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(q.top_holders(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_exact_sums_aggregate_partially(spark, sf001):
    plan = _plan(q.daily_flow(spark, sf001))
    assert "partial_sum" in plan


def test_coverage_walk_has_no_window_per_source(spark, sf001):
    plan = _plan(q.last_proven_block(spark, sf001))
    assert "windowspecdefinition(source_id" not in plan


def test_canonical_events_shuffle_events_once(spark, sf001):
    from ledgerkit.operators import canonical
    from ledgerkit.sources.tables import Tables
    t = Tables(spark, sf001)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(canonical.canonical_events(t.transfer_logs, t.block_headers))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_token_filter_reaches_before_the_key_shuffle(spark, sf001):
    plan = _plan(q.total_minted(spark, sf001))
    assert "LeftSemi" in plan
