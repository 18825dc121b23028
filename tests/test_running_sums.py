"""Running sums of groups that are spread over several partitions."""

from pyspark.sql import functions as F

from ledgerkit.functions.amounts import limbs_of, to_limbs, with_limb_text
from ledgerkit.operators.ordering import with_running_limbs


def test_divided_groups_go_on_and_their_order_is_not_moved_again(spark):
    rows = spark.range(400).select(F.when(F.col("id") < 300, "a").otherwise(F.concat(F.lit("b"), F.col("id") % 7)).alias("g"),
                                   F.concat(F.lit("k"), F.col("id") + 1000).alias("k"), F.col("id").cast("string").alias("amount"))
    summed = with_running_limbs(rows.select("g", "k", *to_limbs("amount").alias("v")).repartition(4), ["g"], [F.col("k")], ["v"])
    got = {(r.g, r.k): int(r.total) for r in with_limb_text(summed, "v", "total").collect()}
    want, last = {}, {}
    for n in range(400):
        g = "a" if n < 300 else f"b{n % 7}"
        last[g] = want[g, f"k{n + 1000}"] = last.get(g, 0) + n
    assert got == want
    plan = summed.select("g", *limbs_of("v").alias("t"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "k#" in line and "Scan" not in line]
