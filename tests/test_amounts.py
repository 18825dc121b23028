"""Exact amount expressions against Python integers."""

import random

from pyspark.sql import functions as F

from ledgerkit.functions import amounts as A

# The exact-integer edge set: 0, +-1, 2^53+1, +-(2^255 - 1 / 2^255), 2^256 - 1.
EDGE = ["0", "1", "-1", "9007199254740993", "-9007199254740993",
        "57896044618658097711785492504343953926634992332820282019728792003956564819967",
        "-57896044618658097711785492504343953926634992332820282019728792003956564819968",
        "115792089237316195423570985008687907853269984665640564039457584007913129639935"]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_parse_amount_canonicalises(spark):
    # Dirty amount texts made up for the test.
    raw = [" 007 ", "-0", "abc", "0x1f", "1.234e+12", "", "-12", "12 3", None, "\t-000123 ", "+5"]
    got = _one(spark, raw, A.parse_amount)
    assert got == ["7", "0", None, None, None, None, "-12", None, None, "-123", None]
    again = _one(spark, [g for g in got if g is not None], A.parse_amount)
    assert again == [g for g in got if g is not None]


def test_sort_key_orders_numerically(spark):
    random.seed(7)
    values = EDGE + [str(random.randrange(-10 ** 78 + 1, 10 ** 78)) for _ in range(300)]
    keys = _one(spark, values, A.sort_key)
    assert all(len(k) == 79 for k in keys)
    by_key = [v for _, v in sorted(zip(keys, values))]
    assert [int(v) for v in by_key] == sorted(int(v) for v in values)


def test_sort_key_null_stays_null(spark):
    assert _one(spark, [None], A.sort_key) == [None]


def test_exact_sums_match_python(spark):
    # Random amounts made up for the test.
    random.seed(3)
    rows = []
    for i in range(2000):
        width = random.choice([1, 9, 26, 27, 38, 39, 52, 53, 70, 78])
        v = random.randrange(0, 10 ** width) * random.choice([1, -1])
        rows.append((i % 5, str(v)))
    rows += [(9, v) for v in EDGE] + [(10, str(10 ** 52)), (10, "-" + str(10 ** 52)), (11, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.s for r in df.groupBy("g").agg(A.sum_amount("v").alias("s")).collect()}
    want = {}
    for g, v in rows:
        want[g] = want.get(g, 0) + (int(v) if v is not None else 0)
    assert got == {g: str(w) for g, w in want.items()}


def test_scale_round_display_cases(spark):
    cases = {"983644533552": ("983,644.533552", "983,644.53"),
             "309175980000": ("309,175.98", "309,175.98"),
             "-1500000": ("-1.5", "-1.50"),
             "21972372081082838": ("21,972,372,081.082838", "21,972,372,081.08"),
             "1999999": ("1.999999", "2.00"), "-1999999": ("-1.999999", "-2.00"),
             "1005000": ("1.005", "1.01"), "9000000000000": ("9,000,000", "9,000,000.00"),
             "1": ("0.000001", "0.000001"), "0": ("0", "0.000000")}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    rows = df.select("v", A.scale_amount("v", 6).alias("s"), A.display_amount("v", 6).alias("d")).collect()
    for r in rows:
        assert (r.s, r.d) == cases[r.v]
    assert _one(spark, ["1"], lambda c: A.scale_amount(c, 18)) == ["0.000000000000000001"]


def test_round_half_away_from_zero(spark):
    values = ["4999", "5000", "-4999", "-5000", "-1", "99995000", EDGE[-1], EDGE[-2]]
    got = _one(spark, values, lambda c: A.round_amount(c, 6, 2))
    for v, g in zip(values, got):
        n = int(v)
        q = (abs(n) + 5000) // 10 ** 4
        assert g == str(-q if n < 0 else q)
        assert g != "-0"


def test_plus_one_and_double(spark):
    values = ["0", "-1", "9", "999", "-1000", EDGE[-1]]
    assert _one(spark, values, A.plus_one) == [str(int(v) + 1) for v in values]
    got = _one(spark, [EDGE[-1], "-1500000", "0"], lambda c: A.amount_to_double(c, 6))
    for v, g in zip([EDGE[-1], "-1500000", "0"], got):
        exact = int(v) / 10 ** 6
        assert g == exact or abs(g - exact) <= 1e-12 * abs(exact)


def test_wider_than_78_digits_is_refused(spark):
    import pytest
    df = spark.createDataFrame([("1" * 79,)], "v string")
    with pytest.raises(Exception):
        df.select(A.sort_key(F.col("v"))).collect()


def test_jdbc_options_are_partitioned_and_exact():
    from ledgerkit.sources.jdbc import jdbc_options
    opts = jdbc_options("jdbc:postgresql://db/x", "transfers", 100, 199, 4)
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"]) == ("block_number", "100", "200")
    assert "value STRING" in opts["customSchema"]


def test_only_hex_with_capitals_is_translated(spark):
    from ledgerkit.functions.hexutil import normalise_hex
    rows = spark.createDataFrame([("0xAB",), ("ÀBK",), (None,)], "h string")
    assert [r.h for r in rows.select(normalise_hex("h").alias("h")).collect()] == ["0xab", "ÀbK", None]
    assert "CASE WHEN RLIKE(h, [A-Z]) THEN translate(" in rows.select(normalise_hex("h")).columns[0]
