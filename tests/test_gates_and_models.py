"""Gates on a duplicate key and model ordering cases."""

from ledgerkit.operators import gates


def test_duplicate_key_counts(spark):
    # Event rows made up for the test: one key twice, another once.
    rows = spark.createDataFrame(
        [(1, "0xa", 1, "0xb", "0", "0xh", "0xB"), (1, "0xa", 1, "0xb", "0", "0xh", "0xb"),
         (1, "0xA", 2, "0xc", "0", "0xh", "0xc")],
        "chain_id int, contract_address string, block_number bigint, tx_hash string, "
        "log_index string, block_hash string, other string")
    gate = gates.uniqueness_gate(rows).collect()[0]
    assert (gate.total_rows, gate.distinct_keys, gate.consistent) == (3, 2, False)
    dup = gates.duplicate_keys(rows).collect()
    assert [(d.block_number, d.n_rows) for d in dup] == [(1, 2)]


def test_distinct_keys_counts_null_members(spark):
    rows = spark.createDataFrame(
        [(1, "0xa", 1, None, "0"), (1, "0xa", 1, None, "0"), (1, "0xa", 1, "0xb", "0")],
        "chain_id int, contract_address string, block_number bigint, tx_hash string, log_index string")
    r = gates.distinct_keys(rows).collect()[0]
    assert (r.total, r.distinct_keys) == (3, 2)


def _models(spark, rows):
    """Model rows made up for the test."""
    return spark.createDataFrame(
        [(p, i, "model", "SELECT 1", deps, None, []) for p, i, deps in rows],
        "project_id string, item_id string, kind string, sql_text string, depends_on array<string>, "
        "dataset string, amount_columns array<struct<name:string,decimals:int,symbol:string,label:string>>")
