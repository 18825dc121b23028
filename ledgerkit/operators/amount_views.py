"""Per-value views of raw amounts: validation, keys, scaling, display.

Each job works on the distinct canonical values (one shuffle on the value)
and then applies Column expressions only; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions import amounts as A
from ledgerkit.functions.hexutil import short_hex
from ledgerkit.operators.canonical import canonical_amount_sql, canonical_events, only_hot_token
from ledgerkit.operators.ordering import with_global_position


def amount_validate(transfers: DataFrame) -> DataFrame:
    """Every transfer row with its canonical value and validity."""
    return transfers.select("rindexer_id", "value", A.parse_amount("value").alias("canonical")) \
        .withColumn("valid", F.col("canonical").isNotNull())


def distinct_canonical(df: DataFrame, column: str) -> DataFrame:
    """Distinct valid canonical values of a raw amount column."""
    return df.select(A.parse_amount(column).alias("canonical")) \
        .where(F.col("canonical").isNotNull()).distinct()


def amount_sort_keys(transfers: DataFrame) -> DataFrame:
    return distinct_canonical(transfers, "value").withColumn("sort_key", A.sort_key("canonical"))


def amounts_to_double(transfers: DataFrame, decimals: int = 6) -> DataFrame:
    return distinct_canonical(transfers, "value") \
        .withColumn("magnitude", A.amount_to_double("canonical", decimals))


def rounded_amounts(transfers: DataFrame, decimals: int = 6, keep: int = 2) -> DataFrame:
    return distinct_canonical(transfers, "value") \
        .withColumn("rounded", A.round_amount("canonical", decimals, keep))


def scaled_amounts(wraps: DataFrame, decimals: int = 18) -> DataFrame:
    return distinct_canonical(wraps, "wad") \
        .withColumn("scaled", A.scale_amount("canonical", decimals))


def displayed_amounts(transfers: DataFrame, wraps: DataFrame) -> DataFrame:
    """Display text of transfer values at 6 decimals and wraps at 18."""
    parts = []
    for df, column, decimals in ((transfers, "value", 6), (wraps, "wad", 18)):
        values = distinct_canonical(df, column)
        # Rounding is staged in its own column so the display expression
        # refers to it instead of repeating it.
        staged = values.withColumn("_rounded", A.round_amount("canonical", decimals, 2))
        below_one = F.length(F.regexp_replace("canonical", "^-", "")) <= decimals
        display = F.when(below_one, A.scale_amount("canonical", decimals, trim_zeros=False)) \
            .otherwise(A.scale_amount("_rounded", 2, trim_zeros=False))
        parts.append(staged.select(F.lit(decimals).alias("decimals"), "canonical",
                                   display.alias("display")))
    return parts[0].unionByName(parts[1])


def short_hashes(transfers: DataFrame) -> DataFrame:
    """Distinct tx_hash values as given, with their display form."""
    return transfers.select("tx_hash").distinct() \
        .select("tx_hash", short_hex("tx_hash").alias("short"))


def sort_key_mismatches(df: DataFrame, amount: str = "amount",
                        stored_key: str = "amount_sort") -> DataFrame:
    """One row: all rows, and rows whose stored key differs from the key
    recomputed from the amount (NULL-safe)."""
    recomputed = A.sort_key(A.parse_amount(amount))
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count(F.when(~recomputed.eqNullSafe(F.col(stored_key)), 1)).alias("mismatched"))


def order_by_amount(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """All canonical transfers of the hot token with their position in
    ascending numeric order of the amount, invalid amounts last."""
    events = canonical_events(only_hot_token(transfers), headers) \
        .select("chain_id", "block_number", "tx_hash", "log_index",
                A.parse_amount("value").alias("amount"))
    order = [A.sort_key("amount").asc_nulls_last(), F.col("chain_id"), F.col("block_number"),
             F.col("tx_hash"), F.col("log_index").cast("decimal(38,0)")]
    return with_global_position(events, order) \
        .select("pos", "chain_id", "block_number", "tx_hash", "log_index", "amount")


def sort_values(transfers: DataFrame) -> DataFrame:
    """Distinct raw value texts in a total order: integers numerically (ties
    by raw text), then other text by code point with NULL as '' and before
    a real ''."""
    values = transfers.select("value").distinct() \
        .withColumn("_canonical", A.parse_amount("value"))
    order = [F.col("_canonical").isNull(), A.sort_key("_canonical").asc_nulls_last(),
             F.coalesce(F.col("value"), F.lit("")), F.col("value").isNotNull()]
    return with_global_position(values, order).select("pos", "value")


AMOUNT_VALIDATE_SQL = f"""
SELECT rindexer_id, value, {canonical_amount_sql('value')} AS canonical,
       {canonical_amount_sql('value')} IS NOT NULL AS valid FROM transfer_logs
"""

_DISTINCT_VALUES = f"SELECT DISTINCT {canonical_amount_sql('value')} AS canonical FROM transfer_logs"

AMOUNT_SORT_KEY_SQL = f"""
SELECT canonical, CASE WHEN canonical LIKE '-%'
  THEN '0' || translate(lpad(substr(canonical, 2), 78, '0'), '0123456789', '9876543210')
  ELSE '1' || lpad(canonical, 78, '0') END AS sort_key
FROM ({_DISTINCT_VALUES}) WHERE canonical IS NOT NULL
"""

SHORT_HEX_SQL = """
SELECT tx_hash, CASE WHEN regexp_matches(tx_hash, '^0x[0-9a-fA-F]{16,}$') AND length(tx_hash) > 18
  THEN substr(tx_hash, 1, 10) || '…' || right(tx_hash, 8) ELSE tx_hash END AS short
FROM (SELECT DISTINCT tx_hash FROM transfer_logs)
"""
