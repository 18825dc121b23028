"""Column-level views of a dataset: hiding, text search, hex normal form,
and a one-pass profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StringType

from ledgerkit.functions.amounts import is_amount
from ledgerkit.functions.hexutil import normalise_hex

HEX_COLUMNS = ("contract_address", "from_address", "to_address", "tx_hash", "block_hash")


def hide_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop every column whose name equals one of ``names`` ignoring case.

    Unknown names are ignored; rows and the other columns are untouched.
    """
    hidden = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in hidden])


def row_text_filter(df: DataFrame, needle: str, columns: list[str]) -> DataFrame:
    """Rows where some visible non-NULL cell contains the trimmed needle.

    Case is ignored on both sides; an empty needle keeps every row.
    """
    wanted = needle.strip().lower()
    if not wanted:
        return df
    hits = [F.coalesce(F.lower(F.col(c).cast("string")).contains(wanted), F.lit(False))
            for c in columns]
    return df.where(reduce(lambda a, b: a | b, hits))


def normalise_hex_columns(df: DataFrame, columns=HEX_COLUMNS) -> DataFrame:
    """Lowercase the given address and hash columns, nothing else."""
    present = set(columns)
    return df.select(*[normalise_hex(c).alias(c) if c in present else F.col(c)
                       for c in df.columns])


_ADDRESS_TEXT = r"^0x[0-9a-fA-F]{40}$"


def _kind_by_name(name: str) -> str | None:
    lowered = name.lower()
    if "address" in lowered or lowered in ("from", "to"):
        return "address"
    if lowered == "tx_hash":
        return "tx"
    if lowered == "block_number":
        return "block"
    return None


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: does it read as numbers, and what kind of value is it.

    numeric: number types always; text columns when they hold at least one
    value and every value is a valid integer. kind: by name first
    (address / tx / block), then 'address' for text columns whose every
    value is a 20-byte hex address, else 'text'. One aggregation pass over
    the table computes every flag; nothing but the flags reaches the driver.
    """
    aggs = []
    plan = []
    for field in df.schema.fields:
        name = field.name
        dtype = field.dataType
        c = F.col(name)
        is_number = isinstance(dtype, (IntegralType, DecimalType, DoubleType, FloatType))
        is_text = isinstance(dtype, StringType)
        if is_text:
            aggs += [F.count(c).alias(f"{name}__n"),
                     F.bool_and(F.when(c.isNotNull(), is_amount(c))).alias(f"{name}__int"),
                     F.bool_and(F.when(c.isNotNull(), c.rlike(_ADDRESS_TEXT))).alias(f"{name}__addr")]
        plan.append((name, is_number, is_text))
    stats = df.agg(*aggs) if aggs else df.limit(0).agg(F.count(F.lit(1)))
    rows = []
    for name, is_number, is_text in plan:
        if is_number:
            numeric = F.lit(True)
        elif is_text:
            numeric = (F.col(f"{name}__n") > 0) & F.coalesce(F.col(f"{name}__int"), F.lit(False))
        else:
            numeric = F.lit(False)
        by_name = _kind_by_name(name)
        if by_name:
            kind = F.lit(by_name)
        elif is_text:
            looks = (F.col(f"{name}__n") > 0) & F.coalesce(F.col(f"{name}__addr"), F.lit(False))
            kind = F.when(looks, F.lit("address")).otherwise(F.lit("text"))
        else:
            kind = F.lit("text")
        rows.append(F.struct(F.lit(name).alias("column_name"), numeric.alias("numeric"),
                             kind.alias("kind")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


HIDE_COLUMNS_SQL = """
SELECT rindexer_id, contract_address, from_address, to_address, value, tx_hash, block_number,
       block_timestamp, block_hash, log_index FROM transfer_logs
"""

ROW_TEXT_FILTER_SQL = """
SELECT rindexer_id FROM transfer_logs
WHERE coalesce(contains(lower(contract_address), 'dead'), false)
   OR coalesce(contains(lower(from_address), 'dead'), false)
   OR coalesce(contains(lower(to_address), 'dead'), false)
   OR coalesce(contains(lower(value), 'dead'), false)
   OR coalesce(contains(lower(tx_hash), 'dead'), false)
"""

NORMALISE_HEX_SQL = """
SELECT rindexer_id, lower(contract_address) AS contract_address, lower(from_address) AS from_address,
       lower(to_address) AS to_address, lower(tx_hash) AS tx_hash, lower(block_hash) AS block_hash,
       block_number, value FROM transfer_logs
"""
