"""Reading an event table from PostgreSQL through Spark's JDBC source.

The read is split into block-number ranges so many tasks read in parallel,
wide integers arrive as text (``numeric`` would otherwise become decimal or
double), and filters on the returned DataFrame are pushed into the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that must stay exact text whatever the database type.
TEXT_COLUMNS = ("value", "wad", "log_index")


def jdbc_options(url: str, table: str, lower_block: int, upper_block: int, partitions: int,
                 user: str | None = None, password: str | None = None,
                 text_columns: tuple[str, ...] = TEXT_COLUMNS, fetch_size: int = 10_000) -> dict:
    """Options for a read-only, block-partitioned JDBC scan."""
    if upper_block < lower_block:
        raise ValueError("upper_block below lower_block")
    options = {
        "url": url, "dbtable": table, "partitionColumn": "block_number",
        "lowerBound": str(lower_block), "upperBound": str(upper_block + 1),
        "numPartitions": str(max(1, partitions)), "fetchsize": str(fetch_size),
        "customSchema": ", ".join(f"{c} STRING" for c in text_columns),
        "sessionInitStatement": "SET SESSION CHARACTERISTICS AS TRANSACTION READ ONLY",
    }
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    return options


def read_event_table(spark: SparkSession, **kwargs) -> DataFrame:
    """Event table from PostgreSQL with block_number and tx_index as bigint."""
    from pyspark.sql import functions as F
    df = spark.read.format("jdbc").options(**jdbc_options(**kwargs)).load()
    casts = {c: F.col(c).cast("bigint") for c in ("block_number", "tx_index") if c in df.columns}
    return df.withColumns(casts) if casts else df
