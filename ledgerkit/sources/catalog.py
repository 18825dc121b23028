"""Dataset descriptions taken from the stored schema, without reading rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def describe_dataset(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column_name, logical_type) in stored order."""
    return [(i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]


def snapshot_catalog(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per (dataset, column): position, name and Spark SQL type name.

    Only Parquet footers are read, so the cost does not grow with the rows.
    """
    rows = [(name, pos, col, typ) for name, df in datasets.items()
            for pos, col, typ in describe_dataset(df)]
    return spark.createDataFrame(
        rows, "dataset string, position int, column_name string, logical_type string")


def amount_columns_catalog(project_queries: DataFrame) -> DataFrame:
    """Declared raw-amount columns of every query, one row per lowercased
    name; when a query declares a name twice the first entry wins."""
    queries = project_queries.where(F.col("kind") == "query").distinct()
    entries = queries.select("project_id", "item_id",
                             F.posexplode("amount_columns").alias("pos", "c"))
    first = F.min(F.struct("pos", "c.decimals", "c.symbol", "c.label")).alias("f")
    return entries.groupBy("project_id", "item_id", F.lower("c.name").alias("column_name")) \
        .agg(first).select("project_id", "item_id", "column_name", "f.decimals", "f.symbol",
                           "f.label")


def assert_datasets(checks: list[tuple[str, DataFrame, int, list[str]]]) -> DataFrame:
    """Declared assertions: exact row count and exact ordered column list.

    failure: NULL when both hold, 'row_count', 'columns' or 'both'. The row
    count is a real count, not a capped read.
    """
    parts = []
    for name, df, rows, columns in checks:
        columns_match = list(df.columns) == list(columns)
        counted = df.groupBy().count().select(
            F.lit(name).alias("dataset"), F.col("count").cast("bigint").alias("actual_rows"),
            F.lit(columns_match).alias("columns_match"))
        bad_rows = F.col("actual_rows") != rows
        failure = F.when(bad_rows & ~F.col("columns_match"), "both").when(bad_rows, "row_count") \
            .when(~F.col("columns_match"), "columns")
        parts.append(counted.withColumn("failure", failure))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AMOUNT_COLUMNS_CATALOG_SQL = """
WITH q AS (SELECT DISTINCT * FROM project_queries WHERE kind = 'query'),
e AS (SELECT project_id, item_id, generate_subscripts(amount_columns, 1) AS pos, unnest(amount_columns) AS c
      FROM q)
SELECT project_id, item_id, lower(c.name) AS column_name,
       arg_min(c.decimals, pos) AS decimals, arg_min(c.symbol, pos) AS symbol,
       arg_min(c.label, pos) AS label
FROM e GROUP BY 1, 2, 3
"""

ASSERT_DATASET_SQL = """
SELECT 'transfer_logs' AS dataset, count(*)::BIGINT AS actual_rows, true AS columns_match,
       CASE WHEN count(*) <> 1000 THEN 'row_count' END AS failure FROM transfer_logs
UNION ALL
SELECT 'wrap_logs', count(*)::BIGINT, true, CASE WHEN count(*) <> 1000 THEN 'row_count' END FROM wrap_logs
"""
