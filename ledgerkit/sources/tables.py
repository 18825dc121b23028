"""Table access by name.

Every table is one Parquet dataset below a folder; reading it through
``spark.read.parquet`` keeps column pruning and filter push-down in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = ("transfer_logs", "wrap_logs")
PROJECT_TABLES = (
    "transfer_logs", "wrap_logs", "block_headers", "coverage_segments", "event_sources",
    "networks", "head_observations", "sync_cursors", "project_queries", "release_entries",
    "stored_objects",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).transfer_logs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def register_snapshots(spark: SparkSession, datasets: dict[str, str]) -> list[str]:
    """Make every dataset readable by its id as a temporary view.

    Snapshots are read in place, so a query over a view scans only the
    columns it uses.
    """
    names = []
    for dataset_id, path in datasets.items():
        spark.read.parquet(path).createOrReplaceTempView(dataset_id)
        names.append(dataset_id)
    return names
