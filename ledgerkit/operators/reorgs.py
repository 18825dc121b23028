"""Repair of a stored event table after chain reorganisations.

When a block is replaced, its events must go and those of the new block come
in. Only blocks with several headers can have changed, and only block ranges
that hold such changes are written again; the files of all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.hexutil import normalise_hex
from ledgerkit.operators.canonical import CANONICAL_COLUMNS, EVENT_KEY, canonical_events, write_canonical_events
from ledgerkit.session import path_exists

BLOCK = ["chain_id", "block_number"]
RANGE = ["chain_id", "block_range"]
CHANGE_COLUMNS = [*EVENT_KEY, "action", "old_hash", "new_hash"]


def latest_headers(headers: DataFrame) -> DataFrame:
    """One header for each block: the one fetched last, of several the smallest hash."""
    newest = F.min_by(F.struct(*[c for c in headers.columns if c not in BLOCK]),
                      F.struct(-F.unix_micros(F.col("fetched_at").cast("timestamp")), normalise_hex("block_hash")))
    return headers.groupBy(*BLOCK).agg(newest.alias("h")).select(*BLOCK, "h.*")


def hashed_events(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Canonical events with the hash of their block, as the event table stores them."""
    return canonical_events(transfers, headers, extra=("block_hash",)).withColumn("block_hash", normalise_hex("block_hash"))


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The event table at ``path``, with its block ranges."""
    return spark.read.parquet(path).select(*CANONICAL_COLUMNS, "block_hash", "block_range") \
        .withColumn("chain_id", F.col("chain_id").cast("int"))


def contested_blocks(headers: DataFrame) -> DataFrame:
    """Blocks with several hashes: only they can have been replaced."""
    block_hash = normalise_hex("block_hash")
    return headers.groupBy(*BLOCK).agg(F.min(block_hash).alias("a"), F.max(block_hash).alias("b")).where("a <> b").select(*BLOCK)


def event_changes(stored: DataFrame, transfers: DataFrame, headers: DataFrame, contested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a repair changes in ``stored``, and the events of all ``contested`` blocks, as they should be.

    A change is 'removed' if its event is only stored, 'added' if it is missing, and 'replaced' if it is stored
    under another block hash.
    """
    right = hashed_events(transfers.join(contested, BLOCK, "left_semi"), latest_headers(headers.join(contested, BLOCK, "left_semi")))
    old = stored.join(contested, BLOCK, "left_semi").select(*EVENT_KEY, F.col("block_hash").alias("old_hash"))
    both = old.join(right.select(*EVENT_KEY, F.col("block_hash").alias("new_hash")), [*EVENT_KEY], "full")
    action = F.when(F.col("new_hash").isNull(), "removed").when(F.col("old_hash").isNull(), "added") \
        .when(F.col("old_hash") != F.col("new_hash"), "replaced")
    return both.withColumn("action", action).where("action is not null").select(*CHANGE_COLUMNS), right


def _kept(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as written to ``path``, now or by an earlier call."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repair_events(path: str, transfers: DataFrame, headers: DataFrame, work: str, block_span: int = 100_000) -> DataFrame:
    """Bring the event table at ``path`` in line with the latest headers; returns the changes.

    ``block_span`` is the one that the table was written with. The changes, then the new contents of
    the ranges they touch, are written to ``work`` before the table is altered. A repair that was interrupted is finished by
    calling this again with the same ``work``; a new repair takes a new folder.

    The few contested blocks are written first. Spark then knows their size and can bring them to the events,
    instead of moving all events to find those of the blocks. What each table has of these blocks is written next,
    so that comparing and repairing them reads no whole table again.
    """
    spark = transfers.sparkSession
    stored = stored_events(spark, path)
    contested = _kept(contested_blocks(headers), f"{work}/contested")

    def disputed(table: DataFrame, name: str) -> DataFrame:
        return _kept(table.join(contested, BLOCK, "left_semi").hint("rebalance"), f"{work}/{name}")

    old = disputed(stored, "stored")
    changes, right = event_changes(old, disputed(transfers.select(*CANONICAL_COLUMNS, "block_hash"), "transfers"),
                                   disputed(headers, "headers"), contested)
    changes = _kept(changes, f"{work}/changes")
    touched = changes.select("chain_id", F.floor(F.col("block_number") / block_span).alias("block_range")).distinct()
    if not path_exists(spark, f"{work}/ranges/_SUCCESS"):
        unchanged = old.join(touched, RANGE, "left_semi").join(changes, [*EVENT_KEY], "left_anti")
        brought = right.join(changes.where("action <> 'removed'"), [*EVENT_KEY], "left_semi")
        settled = stored.join(touched, RANGE, "left_semi").join(contested, BLOCK, "left_anti").drop("block_range")
        rows = settled.unionByName(unchanged.drop("block_range").unionByName(brought).hint("rebalance"))
        write_canonical_events(rows, f"{work}/ranges", block_span, in_ranges=True)
    _replace_ranges(spark, path, f"{work}/ranges", stored.drop("block_range"), touched, block_span)
    return changes


def _replace_ranges(spark: SparkSession, path: str, ranges: str, stored: DataFrame, touched: DataFrame, block_span: int) -> None:
    """Put the ranges written at ``ranges`` in the place of the table's own; ranges that lost all events become empty.

    A range has a folder at ``ranges`` if it has events, so none are read to tell.
    """
    folders = [f"chain_id={r['chain_id']}/block_range={r['block_range']}" for r in touched.toLocalIterator()]
    emptied = [f for f in folders if not path_exists(spark, f"{ranges}/{f}")]
    if len(emptied) < len(folders):
        filled = spark.read.schema(stored.schema).parquet(ranges)
        write_canonical_events(filled, path, block_span, only_these_ranges=True, in_ranges=True)
    for folder in emptied:
        stored.limit(0).drop("chain_id").write.mode("overwrite").parquet(f"{path}/{folder}")
