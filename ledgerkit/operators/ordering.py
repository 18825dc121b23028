"""Global positions and running sums without a single-partition window.

``row_number() over (order by ...)`` and running sums over a whole table
send every row through one task. Here the rows are range-partitioned and
sorted by Spark instead; each partition is counted (or summed) on its own,
the per-partition results - one row per partition - are turned into
offsets, and every row adds its partition's offset to its local position.
The sorted, tagged rows are checkpointed to the shared checkpoint folder
first, so every later step sees the same partitioning even after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import LIMB_TYPE, Limbs, limbs_of, with_limb_text
from ledgerkit.session import checkpoint_dir


def _tag_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    return tagged.checkpoint(eager=True)


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in the given total order.

    ``order`` should end in a unique tie-break so positions are stable.
    """
    tagged = _tag_sorted(df, order)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def with_running_sum(df: DataFrame, group: str, order: list[Column], limbs: Limbs,
                     name: str = "running") -> DataFrame:
    """Add the exact running sum (ROWS frame) of ``limbs`` within ``group``.

    ``order`` must start with ``group`` and end in a unique tie-break. Work is
    split by range partition, so one large group is spread over many tasks:
    each (partition, group) gets its total, earlier totals of the same group
    become an offset, and the running sum inside a partition is a window
    over (partition, group) only.
    """
    staged = df.select("*", *limbs.alias("_v"))
    tagged = _tag_sorted(staged, order)
    v = limbs_of("_v")
    totals = tagged.groupBy("_pid", group).agg(*v.sum().alias("_t"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(LIMB_TYPE)
    offsets = totals.select("_pid", group, *[
        F.coalesce(F.sum(F.col(f"_t_{p}")).over(earlier), zero).cast(LIMB_TYPE).alias(f"_o_{p}")
        for p in "hml"])
    local = Window.partitionBy("_pid", group).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = v.sum().over(local)
    with_local = tagged.select("*", *running.alias("_r"))
    joined = with_local.join(offsets, ["_pid", group])
    total = joined.select("*", *(limbs_of("_r") + limbs_of("_o")).alias("_t"))
    return (with_limb_text(total, "_t", name)
            .drop("_pid", "_local", *[f"_{s}_{p}" for s in ("v", "r", "o") for p in "hml"]))


def with_previous(df: DataFrame, group: str, order: list[Column], columns: list[str],
                  pos: str = "seq") -> DataFrame:
    """Add a global position and, per row, the given columns of the row just
    before it in the same group (``prev_<column>``; NULL for a group's first
    row).

    The predecessor is found by an equi-join on the unique position, so
    no group is gathered into one task whatever its size.
    """
    ranked = with_global_position(df, order, pos)
    prev = ranked.select((F.col(pos) + 1).alias(pos), F.col(group).alias("_prev_group"),
                         *[F.col(c).alias(f"_prev_{c}") for c in columns])
    joined = ranked.join(prev, pos, "left")
    same = F.col("_prev_group").eqNullSafe(F.col(group))
    return joined.select(*ranked.columns, *[F.when(same, F.col(f"_prev_{c}")).alias(f"prev_{c}")
                                            for c in columns])


def with_running_max_before(df: DataFrame, group: str, order: list[Column], value: str,
                            name: str) -> DataFrame:
    """Add the largest ``value`` over all earlier rows of the same group in
    ``order`` (NULL for the first row), spread over range partitions like
    ``with_running_sum``."""
    tagged = _tag_sorted(df, order)
    part_max = tagged.groupBy("_pid", group).agg(F.max(value).alias("_pmax"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_pid", group, F.max("_pmax").over(earlier).alias("_off"))
    local = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("_lmax", F.max(value).over(local))
    joined = with_local.join(offsets, ["_pid", group])
    return joined.withColumn(name, F.greatest("_off", "_lmax")).drop("_pid", "_local", "_off", "_lmax")


def with_running_limbs(df: DataFrame, group: list[str], order: list[Column], names: list[str]) -> DataFrame:
    """Replace the limbs of each name by their exact running sums within ``group``.

    ``order`` is a total order inside a group. Work is split as in ``with_running_sum``; only groups
    that a border between partitions divides need an offset, so there are fewer offsets than partitions.
    Such a group goes on in the first row of a partition, so only the groups of first rows are summed for it.
    Once sorted, rows keep their order by their place alone; columns of ``order`` that nobody reads later are not moved again.
    """
    tagged = _tag_sorted(df, [*map(F.col, group), *order])
    divided = F.broadcast(tagged.where("_local = 0").select(*group).distinct())
    totals = tagged.join(divided, group, "left_semi").groupBy("_pid", *group).agg(
        *[c for n in names for c in limbs_of(n).sum().alias(f"_t{n}")])
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.count("*").over(earlier).alias("_parts"), *[
        c for n in names for c in limbs_of(f"_t{n}").sum().over(earlier).alias(f"_o{n}")]).where("_parts > 0").drop("_parts")
    local = Window.partitionBy("_pid", *group).orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = [c for c in df.columns if c not in {f"{n}_{p}" for n in names for p in "hml"}]
    summed = tagged.select("_pid", *rest, *[c for n in names for c in limbs_of(n).sum().over(local).alias(n)])
    return summed.join(F.broadcast(offsets), ["_pid", *group], "left").select(
        *rest, *[c for n in names for c in (limbs_of(n) + limbs_of(f"_o{n}").coalesce_zero()).alias(n)])


def by_group_size(df: DataFrame, group: list[str], least: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Rows of groups that one task can take as a whole, and rows of larger ones.

    A group is large if it has more rows than an average shuffle partition, and more than ``least``. Groups are counted
    by hash, several in one count, so hardly anything is moved for it; a small group that shares its count
    with a large one only goes the same way. ``df`` is read several times.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*group), F.lit(100 * partitions))
    many = F.when(F.col("count") > least, F.struct("share", "count"))
    found = df.groupBy(share.alias("share")).count().agg(F.sum("count").alias("rows"), F.collect_list(many).alias("many")).first()
    large = share.isin([s for s, n in found["many"] if n * partitions > found["rows"]])
    return df.where(~large), df.where(large)
