"""Near-duplicate vectors by exact comparison within shards.

Cluster centres cut the vectors of a label into shards: each vector is at home
with its nearest centre, and visits every other centre that a vector within
the range could have as its nearest. So of two vectors within the range, each
meets the other in the other's home. There, blocks of visitors are compared with blocks
of vectors at home, each pair of blocks in a task of its own. Tasks return
counts and components instead of pairs, whose number grows with the square of a crowd.
Centres decide how much is compared, never what is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerkit.llm.common import stored, texts
from ledgerkit.llm.components import connected_components

#: Vectors that cluster centres are fitted on, and vectors at home in a shard.
SAMPLE, SHARD = 20_000, 1500
#: Vectors at home, and as many visitors, that one task compares.
BLOCK = 1500


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(sample: list[tuple[str, list[float]]], total: int, rounds: int = 5) -> dict[str, np.ndarray]:
    """Centres by label, so many that about SHARD vectors are at home with each, by spherical k-means on a sample of (label, vector)."""
    centres, draw = {}, np.random.default_rng(0)
    for label in sorted({s[0] for s in sample}):
        x = _unit(np.array([v for name, v in sample if name == label]))
        k = int(min(max(1, round(total * len(x) / len(sample) / SHARD)), max(1, len(x) // 4)))
        c = x[draw.choice(len(x), k, replace=False)]
        for _ in range(rounds):
            nearest = (x @ c.T).argmax(axis=1)
            sums = np.zeros_like(c)
            np.add.at(sums, nearest, x)
            c = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, sums, c)
            c = _unit(c)
        centres[label] = c
    return centres


def _dealt(spark: SparkSession, centres: dict[str, np.ndarray], least: float):
    shared = spark.sparkContext.broadcast(centres)
    reach = (1 - max(least, 0.0) ** 2) ** 0.5

    @F.arrow_udf(ArrayType(LongType()))
    def deal(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        """Numbers of the label's centres: the nearest, then those that a vector within the range may be nearest to.

        A vector at an angle of t or less can lie across the plane halfway between two
        centres only if this one's distance from the plane is at most sin(t).
        A label without centres has the one number 0.
        """
        names, out = np.array(labels.to_pylist()), [[0]] * len(labels)
        for label in set(names.tolist()) & shared.value.keys():
            rows, c = np.nonzero(names == label)[0], shared.value[label]
            near = _unit(np.array([vectors[int(i)].as_py() for i in rows], float)) @ c.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))[home]
            visits = near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-6
            visits[np.arange(len(rows)), home] = False
            for i, own, others in zip(rows, home.tolist(), visits):
                out[i] = [own, *np.nonzero(others)[0].tolist()]
        return pa.array(out, pa.list_(pa.int64()))

    return deal


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the smallest one that links (a, b) lead to."""
    low = np.arange(n)
    while (low[a] != low[b]).any():
        left, right = low[a], low[b]
        np.minimum.at(low, np.maximum(left, right), np.minimum(left, right))
        while (low[low] != low).any():
            low = low[low]
    return low


def _comparing(least: float):
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """Per linked vector: copies of others within the range, counted for visitors only, and a vector of its component."""
        ids, places = np.unique(part["node"].to_numpy(), return_inverse=True)
        x, home = _unit(np.stack(part["vector"].to_numpy()).astype(float)), part["home"].to_numpy(bool)
        close = x[~home] @ x[home].T >= least
        close &= places[~home][:, None] != places[home]
        others = np.zeros(len(ids), np.int64)
        others[places[~home]] = np.where(close, part["copies"].to_numpy()[home], 0).sum(axis=1)
        a, b = np.nonzero(close)
        a, b = places[~home][a], places[home][b]
        linked = np.union1d(a, b)
        return pd.DataFrame({"node": ids[linked], "others": others[linked], "root": ids[smallest_reachable(a, b, len(ids))[linked]]})

    return compare


def usable(label: Column, vector: Column) -> Column:
    """Whether a vector can be compared: labelled, without null or non-finite components, not zero."""
    fine = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(label.isNotNull() & fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def compared_classes(classes: DataFrame, least: float) -> DataFrame:
    """Rows (node, others, root) for rows (node, label, vector, copies) that link at a cosine of ``least`` or more.

    Only equal labels and lengths link. A node's ``others`` add up to the copies of all
    it links with; links from node to root connect the same nodes as all links do.
    """
    spark = classes.sparkSession
    classes = classes.withColumn("label", F.concat_ws(":", "label", F.size("vector")))
    sample = classes.select("label", "vector").orderBy(F.xxhash64("node")).limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "node long, others long, root long")
    centres = fit_centres([(r.label, r.vector) for r in sample], classes.count())
    dealt = stored(classes.withColumn("shards", _dealt(spark, centres, least)("label", "vector")))
    met = dealt.select("node", "label", "vector", "copies", F.posexplode("shards").alias("place", "shard"))
    sizes = met.groupBy("label", "shard").agg(F.ceil(F.count_if(F.col("place") == 0) / BLOCK).alias("homes"),
                                              F.ceil(F.count("*") / BLOCK).alias("visits")).where("homes > 0")
    blocks = F.expr("""concat(
        transform(sequence(0, homes - 1), i -> struct(i AS i, pmod(xxhash64(node), visits) AS j, false AS home)),
        if(place = 0, transform(sequence(0, visits - 1), j -> struct(pmod(xxhash64(node), homes) AS i, j AS j, true AS home)), array()))""")
    parts = met.join(F.broadcast(sizes), ["label", "shard"]).select("node", "label", "shard", "vector", "copies", F.inline(blocks))
    return parts.groupBy("label", "shard", "i", "j").applyInPandas(_comparing(least), "node long, others long, root long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id and kept.

    Reads vec_id, embedding and label. Only vectors of equal label are
    compared; null labels and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. Exact copies are compared
    once and link with each other. component_id is the smallest vec_id reachable.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    fine = rows.where(usable(F.col("label"), F.col("vector")))
    classes = stored(fine.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    links = stored(compared_classes(classes.where("node is not null"), least))
    others = links.groupBy("node").agg(F.sum("others").alias("others"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (classes.join(others, "node", "left").join(components, "node", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    key = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("label", "vector")]
    return rows.alias("r").join(found.alias("f"), key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every vector, at a cosine of 0.93."""
    return near_vectors(texts(spark, folder, "embeddings"))
