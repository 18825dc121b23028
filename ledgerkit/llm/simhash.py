"""Near-duplicate documents by fingerprints that differ in few bits.

A document's fingerprint holds, for each of 64 bits, what most hashes of its
word shingles hold. To find close fingerprints without comparing all pairs,
a fingerprint is cut into three segments. Of two fingerprints that differ in
at most two bits, one segment is equal in both, and the next segment differs
in at most two bits. That next segment is decoded with the binary Golay code
of length 23 into the indices of its nearby codewords, chosen such that
segments at distance two or less always have an index in common. A key is the
equal segment with one such index; fingerprints that share a key are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerkit.llm.common import stored, texts
from ledgerkit.llm.components import connected_components

SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Bit distance that the codeword indices and the segments are laid out for.
MAX_DISTANCE = 2
#: Up to this many fingerprints under one key are compared in pairs.
CROWD = 8
#: Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials on division by the generator."""
    words = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        words = np.where(words >> np.uint32(bit) & np.uint32(1), words ^ np.uint32(GOLAY << (bit - 11)), words)
    return words


def _nearby() -> np.ndarray:
    """By syndrome, six error patterns that lead to codewords.

    The code is perfect: each word has one codeword within distance three. A
    word at distance three also has five at distance four, which are needed
    for words two bits apart that decode differently. Other rows repeat their one pattern.
    """
    table = np.zeros((2048, 6), np.uint32)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.uint32)
        syndromes = _syndromes(errors)
        if weight < 4:
            table[syndromes] = errors[:, None]
        else:
            order = np.argsort(syndromes, kind="stable")
            table[np.unique(syndromes), 1:] = errors[order].reshape(-1, 5)
    return table


NEARBY = _nearby()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For each word of up to 23 bits the 12-bit indices of six nearby codewords, repeats included."""
    return (words.astype(np.uint32)[:, None] ^ NEARBY[_syndromes(words)]) >> np.uint32(11)


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a whole text; 0 for null or a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:i + n] for i in range(width))))
                         if len(words) >= width else (xxhash.xxh64_intdigest(b" ".join(words), SEED),), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def _fingerprints(width: int):
    @F.arrow_udf(LongType())
    def of(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), width) for t in column], pa.int64())

    return of


@F.arrow_udf(ArrayType(LongType()))
def _keys(column: pa.Array) -> pa.Array:
    prints = column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [(k << 40 | parts[k] << 12)[:, None] | codeword_indices(parts[(k + 1) % 3]).astype(np.int64) for k in range(3)]
    flat = np.concatenate(keys, axis=1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at two or fewer differing bits.

    ``prints`` has one row per different fingerprint: print (long) and node.
    Every link joins two that are that close. Under a crowded key not all pairs are made.
    There, two fingerprints are close exactly if some value lies within one bit
    of both; at most 65 fingerprints lie that near to any value, and each is
    linked to the smallest of them.
    """
    keyed = prints.select("print", "node", F.explode(F.array_distinct(_keys("print"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"))
    few = shared.where(F.col("n") <= CROWD)
    other = few.select("key", F.col("print").alias("print_b"), F.col("node").alias("b"))
    pairs = few.join(other, "key").where("node < b").where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("print_b"))) <= MAX_DISTANCE).select(F.col("node").alias("a"), "b")
    many = shared.where(F.col("n") > CROWD).select("print", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
    near = many.select("node", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("print")))).alias("value"))
    groups = near.groupBy("value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    stars = groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
    return pairs.union(stars).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Only doc_id and text are read. Texts are taken whole: A-Z in lower case,
    shingles of ``width`` words, repeats included; a shorter text is one
    shingle, a text without words (or null) has fingerprint 0 and is linked
    like any other. Fingerprints link at two or fewer differing bits;
    component_id is the smallest doc_id reachable over links. Rows that repeat
    a doc_id each get a row; a null doc_id is never the smallest.
    """
    prints = stored(docs.select("doc_id", _fingerprints(width)("text").alias("print")))
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    linked = connected_components(close_links(classes.where("node is not null")))
    found = classes.join(linked, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each component of fingerprints, the row with the smallest doc_id.

    Rows go only if their texts are near duplicates: a null or repeated doc_id
    alone drops none. A null doc_id is never the smallest if others are there. Columns stay as they are.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256))
    prints = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("row_key")).alias("first"),
                         _fingerprints(width)("text").alias("print"))
    classes = stored(prints.groupBy("print").agg(F.min("first").alias("first")))
    linked = connected_components(close_links(classes.select("print", F.col("print").alias("node"))))
    first = (classes.join(linked.withColumnRenamed("node", "print"), "print", "left")
             .groupBy(F.coalesce("component", "print")).agg(F.min("first").alias("first")))
    return (docs.withColumn("row_key", key).join(first.select("first.row_key"), "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(*docs.columns))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, three-word shingles."""
    return near_duplicates(texts(spark, folder))
