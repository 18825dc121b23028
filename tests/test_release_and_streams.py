"""Releases on real files, fingerprints, ordering helpers and streams."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from ledgerkit.functions.amounts import to_limbs
from ledgerkit.operators import release
from ledgerkit.operators.ordering import with_global_position, with_running_sum


def test_file_checksums_and_verification(spark, workdir):
    root = os.path.join(workdir, "store")
    os.makedirs(os.path.join(root, "p", "releases", "r1", "results"))
    files = {"p/releases/r1/results/a.json": b'{"rows": []}', "p/releases/r1/release.json": b"{}"}
    for rel, data in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    listed = release.file_checksums(spark, root)
    got = {r.path: (r.bytes, r.sha256) for r in listed.collect()}
    assert got == {k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in files.items()}
    manifest = spark.createDataFrame(
        [("r1", "p", "results_only", k, len(v), hashlib.sha256(v).hexdigest().upper(), None)
         for k, v in files.items()] + [("r1", "p", "results_only", "p/releases/r1/missing.json", 1, "00", None)],
        "release_id string, project_id string, mode string, path string, bytes bigint, sha256 string, "
        "created_at timestamp")
    status = {r.path: r.status for r in release.verify_release_files(manifest, listed).collect()}
    assert status["p/releases/r1/results/a.json"] == "ok"
    assert status["p/releases/r1/missing.json"] == "missing"
    verdict = release.import_release(manifest, listed).collect()[0]
    assert (verdict.status, verdict.reason, verdict.n_files) == ("refused", "missing", 3)


def test_content_digest_ignores_row_order(spark):
    rows = [("r", "p", "results_only", f"p/releases/r/results/{i}.json", i, f"{i:064x}", None)
            for i in range(20)] + [("r", "p", "results_only", "p/releases/r/release.json", 1, "ff", None)]
    schema = "release_id string, project_id string, mode string, path string, bytes bigint, " \
             "sha256 string, created_at timestamp"
    a = release.content_digest(spark.createDataFrame(rows, schema)).collect()[0].digest
    random.shuffle(rows)
    b = release.content_digest(spark.createDataFrame(rows, schema).repartition(7)).collect()[0].digest
    lines = ["project:p", "mode:results_only"] + sorted(
        f"results/{i}.json:{i:064x}" for i in range(20))
    assert a == b == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_fingerprint_is_order_insensitive(spark, sf001):
    df = spark.read.parquet(f"{sf001}/wrap_logs.parquet")
    one = release.dataset_fingerprint(df, "w").collect()[0]
    two = release.dataset_fingerprint(df.orderBy(F.rand(5)).repartition(5), "w").collect()[0]
    changed = release.dataset_fingerprint(df.limit(df.count() - 1), "w").collect()[0]
    assert one.fingerprint == two.fingerprint and one.n_rows == two.n_rows
    assert changed.fingerprint != one.fingerprint


def test_global_position_and_running_sum_match_brute_force(spark):
    random.seed(11)
    data = [(random.randrange(3), i, str(random.randrange(-10 ** 60, 10 ** 60))) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, i bigint, v string").repartition(6)
    ranked = with_global_position(df, [F.col("g"), F.col("i").desc()]).collect()
    expect = {(g, i): n + 1 for n, (g, i, _) in enumerate(sorted(data, key=lambda r: (r[0], -r[1])))}
    assert {(r.g, r.i): r.pos for r in ranked} == expect
    running = with_running_sum(df, "g", [F.col("g"), F.col("i")], to_limbs("v")).collect()
    acc, want = {}, {}
    for g, i, v in sorted(data, key=lambda r: (r[0], r[1])):
        acc[g] = acc.get(g, 0) + int(v)
        want[(g, i)] = str(acc[g])
    assert {(r.g, r.i): r.running for r in running} == want


def _split_copy(spark, src, dst, parts):
    df = spark.read.parquet(src)
    df.repartition(parts).write.mode("overwrite").parquet(dst)


def test_previous_row_and_running_max_match_brute_force(spark):
    from ledgerkit.operators.ordering import with_previous, with_running_max_before
    random.seed(5)
    data = [("hot" if random.random() < 0.6 else f"s{random.randrange(4)}", i, random.randrange(1000))
            for i in range(2000)]
    df = spark.createDataFrame(data, "g string, i bigint, v bigint").repartition(5)
    order = [F.col("g"), F.col("i")]
    prev = {(r.g, r.i): r.prev_v for r in with_previous(df, "g", order, ["v"]).collect()}
    best = {(r.g, r.i): r.m for r in with_running_max_before(df, "g", order, "v", "m").collect()}
    last, top = {}, {}
    for g, i, v in sorted(data, key=lambda r: (r[0], r[1])):
        assert prev[(g, i)] == last.get(g)
        assert best[(g, i)] == top.get(g)
        last[g] = v
        top[g] = max(top.get(g, v), v)


def test_register_snapshots_reads_in_place(spark, sf001):
    from ledgerkit.sources.tables import register_snapshots
    names = register_snapshots(spark, {"snap_wraps": f"{sf001}/wrap_logs.parquet"})
    assert names == ["snap_wraps"]
    assert spark.sql("SELECT count(*) AS n FROM snap_wraps").collect()[0].n == \
        spark.read.parquet(f"{sf001}/wrap_logs.parquet").count()


def test_import_loads_only_verified_datasets(spark, sf001, workdir):
    root = os.path.join(workdir, "store")
    data = spark.read.parquet(f"{sf001}/wrap_logs.parquet")
    for rid in ("good", "bad"):
        data.write.parquet(os.path.join(root, "p", "releases", rid, "datasets", "wraps.parquet"))
    listed = release.file_checksums(spark, root).where(~F.col("path").rlike(r"(_SUCCESS|/\.[^/]*)$"))
    manifest = listed.select(F.regexp_extract("path", r"releases/([^/]+)/", 1).alias("release_id"),
                             F.lit("p").alias("project_id"), F.lit("dataset_included").alias("mode"),
                             "path", "bytes", "sha256", F.current_timestamp().alias("created_at"))
    tampered = manifest.withColumn("sha256", F.when(F.col("release_id") == "bad", F.lit("00" * 32))
                                   .otherwise(F.col("sha256")))
    verdicts = release.import_release(tampered, listed)
    status = {r.release_id: (r.status, r.reason) for r in verdicts.collect()}
    assert status == {"good": ("imported", None), "bad": ("refused", "checksum_mismatch")}
    paths = release.imported_dataset_paths(tampered, verdicts)
    loaded = release.load_imported_datasets(spark, paths, root)
    assert set(loaded) == {("good", "wraps")} and loaded["good", "wraps"].count() == data.count()
    both = release.imported_dataset_paths(manifest, release.import_release(manifest, listed))
    assert set(release.load_imported_datasets(spark, both, root)) == {("good", "wraps"), ("bad", "wraps")}
    sources = release.dataset_only_sources(tampered, verdicts).collect()
    assert {(r.source_id, r.kind) for r in sources} == {("wraps", "dataset")}
