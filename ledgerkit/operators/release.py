"""Releases: manifests, verification, content identity, import, fingerprints.

A release is a folder ``<project_id>/releases/<release_id>/`` holding result
documents, a summary page, ``release.json`` and, by mode, dataset files.
Its manifest lists every file with size and SHA-256; a second party checks
stored files against it before loading anything. Checksums of real files
are computed on the executors from ``binaryFile`` rows; manifests of
different releases never meet in one task except for the per-release digest,
whose lines must be hashed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INCLUDED_DATASET_LIMIT = 100 * 1024 * 1024  # bytes a 'dataset_included' release may copy
_STATUS_ORDER = ("unsafe", "missing", "ambiguous", "size_mismatch", "checksum_mismatch")


def release_prefix() -> Column:
    return F.concat(F.col("project_id"), F.lit("/releases/"), F.col("release_id"), F.lit("/"))


def unsafe_path(path: Column) -> Column:
    """A path that climbs out ('..' segment) or is absolute."""
    return F.array_contains(F.split(path, "/"), "..") | path.startswith("/")


def manifest_paths(entries: DataFrame) -> DataFrame:
    """One manifest row per path (rows equal in path are copies)."""
    return entries.dropDuplicates(["path"])


def verify_release_files(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Per path in either listing: ok, or the first failing check.

    Order of checks: unsafe, extra (only stored), missing (only in the
    manifest), ambiguous (two distinct stored rows), size_mismatch,
    checksum_mismatch (case-insensitive).
    """
    manifest = manifest_paths(entries).select(
        "path", "release_id", F.col("bytes").alias("m_bytes"), F.lower("sha256").alias("m_sha"))
    files = stored.distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("n_stored"), F.first("bytes").alias("s_bytes"),
        F.first(F.lower("sha256")).alias("s_sha"))
    both = manifest.join(files, "path", "full")
    in_manifest = F.col("release_id").isNotNull()
    in_store = F.col("n_stored").isNotNull()
    status = F.when(in_manifest & unsafe_path(F.col("path")), "unsafe") \
        .when(~in_manifest, "extra").when(~in_store, "missing") \
        .when(F.col("n_stored") >= 2, "ambiguous") \
        .when(F.col("m_bytes") != F.col("s_bytes"), "size_mismatch") \
        .when(F.col("m_sha") != F.col("s_sha"), "checksum_mismatch").otherwise("ok")
    return both.select("path", "release_id", status.alias("status"))


def import_release(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Per release: 'imported' when every manifest file is ok, else 'refused'
    with the first failing reason in the order unsafe, missing, ambiguous,
    size_mismatch, checksum_mismatch. Stray stored files do not block."""
    checked = verify_release_files(entries, stored).where(F.col("release_id").isNotNull())
    rank = F.create_map(*[F.lit(x) for i, s in enumerate(_STATUS_ORDER) for x in (s, i)])
    worst = F.min(F.when(F.col("status") != "ok", F.struct(rank[F.col("status")].alias("r"),
                                                          F.col("status").alias("s"))))
    per = checked.groupBy("release_id").agg(worst.alias("_w"),
                                            F.count(F.lit(1)).alias("n_files"))
    return per.select("release_id",
                      F.when(F.col("_w").isNull(), "imported").otherwise("refused").alias("status"),
                      F.col("_w.s").alias("reason"), F.col("n_files").cast("bigint"))


def imported_dataset_paths(entries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Dataset files (``datasets/`` below the release folder) of imported
    releases only."""
    ok = verdicts.where(F.col("status") == "imported").select("release_id")
    rows = manifest_paths(entries).join(ok, "release_id", "left_semi")
    # A dataset is a file or a folder of part files directly below datasets/.
    return rows.where(F.col("path").startswith(F.concat(release_prefix(), F.lit("datasets/")))) \
        .select("release_id", "project_id",
                F.regexp_extract("path", r"^(.*?/datasets/[^/]+)", 1).alias("path"),
                F.regexp_extract("path", r"/datasets/([^/]+?)(\.parquet)?(/|$)", 1).alias("dataset_id")) \
        .distinct()


def load_imported_datasets(spark: SparkSession, dataset_paths: DataFrame, root: str) -> dict[tuple[str, str], DataFrame]:
    """Read verified dataset files below ``root`` as DataFrames by release and dataset id.

    Only the list of verified paths reaches the driver; the data stays on
    the executors.
    """
    out = {}
    for row in dataset_paths.select("release_id", "dataset_id", "path").distinct().collect():
        out[row["release_id"], row["dataset_id"]] = spark.read.parquet(f"{root.rstrip('/')}/{row['path']}")
    return out


def dataset_only_sources(entries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The imported project rewritten to dataset-only sources: one source per
    imported dataset file, pointing at the file instead of a chain."""
    paths = imported_dataset_paths(entries, verdicts)
    return paths.select("project_id", F.col("dataset_id").alias("source_id"),
                        F.lit("dataset").alias("kind"), F.col("path").alias("location"))


def take_over_releases(entries: DataFrame, stored: DataFrame, path: str, root: str | None = None) -> DataFrame:
    """Import every release that passes its checks; returns the verdicts of ``import_release``.

    Writes to ``path``: the verdicts, and the imported projects as dataset-only
    sources. With ``root``, the folder that the listed files lie in, the datasets of imported
    releases are read from there and stored beside them, by release and dataset; refused releases leave nothing.
    """
    spark = entries.sparkSession
    schema = import_release(entries, stored).schema
    import_release(entries, stored).write.parquet(f"{path}/verdicts")
    verdicts = spark.read.schema(schema).parquet(f"{path}/verdicts")
    dataset_only_sources(entries, verdicts).write.parquet(f"{path}/sources")
    if root:
        for (release, dataset), rows in load_imported_datasets(spark, imported_dataset_paths(entries, verdicts), root).items():
            rows.write.parquet(f"{path}/datasets/{release}/{dataset}")
    return verdicts


def release_manifest(entries: DataFrame) -> DataFrame:
    """Per release: files, bytes, dataset bytes, and the size refusal."""
    rows = manifest_paths(entries)
    is_dataset = F.col("path").startswith(F.concat(release_prefix(), F.lit("datasets/")))
    per = rows.groupBy("release_id").agg(
        F.first("mode").alias("mode"), F.count(F.lit(1)).alias("n_files"),
        F.sum("bytes").alias("total_bytes"),
        F.coalesce(F.sum(F.when(is_dataset, F.col("bytes"))), F.lit(0)).alias("dataset_bytes"))
    too_large = (F.col("mode") == "dataset_included") & (F.col("dataset_bytes") > INCLUDED_DATASET_LIMIT)
    return per.select("release_id", "mode", F.col("n_files").cast("bigint"),
                      F.col("total_bytes").cast("bigint"), F.col("dataset_bytes").cast("bigint"),
                      F.when(too_large, "refused_too_large").otherwise("ok").alias("status"))


def content_digest(entries: DataFrame) -> DataFrame:
    """Per release: SHA-256 over 'project:..', 'mode:..' and the sorted
    '<relative path>:<sha256>' lines (release.json excluded), joined by '\\n'.

    Row order does not matter: lines are sorted by relative path (byte
    order) before hashing.
    """
    rows = manifest_paths(entries)
    prefix = release_prefix()
    rel = F.when(F.col("path").startswith(prefix), F.expr("substring(path, length(project_id) + "
                                                          "length(release_id) + 12)")) \
        .otherwise(F.col("path"))
    lines = rows.select("release_id", "project_id", "mode", rel.alias("rel"), "sha256") \
        .where(F.col("rel") != "release.json")
    per = lines.groupBy("release_id").agg(
        F.first("project_id").alias("project_id"), F.first("mode").alias("mode"),
        F.array_sort(F.collect_list(F.struct("rel", "sha256"))).alias("_files"))
    body = F.concat_ws("\n", F.concat(F.lit("project:"), F.col("project_id")),
                       F.concat(F.lit("mode:"), F.col("mode")),
                       F.transform("_files", lambda x: F.concat(x["rel"], F.lit(":"), x["sha256"])))
    digests = per.select("release_id", F.sha2(body, 256).alias("digest"))
    # A release whose every entry is release.json still has a digest.
    heads = rows.groupBy("release_id").agg(F.first("project_id").alias("project_id"),
                                           F.first("mode").alias("mode"))
    empty = heads.join(digests, "release_id", "left_anti").select(
        "release_id", F.sha2(F.concat(F.lit("project:"), F.col("project_id"), F.lit("\nmode:"),
                                      F.col("mode")), 256).alias("digest"))
    return digests.unionByName(empty)


def file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Listing of stored files below ``root``: relative path, bytes, SHA-256.

    Hashes are computed on the executors from ``binaryFile`` rows; keep
    files under 1 GiB (a binaryFile row is capped at 2 GiB).
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_replace(F.col("path"), r"^(file:)?/*" + base.lstrip("/").replace(".", r"\.") + "/", "")
    return files.select(rel.alias("path"), F.col("length").alias("bytes"),
                        F.sha2(F.col("content"), 256).alias("sha256"),
                        F.col("modificationTime").alias("modified_at"))


_FINGER_PARTS = 4  # 4 x 15 hex digits of each row hash are summed exactly


def dataset_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """Order-insensitive content fingerprint of a dataset.

    Each row is hashed (SHA-256 of its columns as text with a NULL marker);
    four 60-bit pieces of the hashes are summed exactly as decimals, and the
    row count plus the sums are hashed once more. Equal multisets of rows
    give equal fingerprints whatever the file layout or row order; the sums
    are plain aggregates, so the work is one partial aggregation.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns]
    row_hash = F.sha2(F.concat_ws("\u0001", *cells), 256)
    parts = [F.conv(F.substring(row_hash, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")
             for i in range(_FINGER_PARTS)]
    sums = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.coalesce(F.sum(p), F.lit(0).cast("decimal(38,0)")).alias(f"s{i}")
                    for i, p in enumerate(parts)])
    text = F.concat_ws(":", F.col("n_rows").cast("string"),
                       *[F.col(f"s{i}").cast("string") for i in range(_FINGER_PARTS)])
    return sums.select(F.lit(name).alias("dataset"), "n_rows",
                       F.sha2(text, 256).alias("fingerprint"))


VERIFY_RELEASE_FILES_SQL = """
WITH m AS (SELECT DISTINCT ON (path) path, release_id, bytes, lower(sha256) AS sha FROM release_entries),
s AS (SELECT path, count(*) AS n, min(bytes) AS bytes, min(lower(sha256)) AS sha
      FROM (SELECT DISTINCT * FROM stored_objects) GROUP BY path)
SELECT coalesce(m.path, s.path) AS path, m.release_id,
  CASE WHEN m.path IS NOT NULL AND (list_contains(string_split(m.path, '/'), '..')
                                    OR starts_with(m.path, '/')) THEN 'unsafe'
       WHEN m.path IS NULL THEN 'extra'
       WHEN s.path IS NULL THEN 'missing'
       WHEN s.n >= 2 THEN 'ambiguous'
       WHEN m.bytes <> s.bytes THEN 'size_mismatch'
       WHEN m.sha <> s.sha THEN 'checksum_mismatch'
       ELSE 'ok' END AS status
FROM m FULL OUTER JOIN s ON m.path = s.path
"""

IMPORT_RELEASE_SQL = f"""
WITH v AS ({VERIFY_RELEASE_FILES_SQL}),
r AS (SELECT release_id, count(*)::BIGINT AS n_files,
             min(CASE status WHEN 'unsafe' THEN 0 WHEN 'missing' THEN 1 WHEN 'ambiguous' THEN 2
                 WHEN 'size_mismatch' THEN 3 WHEN 'checksum_mismatch' THEN 4 END) AS w
      FROM v WHERE release_id IS NOT NULL GROUP BY release_id)
SELECT release_id, CASE WHEN w IS NULL THEN 'imported' ELSE 'refused' END AS status,
       ['unsafe', 'missing', 'ambiguous', 'size_mismatch', 'checksum_mismatch'][w + 1] AS reason,
       n_files
FROM r
"""

RELEASE_MANIFEST_SQL = """
SELECT release_id, first(mode) AS mode, count(*)::BIGINT AS n_files, sum(bytes)::BIGINT AS total_bytes,
       coalesce(sum(bytes) FILTER (WHERE starts_with(path, project_id || '/releases/' || release_id
                                                     || '/datasets/')), 0)::BIGINT AS dataset_bytes,
       CASE WHEN first(mode) = 'dataset_included' AND coalesce(sum(bytes) FILTER (WHERE starts_with(
              path, project_id || '/releases/' || release_id || '/datasets/')), 0) > 104857600
            THEN 'refused_too_large' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (path) * FROM release_entries) GROUP BY release_id
"""

CONTENT_DIGEST_SQL = """
WITH e AS (SELECT DISTINCT ON (path) * FROM release_entries),
l AS (SELECT release_id, project_id, mode,
             CASE WHEN starts_with(path, project_id || '/releases/' || release_id || '/')
                  THEN substr(path, length(project_id || '/releases/' || release_id || '/') + 1)
                  ELSE path END AS rel, sha256 FROM e)
SELECT release_id, sha256(concat_ws(chr(10), 'project:' || first(project_id), 'mode:' || first(mode),
       string_agg(CASE WHEN rel <> 'release.json' THEN rel || ':' || sha256 END, chr(10)
                  ORDER BY rel COLLATE "C"))) AS digest
FROM l GROUP BY release_id
"""
