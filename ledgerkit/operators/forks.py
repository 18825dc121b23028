"""Taking over published releases as projects of one's own.

A release document is JSON text from elsewhere, so nothing in it is trusted: its
checksum, its fields and their types, the paths it lists and the files behind
them are checked in turn, and only a release that passes them all is taken over.
Fields and types are read from Spark's variant values; no row leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("schema_version", "project_id", "mode", "queries", "files")
OPTIONAL = ("dashboards", "content_digest", "generated_at", "freshness", "snapshots", "coverage", "finality")
MODES = ("results_only", "dataset_referenced", "dataset_included")


def _document() -> Column:
    """The fields of ``body``, null unless it is one JSON object.

    The parser ignores what follows a value, so the text is read between
    brackets and between braces: nothing that follows an object fits in both.
    """
    whole = F.expr("""try_parse_json(concat('{"document":', body, '}')) is not null""")
    return F.when(whole, F.expr("try_cast(try_variant_get(try_parse_json(concat('[', body, ']')), '$[0]', 'variant') "
                                "as map<string, variant>)"))


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _has_required_fields(fields: Column) -> Column:
    """Whether all required fields are there with the right types, and no unknown one."""
    known = F.size(F.array_except(F.map_keys(fields), F.array(*map(F.lit, (*REQUIRED, *OPTIONAL))))) == 0
    version = F.schema_of_variant(fields["schema_version"]).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$")
    queries = F.forall(F.expr("try_cast(fields['queries'] as array<variant>)"), _is_text)
    files = F.forall(F.expr("try_cast(fields['files'] as array<map<string, variant>>)"), lambda file: F.coalesce(
        (F.array_sort(F.map_keys(file)) == F.array(F.lit("checksum"), F.lit("path"))) & F.forall(F.map_values(file), _is_text), F.lit(False)))
    mode = _is_text(fields["mode"]) & F.expr("try_cast(fields['mode'] as string)").isin(*MODES)
    return F.coalesce(known & version & _is_text(fields["project_id"]) & mode & queries & files, F.lit(False))


def read_documents(documents: DataFrame) -> DataFrame:
    """Each release document with its project, mode and files, or the reason to refuse it: 'pointer' or 'document'."""
    read = documents.withColumn("fields", _document())
    reason = F.when(F.col("pointer_checksum") != F.sha2("body", 256), "pointer") \
        .when(~_has_required_fields(F.col("fields")), "document")
    read = read.withColumn("reason", reason)
    sound = F.col("reason").isNull()
    return read.select(
        "release_id", "release_prefix", "reason",
        *(F.when(sound, F.expr(f"try_cast(fields['{name}'] as string)")).alias(name) for name in ("project_id", "mode")),
        F.when(sound, F.expr("try_cast(fields['files'] as array<struct<path: string, checksum: string>>)")).alias("files"))


def fork_releases(documents: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts on release documents, and the files of those taken over.

    A verdict has release_id, status ('forked' or 'refused'), the first reason that applies, mode and n_files. Reasons
    in order: 'pointer' (the document isn't the one pointed to), 'document' (fields), 'path' (a file outside the release's
    folder), 'missing' (a file isn't stored), 'checksum' (a stored file differs). Files have release_id, project_id, path
    (where it is stored), checksum and dataset_id, which is null for files that hold no dataset.
    """
    read = read_documents(documents)
    listed = read.select("release_id", "project_id", "release_prefix", F.explode("files").alias("file")).select(
        "release_id", "project_id", F.col("file.path").alias("relative"), F.lower("file.checksum").alias("checksum"),
        F.concat_ws("/", "release_prefix", "file.path").alias("path"))
    sums = stored.groupBy("path").agg(F.min(F.lower("sha256")).alias("least"), F.max(F.lower("sha256")).alias("most"))
    found = listed.join(sums, "path", "left")
    outside = F.contains("relative", F.lit("..")) | F.startswith("relative", F.lit("/"))
    differs = (F.col("least") != F.col("checksum")) | (F.col("most") != F.col("checksum"))
    faults = found.groupBy("release_id").agg(
        F.bool_or(outside).alias("path"), F.bool_or(F.col("least").isNull()).alias("missing"), F.bool_or(differs).alias("checksum"))
    reason = F.coalesce("reason", F.when(F.col("path"), "path").when(F.col("missing"), "missing").when(F.col("checksum"), "checksum"))
    verdicts = read.join(faults, "release_id", "left").select(
        "release_id", F.when(reason.isNull(), "forked").otherwise("refused").alias("status"), reason.alias("reason"), "mode",
        F.when(F.col("files").isNotNull(), F.size("files")).cast("long").alias("n_files"))
    dataset = F.nullif(F.regexp_extract("relative", r"^datasets/([^/]+?)(\.parquet)?(/|$)", 1), F.lit(""))
    files = listed.join(verdicts.where("status = 'forked'"), "release_id", "left_semi") \
        .select("release_id", "project_id", "path", "checksum", dataset.alias("dataset_id"))
    return verdicts, files


def write_forks(documents: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Fork releases: the verdicts, written to ``path``/verdicts, and beside them a file list for each forked release."""
    verdicts, files = fork_releases(documents, stored)
    verdicts.write.parquet(f"{path}/verdicts")
    files.repartition("release_id").write.partitionBy("release_id").parquet(f"{path}/files")
    return documents.sparkSession.read.parquet(f"{path}/verdicts")
