"""Forked releases: each reason in its order, hostile documents and paths, and what is left of refused releases."""

import hashlib
import json

import pytest

from ledgerkit.operators import forks

DOCUMENTS = "release_id string, release_prefix string, body string, pointer_checksum string"
#: Made-up documents and checksums.
GOOD = {"schema_version": 1, "project_id": "p", "mode": "results_only", "queries": ["a"],
        "files": [{"path": "index.html", "checksum": "AB"}, {"path": "datasets/t.parquet", "checksum": "cd"}]}


def changed(**fields):
    return json.dumps({k: v for k, v in (GOOD | fields).items() if v != "gone"})


def listing(*files):
    return changed(files=[{"path": p, "checksum": c} for p, c in files])


CASES = {
    "good": (json.dumps(GOOD), None), "all fields": (changed(freshness={"x": [1]}, finality=None, dashboards=[]), None),
    "no files": (changed(files=[], queries=[]), None), "spaced": (f" \n{json.dumps(GOOD)}\n", None),
    "unknown field": (changed(extra=1), "document"), "no mode": (changed(mode="gone"), "document"),
    "other mode": (changed(mode="everything"), "document"), "version text": (changed(schema_version="1"), "document"),
    "version 1.0": (json.dumps(GOOD).replace(": 1,", ": 1.0,"), "document"), "version true": (changed(schema_version=True), "document"),
    "queries mixed": (changed(queries=["a", 1]), "document"), "queries null": (changed(queries=["a", None]), "document"),
    "queries text": (changed(queries="a"), "document"), "files object": (changed(files={}), "document"),
    "file field": (changed(files=[{"path": "a", "checksum": "b", "size": 1}]), "document"),
    "file text": (changed(files=["index.html"]), "document"), "file null": (changed(files=[None]), "document"),
    "path number": (changed(files=[{"path": 1, "checksum": "b"}]), "document"), "project null": (changed(project_id=None), "document"),
    "list": ("[1]", "document"), "broken": (json.dumps(GOOD)[:-4], "document"), "empty": ("", "document"),
    **{f"then {end}": (json.dumps(GOOD) + end, "document") for end in (" x", "]", "}", "] x", "} x", ", 1", ',"x":1')},
    "climbs": (listing(("a/../../b", "ab"), ("gone", "ab")), "path"), "absolute": (listing(("/etc/passwd", "ab")), "path"),
    "dots": (listing(("index..html", "ab")), "path"), "missing": (listing(("gone", "ab"), ("index.html", "00")), "missing"),
    "differs": (listing(("index.html", "00")), "checksum"), "one copy differs": (listing(("twice", "ab")), "checksum"),
}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(name, "r", body, hashlib.sha256(body.encode()).hexdigest() if i % 2 else None) for i, (name, (body, _)) in enumerate(CASES.items())]
    rows += [("pointed elsewhere", "r", "{", "00"), ("pointed in capitals", "r", CASES["good"][0], rows[1][3].upper())]
    stored = [("r/index.html", "ab"), ("r/index.html", "AB"), ("r/datasets/t.parquet", "CD"), ("r/twice", "ab"), ("r/twice", "ac")]
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(stored, "path string, sha256 string")


def test_first_reason_applies_and_only_forks_leave_files(spark, tables, workdir):
    got = {r.release_id: r for r in forks.write_forks(*tables, f"{workdir}/forks").collect()}
    want = {name: reason for name, (_, reason) in CASES.items()} | {"pointed elsewhere": "pointer", "pointed in capitals": "pointer"}
    assert {name: r.reason for name, r in got.items()} == want
    assert all((r.status == "forked") == (r.reason is None) for r in got.values())
    assert (got["good"].mode, got["good"].n_files, got["no files"].n_files, got["missing"].n_files) == ("results_only", 2, 0, 2)
    assert {(r.mode, r.n_files) for r in got.values() if r.reason in ("pointer", "document")} == {(None, None)}
    files = spark.read.parquet(f"{workdir}/forks/files").collect()
    assert {r.release_id for r in files} == {"good", "all fields", "spaced"}
    assert sorted((r.path, r.dataset_id) for r in files if r.release_id == "good") == [("r/datasets/t.parquet", "t"), ("r/index.html", None)]
