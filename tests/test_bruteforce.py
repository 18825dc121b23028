"""Queries without reference SQL against plain-Python versions on sf0.01."""

import re

import pyarrow.parquet as pq
import pytest

from ledgerkit import queries as q
from ledgerkit.operators import canonical

from parity import duck

INTEGER = re.compile(r"^-?[0-9]+$")


def canonical_of(v):
    if v is None:
        return None
    t = v.strip(" \t\n\x0b\f\r")
    if not INTEGER.match(t):
        return None
    return str(int(t))


def column(folder, table, name):
    return pq.read_table(f"{folder}/{table}.parquet", columns=[name]).column(name).to_pylist()


@pytest.fixture(scope="module")
def values(sf001):
    return sorted({c for c in map(canonical_of, column(sf001, "transfer_logs", "value")) if c is not None})


def group(digits):
    return f"{int(digits):,}"


def scale(v, d, trim=True):
    n = int(v)
    whole, frac = divmod(abs(n), 10 ** d)
    f = str(frac).rjust(d, "0") if d else ""
    if trim:
        f = f.rstrip("0")
    body = group(whole) + ("." + f if f else "")
    return ("-" if n < 0 else "") + body


def rounded(v, d, keep):
    n = int(v)
    q_ = (abs(n) + 5 * 10 ** (d - keep - 1)) // 10 ** (d - keep)
    return str(-q_ if n < 0 else q_)


def test_scale_amount(spark, sf001):
    wads = {c for c in map(canonical_of, column(sf001, "wrap_logs", "wad")) if c is not None}
    got = {r.canonical: r.scaled for r in q.scale_amount(spark, sf001).collect()}
    assert got == {w: scale(w, 18) for w in wads}


def test_round_amount(spark, sf001, values):
    got = {r.canonical: r.rounded for r in q.round_amount(spark, sf001).collect()}
    assert got == {v: rounded(v, 6, 2) for v in values}


def test_display_amount(spark, sf001, values):
    wads = {c for c in map(canonical_of, column(sf001, "wrap_logs", "wad")) if c is not None}
    want = {}
    for d, vals in ((6, values), (18, wads)):
        for v in vals:
            if abs(int(v)) < 10 ** d:
                want[(d, v)] = scale(v, d, trim=False)
            else:
                want[(d, v)] = scale(rounded(v, d, 2), 2, trim=False)
    got = {(r.decimals, r.canonical): r.display for r in q.display_amount(spark, sf001).collect()}
    assert got == want


def test_amount_to_double(spark, sf001, values):
    from fractions import Fraction
    for r in q.amount_to_double(spark, sf001).collect():
        exact = Fraction(int(r.canonical), 10 ** 6)
        assert abs(Fraction(r.magnitude) - exact) <= abs(exact) * Fraction(1, 10 ** 12)


def test_sort_values_total_order(spark, sf001):
    raw = set(column(sf001, "transfer_logs", "value"))
    ints = sorted((v for v in raw if v is not None and canonical_of(v) is not None),
                  key=lambda v: (int(canonical_of(v)), v.encode()))
    rest = sorted((v for v in raw if v is None or canonical_of(v) is None),
                  key=lambda v: ((v or "").encode("utf-8"), v is not None))
    got = [r.value for r in q.sort_values(spark, sf001).orderBy("pos").collect()]
    assert got == ints + rest


def test_order_by_amount(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"SELECT chain_id, block_number, tx_hash, log_index, value FROM "
                       f"({canonical.CANONICAL_EVENTS_SQL}) WHERE contract_address = "
                       f"({canonical.HOT_TOKEN_SQL})").fetchall()

    def key(r):
        c = canonical_of(r[4])
        return (c is None, int(c) if c is not None else 0, r[0], r[1], r[2].encode(), int(r[3]))

    want = [(i + 1, r[0], r[1], r[2], r[3], canonical_of(r[4])) for i, r in enumerate(sorted(rows, key=key))]
    got = [tuple(r) for r in q.order_by_amount(spark, sf001).orderBy("pos").collect()]
    assert got == want


def test_profile_columns(spark, sf001):
    table = pq.read_table(f"{sf001}/transfer_logs.parquet")
    hexaddr = re.compile(r"^0x[0-9a-fA-F]{40}$")
    want = {}
    for field in table.schema:
        vals = [v for v in table.column(field.name).to_pylist() if v is not None]
        is_text = str(field.type) == "string"
        numeric = str(field.type) in ("int64", "int32") or (
            is_text and bool(vals) and all(canonical_of(v) is not None for v in vals))
        name = field.name.lower()
        if "address" in name or name in ("from", "to"):
            kind = "address"
        elif name == "tx_hash":
            kind = "tx"
        elif name == "block_number":
            kind = "block"
        elif is_text and vals and all(hexaddr.match(v) for v in vals):
            kind = "address"
        else:
            kind = "text"
        want[field.name] = (numeric, kind)
    got = {r.column_name: (r.numeric, r.kind) for r in q.profile_columns(spark, sf001).collect()}
    assert got == want


def test_snapshot_catalog_reads_schemas(spark, sf001):
    rows = q.snapshot_catalog(spark, sf001).where("dataset = 'event_sources'").orderBy("position").collect()
    names = pq.read_schema(f"{sf001}/event_sources.parquet").names
    assert [r.column_name for r in rows] == names
    types = {r.column_name: r.logical_type for r in rows}
    assert types["addresses"] == "array<string>" and types["start_block"] == "bigint"


def test_freshness(spark, sf001):
    from ledgerkit.operators.coverage import LAST_PROVEN_BLOCK_SQL
    con = duck(sf001)
    proven = dict(con.execute(f"SELECT source_id, proven_block FROM ({LAST_PROVEN_BLOCK_SQL})").fetchall())
    segs = con.execute("SELECT DISTINCT source_id, end_block, end_block_timestamp, indexed_at "
                       "FROM coverage_segments").fetchall()
    got = {(r.project_id, r.source_id): r for r in q.freshness(spark, sf001).collect()}
    projects = dict(con.execute("SELECT source_id, project_id FROM event_sources").fetchall())
    for sid, through in proven.items():
        row = got[(projects[sid], sid)]
        assert row.through_block == through
        mine = [s for s in segs if s[0] == sid and s[1] <= through]
        latest = max((s[3] for s in mine), default=None)
        if latest is None:
            assert row.indexed_at is None
        else:
            assert row.indexed_at.replace(tzinfo=None) == latest.astimezone(
                __import__("datetime").timezone.utc).replace(tzinfo=None)
        stamps = [s[2] for s in mine if s[1] == through and s[2]]
        assert (row.through_time and row.through_time.timestamp()) == (max(stamps) if stamps else None)
    for pid in set(projects.values()):
        star = got[(pid, "*")]
        assert star.through_block == min(v for k, v in proven.items() if projects[k] == pid)
