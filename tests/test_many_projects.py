"""Many projects in one run; the project texts are made up for the test."""

import os

import pytest

from ledgerkit.operators.coverage import first_refusals
from ledgerkit.operators.selection import unified_events

SCHEMA = ("project_id string, item_id string, kind string, sql_text string, depends_on array<string>, "
          "dataset string, amount_columns array<struct<name:string,decimals:int,symbol:string,label:string>>")
AMOUNT = [{"name": "VALUE", "decimals": 6, "symbol": "T", "label": None}]


def test_first_refusals_name_one_source_of_each_project(spark):
    rows = [("a", "a.2", "truncated"), ("a", "a.1", "not_indexed"), ("b", "b.1", "truncated")]
    first = first_refusals(spark.createDataFrame(rows, "project_id string, source_id string, reason string"))
    assert {p: (r.source_id, r.reason) for p, r in first.items()} == {"a": ("a.1", "not_indexed"), "b": ("b.1", "truncated")}
