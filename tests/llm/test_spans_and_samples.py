"""Texts full of personal data, and the choice of texts to learn from."""

import pytest

from ledgerkit.llm.common import learning_sample
from ledgerkit.llm.pii import without_personal_data


@pytest.mark.parametrize("n", [0, 1, 2, 3, 9, 5000])
def test_every_address_of_a_text_is_replaced(spark, n):
    # Made-up addresses, behind a byte order mark and characters of two, three and four bytes.
    start, between = "﻿ä€\U0001f600 ", ", ﻿"
    row = spark.createDataFrame([(start + f"a@b.de{between}" * n, 1)], "text string, extra int")
    assert without_personal_data(row).first().text == start + f"[EMAIL]{between}" * n


def test_samples_are_bounded_and_repeated_ids_count_once(spark):
    docs = [(i, f"text {i}") for i in range(3000)] + [(7, "other text")] * 50 + [(None, "no id"), (3000, None), (3001, ""), (3002, "x" * 101)]
    labels = [(i, "even" if i % 2 == 0 else "odd") for i in range(3003)] + [(7, "odd")] * 50 + [(None, "odd"), (8, None), (9000, "rare"), (5, "rare")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label string"))
    sample = learning_sample(*tables, 300, 100)
    assert sample == learning_sample(*(t.repartition(7) for t in tables), 300, 100)
    assert {label: sum(x == label for _, x in sample) for label in ("even", "odd", "rare")} == {"even": 300, "odd": 300, "rare": 1}
    assert len(set(sample)) == 601 and ("text 5", "rare") in sample
    whole = learning_sample(*tables, 5000, 100)
    assert [row for row in whole if row[0] in ("text 7", "other text")] == [("other text", "odd")] and len(whole) == 3001
    assert learning_sample(tables[0], tables[1].limit(0), 5, 100) == []
