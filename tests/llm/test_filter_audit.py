"""The filter audit against plain SQL and against filters run one after another."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest

from shopspark.llm import filter_audit
from tests.conftest import assert_same_rows, duck_rows, spark_rows

SCHEMA = "doc_id long, text string, lang string, part string, mask int, same string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_stored_documents_match_plain_sql(spark, small):
    assert_same_rows(spark_rows(filter_audit.audit_stored_documents(spark, small)),
                     duck_rows(small, filter_audit.FILTER_AUDIT_SQL, ["documents", "labels"]))


def made_up_documents() -> list[tuple]:
    """Invented documents that fail every mixture of filters, with copies, nulls and repeated rows."""
    varied = " ".join(f"word{i}" for i in range(250))
    texts = [varied, varied + " $", varied.upper(), "same " * 300, "short", "SHORT", "", None, varied, "short", "  a\tb",
             "word " * 100_000, "same " * 300 + "|"]
    rows = [(i, text, [None, "", "en", "de"][i % 4]) for i, text in enumerate(texts * 3)]
    return [(*row, "clash", 7, "clash") for row in [*rows, rows[2], (None, "short", "en"), (None, "nowhere else", "en")]]


def failures(rows: list[tuple]) -> list[set]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        copied = any(t == text and d is not None and (doc_id is None or d < doc_id) for d, t, *_ in ((r[0], r[1] or "") for r in rows))
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), copied)
        found.append({name for name, failed in zip("ABCDE", fails, strict=True) if failed})
    return found


def test_audit_matches_filters_run_one_after_another(spark):
    rows = made_up_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 2)] + [(4, 1, 1), (None, 1, 1), (6, None, None)]
    good, toxic = ({d for d, *marks in labels if d is not None and marks[k] == 1} for k in (0, 1))
    expected, shapley = {}, Counter()
    for part in ("", "en", "de"):
        documents = [(row[0], fails) for row, fails in zip(rows, failures(rows), strict=True) if (row[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(name in fails for _, fails in documents) - len(gone),
                    sum(fails == {name} for _, fails in documents), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
    counts = filter_audit.count_failures(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_orders(counts).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


@pytest.mark.parametrize("filters", ["AB", "ABC"])
def test_other_sets_of_filters(spark, filters):
    counts = spark.createDataFrame([("x", 3, 5, 1, 0), ("x", 0, 2, 0, 0)], "part string, mask int, documents long, good long, toxic long")
    found = filter_audit.audit_orders(counts, filters).where("step = 1").collect()
    assert {(r.filter_order[0], r.removed, r.kept) for r in found} == {("A", 5, 2), ("B", 5, 2)} | ({("C", 0, 7)} if "C" in filters else set())


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(spark.createDataFrame([], SCHEMA), labels)).collect() == []
