"""The filter audit against a replay of every order over every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from follownet.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def failed(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        bool(re.search("[#$%&*|]", text)),
        doc_id is not None and first.get(text, doc_id) < doc_id,
    ]
    return {letter for letter, fails in zip("ABCDE", tests) if fails}


def replay(docs, labels):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    counts, own = Counter(), Counter()
    parts = {lang or "" for _, _, lang in docs}
    for i, text, lang in docs:
        fails, part = failed(i, text or "", first), lang or ""
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                key = part, "".join(order), step
                hit = letter in fails
                removed = hit and not gone
                counts[key, "redundant"] += hit and gone
                gone |= hit
                counts[key, "kept"] += not gone
                counts[key, "removed"] += removed
                counts[key, "unique"] += fails == {letter}
                counts[key, "good"] += removed and i in good
                counts[key, "toxic"] += removed and i in toxic
                own[part, letter] += removed
    columns = ["kept", "removed", "redundant", "unique", "good", "toxic"]
    return sorted(
        (part, "".join(o), s, *(counts[(part, "".join(o), s), c] for c in columns), own[part, o[s - 1]])
        for part in parts for o in permutations("ABCDE") for s in range(1, 6)
    )


def report(docs, labels):
    return sorted(tuple(r)[:10] for r in filter_audit.filter_report(docs, labels).collect())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stored_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    plain = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert report(docs, labels) == replay(plain, [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_odd_rows(spark):
    # Made up for the test: null texts, languages and ids, copies across languages, repeated rows, a clashing column.
    many = " ".join(f"word{i}" for i in range(120))
    docs = [(1, None, None), (2, "", ""), (3, "SHOUT & run", "en"), (4, many, "en"), (5, many, "fr"), (5, many, "fr"), (None, many, "en"), (None, "x", None)]
    docs += [(6, "the " * 5000, "en"), (7, many + " é|", "fr"), (0, " ", "fr")]
    labels = [(3, 1, 0), (5, 1, 1), (5, 0, None), (6, None, 1), (99, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as failed")
    assert report(table, spark.createDataFrame(labels, LABELS)) == replay(docs, labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert report(docs, spark.createDataFrame([], LABELS)) == []
