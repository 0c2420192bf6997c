"""Exact copies against a plain grouping, and their coded fingerprints."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricelens.llm import golomb
from pricelens.llm.exact_dedup import group_exact_copies


@given(st.lists(st.integers(0, 1 << 40) | st.integers(0, 50), max_size=300))
def test_codes_return_their_numbers(values):
    values = np.sort(np.array(values, np.int64))
    assert golomb.decode(golomb.encode(values)).tolist() == values.tolist()


def test_codes_are_short():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 40, 8192))
    assert len(golomb.encode(values)) * 8 / len(values) < 40 - 13 + 2.2


def by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {hashlib.sha256(t.encode()).hexdigest(): sorted(ids, key=lambda i: (i is None, i or 0)) for t, ids in groups.items()}


def check(docs, rows):
    got = defaultdict(list)
    for r in group_exact_copies(docs).collect():
        got[r.text_sha256].append(r)
    want = by_text(rows)
    assert got.keys() == want.keys()
    for sha, ids in want.items():
        own = got[sha]
        assert sorted((r.doc_id for r in own), key=lambda i: (i is None, i or 0)) == ids
        assert {(r.keep_id, r.group_size) for r in own} == {(ids[0], len(ids))}
        assert [r.doc_id for r in own if r.kept] == [ids[0]]


def test_odd_documents(odd_documents, odd_rows):
    check(odd_documents, [r[:2] for r in odd_rows])


def test_many_copies_over_tasks(spark):
    rows = [(i, "the  same text" if i % 3 == 0 else f"text {i % 700}\n") for i in range(5000)] + [(-1, "the\tsame text"), (6000, " the same text")]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), rows)


def test_texts_stay_where_they_are_but_for_the_marked(spark, odd_documents):
    plan = group_exact_copies(odd_documents)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Exchange" in line and "task#" in line]
    assert joins and not any("text#" in line for line in joins)


def test_no_documents(no_documents):
    assert group_exact_copies(no_documents).count() == 0
