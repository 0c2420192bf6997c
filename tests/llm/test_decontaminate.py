"""Benchmark items inside documents against a comparison of every document with every item."""

import random
import re

from pricelens.llm.decontaminate import find_benchmark_items, without_benchmark_items


def shingles(text, words=5):
    found = re.sub(r"[\s!-/:-@\[-`{-~]+", " ", text.lower()).split()
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def test_finds_what_a_full_comparison_finds(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 5, 6, 12, 40, 130])))) for i in range(60)]
    docs = []
    for doc_id in range(150):
        own = [word() for _ in range(rng.choice([0, 10, 300, 2000]))]
        for _, text in rng.sample(items, rng.choice([0, 0, 1, 2])):
            part = text.upper().split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = word()
            at = rng.randrange(len(own) + 1)
            own[at:at] = [", ".join(part)]
        docs.append((doc_id, " ".join(own)))
    want = set()
    for i, x in items:
        words = min(5, len(x.split()))
        own = shingles(x, words)
        want |= {(d, i, n, len(own)) for d, t in docs for n in [len(shingles(t, words) & own)] if 100 * n >= 80 * len(own)}
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == want and len(want) > 30


def test_short_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "so it is: Four Words, in a row and more"), (2, "four words in between a row"), (3, "in a row"), (4, "Quokka!"), (5, "a quokka sat there")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "four words in a"), (2, "quokka"), (3, "row and"), (4, "...")], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(docs, items).collect()} == {(1, 1, 1, 1), (4, 2, 1, 1), (5, 2, 1, 1), (1, 3, 1, 1)}


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "shared by several documents first"), (3, "this line is shared by several documents"), (3, "this line is shared by several documents")], "item_id long, text string")
    kept = without_benchmark_items(odd_documents, items)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(odd_rows) - 3
    assert without_benchmark_items(odd_documents, items.limit(0)).count() == len(odd_rows)
    assert without_benchmark_items(no_documents, items).count() == 0
