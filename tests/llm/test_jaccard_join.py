"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from pricelens.llm.jaccard_join import jaccard_components, one_per_component


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def plain_components(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and label[i] != label[j] and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def made_up_corpus(seed):
    """Random texts of 1 to 400 words with chains of copies that differ by a few words, some behind a shared passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(150)]
    texts = []
    for _ in range(60):
        own = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 3, 5, 9, 12, 20, 30, 45, 80, 150, 400]))]
        if rng.random() < 0.3:
            own = passage + own[:rng.choice([3, 20, 60])]
        for _ in range(rng.choice([1, 1, 2, 4, 8])):
            texts.append(" ".join(own))
            own = list(own)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[], [f"n{rng.randrange(99)}"], [own[at].upper(), "more"]]) or own[at:at + 1]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("words, percent, seed", [(3, 90, 1), (5, 80, 2)])
def test_components_equal_all_pairs(spark, words, percent, seed):
    rows = made_up_corpus(seed)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), words, percent).collect()}
    want = plain_components(rows, words, percent)
    assert got == want
    assert 10 < len({c for _, c in want.values()}) < len(rows) - 10


def test_odd_rows(odd_documents, odd_rows):
    rows = jaccard_components(odd_documents).collect()
    assert len(rows) == len(odd_rows)
    found = {r.doc_id: r for r in rows}
    assert [found[i].n_shingles for i in (1, 2, 3, 10)] == [0, 0, 0, 1]
    assert [found[i].component_id for i in (1, 2, 3, 4, 5, 9, 10, 11)] == [1, 2, 3, 4, 4, 9, 10, 10]
    assert {r.component_id for r in rows if r.doc_id is None} == {None}


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = one_per_component(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert {5, 11}.isdisjoint(ids) and {1, 2, 3, 4, 6, 10, None} <= set(ids)
    assert one_per_component(no_documents).count() == 0


def test_one_id_with_a_copied_and_a_similar_text_joins_both(spark):
    copied, similar = (" ".join(f"{w}{i}" for i in range(100)) for w in "ab")
    rows = [(1, copied), (2, copied), (2, similar), (3, similar + " end"), (4, "alone")]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").distinct().collect()
    assert dict(found) == {1: 1, 2: 1, 3: 1, 4: 4}
