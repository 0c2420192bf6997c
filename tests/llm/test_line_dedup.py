"""Removal of repeated lines against a plain loop."""

import random
from collections import Counter, defaultdict

from pricelens.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_a_plain_loop(spark):
    rng = random.Random(3)
    # Made-up lines: around the least length, in other alphabets, and one that most documents hold.
    lines = ["", "short", "x" * 19, "x" * 20, "é" * 19, "é" * 20, "É" * 20, " " + "y" * 19] + [f"a line that some documents share {i}" for i in range(40)]
    rows = []
    for doc_id in rng.sample(range(-500, 5000), 400):
        own = [rng.choice(lines) for _ in range(rng.randrange(12))] + ["The line that nearly every document holds"] * rng.choice([0, 1, 1, 1, 2])
        rng.shuffle(own)
        rows.append((doc_id, "\n".join(rng.choice([x, x.upper() if x.isascii() else x, f" \t{x}\r"]) for x in own)))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == plain(rows)


def test_odd_rows_keep_their_columns(odd_documents, odd_rows, no_documents):
    got = drop_repeated_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
    rows = got.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in odd_rows)
    found = {r.doc_id: r for r in rows}
    assert (found[1].text, found[1].n_lines, found[1].lang) == ("", 1, None)
    assert [found[i].n_dropped for i in (6, 7, 8)] == [1, 1, 0]
    assert found[6].text == "First.\nLast one of them." and found[6].keep == "k"
    assert drop_repeated_lines(no_documents).count() == 0
