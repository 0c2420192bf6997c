"""Aligned tokenizers against a loop over whole texts, and the laws of fragments."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.cross_tokenizer import align_tokenizers, vocabulary_files
from pricelens.llm.token_alignment import Fragment, Tokens, TokenizerPair


@pytest.fixture(scope="session")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_files()


def tokens_of(pair, text):
    """Ids and byte offsets of a whole text, by the libraries alone."""
    if not text:
        return None
    a = pair.a.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode(text)
    spelt = [[table[i] for i in ids] for table, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
    if any(b"".join(s) != (" " + text).encode() for s in spelt):
        return None
    return [list(zip(ids, np.cumsum([len(x) for x in s]).tolist())) for ids, s in zip((a, b), spelt)]


def by_loop(pair, texts):
    found = []
    for text in texts:
        tokens = tokens_of(pair, text)
        if tokens is None:
            found.append((0, 0, [], []))
            continue
        a, b = tokens
        ends = sorted({e for _, e in a} & {e for _, e in b})
        groups, at = [], [0, 0]
        for high in ends:
            own = [[], []]
            for n, side in enumerate((a, b)):
                while at[n] < len(side) and side[at[n]][1] <= high:
                    own[n].append(str(side[at[n]][0]))
                    at[n] += 1
            groups.append("|".join(map(",".join, own)))
        links, k = [], 0
        for n, (i, end) in enumerate(a):
            start = a[n - 1][1] if n else 0
            while b[k][1] <= start:
                k += 1
            m = k
            while m < len(b) and (b[m - 1][1] if m else 0) < end:
                links.append((i, b[m][0]))
                m += 1
        found.append((len(a), len(b), groups, links))
    counts = Counter(x for f in found for x in f[3])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in found]


def check(docs, rows, files, **options):
    got = sorted((tuple(r) for r in align_tokenizers(docs, files, **options).collect()), key=repr)
    want = by_loop(TokenizerPair.shared(*files), [t for _, t in rows])
    assert got == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=repr)


def test_odd_documents(odd_documents, odd_rows, files):
    check(odd_documents, [r[:2] for r in odd_rows], files)


def test_long_texts_in_ranges(spark, files):
    rows = [(1, "One, two;three 45abc's don't " * 90), (2, "x" * 700 + " y" * 300), (3, "長い文章、" * 200), (4, "short one"), (5, "a▁b " * 200), (6, "tail " * 100 + "  "), (None, "0123456789 abc,def " * 60)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), rows, files, range_bytes=64)


def test_no_documents(no_documents, files):
    assert align_tokenizers(no_documents, files).count() == 0


def test_words_equal_whole_texts(files):
    import pyarrow as pa
    pair = TokenizerPair(*files)
    part = st.sampled_from([" ", "  ", "\n", "\t", " ", "　", " ", "▁", "<|endoftext|>", "<s>", "don't", "word", "12", "é", "文字", "'s", ".", "“", "\x00", "\x1c", "\x85"])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(part | st.text(max_size=5), max_size=10).map("".join), max_size=5))
    def check_words(texts):
        slots, words, firsts = pair.words(pa.array(texts, pa.string()))
        for text, i, j in zip(texts, firsts, firsts[1:]):
            own, whole = slots[words[i:j]], tokens_of(pair, text)
            if whole is None:
                assert (pair.counts[own, 0] < 0).any()
            else:
                assert pair.counts[own, :2].sum(axis=0).tolist() == [len(whole[0]), len(whole[1])]
                assert ";".join(pair.texts[s] for s in own) == ";".join(Fragment.of(Tokens(*(np.array(x, np.int64) for side in whole for x in ([i for i, _ in side], [0, *(e for _, e in side)])))).closed.text)

    check_words()


@settings(deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=30), st.lists(st.integers(1, 4), min_size=1, max_size=30), st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=4), st.randoms())
def test_fragments_join_in_any_grouping(a, b, cuts, random):
    a, b = a + [max(sum(b) - sum(a), 0)] * (sum(b) > sum(a)), b + [max(sum(a) - sum(b), 0)] * (sum(a) > sum(b))
    a_at, b_at = np.append(0, np.cumsum(a)), np.append(0, np.cumsum(b))
    i = [0, *sorted(min(x, len(a)) for x, _ in cuts), len(a)]
    k = [0, *sorted(min(y, len(b)) for _, y in cuts), len(b)]
    parts = [Fragment.of(Tokens(np.arange(i0, i1), a_at[i0:i1 + 1], np.arange(k0, k1), b_at[k0:k1 + 1])) for i0, i1, k0, k1 in zip(i, i[1:], k, k[1:])]
    whole = Fragment.of(Tokens(np.arange(len(a)), a_at, np.arange(len(b)), b_at)).closed
    while len(parts) > 1:
        at = random.randrange(len(parts) - 1)
        parts[at:at + 2] = [reduce(Fragment.__add__, parts[at:at + 2])]
    joined = parts[0].closed
    assert (joined.n_a, joined.n_b, joined.n_groups, ";".join(joined.text)) == (whole.n_a, whole.n_b, whole.n_groups, ";".join(whole.text))
    assert sorted(joined.links.tolist()) == sorted(whole.links.tolist())
