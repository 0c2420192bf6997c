"""Phrase fingerprints against a plain parse."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.fingerprint import decoded, fingerprint_documents, likeness, phrase_ends, signature


def plain_ends(text):
    seen, start, ends = set(), 0, []
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen or end == len(text):
            seen.add(text[start:end])
            ends.append(end)
            start = end
    return ends


@settings(max_examples=300, deadline=None)
@given(st.text("ab", max_size=400) | st.text(max_size=200), st.integers(0, 400))
def test_phrases(text, at):
    data = text.encode()
    ends = phrase_ends(data)
    assert ends == plain_ends(data)
    assert phrase_ends(data, ends[:min(at, len(ends) - 1)] if ends else []) == ends


@given(st.sets(st.integers(0, 500)), st.sets(st.integers(0, 500)))
def test_likeness(a, b):
    got = likeness(np.array(sorted(a), np.uint32)[:128], np.array(sorted(b), np.uint32)[:128])
    smallest = set(sorted(a | b)[:128])
    assert got == (len(smallest & a & b) / len(smallest) if a and b else float(not a and not b))


def test_documents_and_their_successors(odd_documents, odd_rows, no_documents):
    rows = sorted(((r[0], r[1] or "") for r in odd_rows), key=lambda r: r[1].encode())
    rows.sort(key=lambda r: (r[0] is None, -(r[0] or 0)))
    want = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        own, changed, following = (signature(t, plain_ends(t)) for t in (text.encode(), edited, after.encode()))
        want.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.tolist(), likeness(own, changed), likeness(own, following)))
    got = [(r.doc_id, r.n_chars, r.edited_sha256, decoded(r.fingerprint).tolist(), r.near_edited, r.near_next) for r in fingerprint_documents(odd_documents).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert fingerprint_documents(no_documents).count() == 0
