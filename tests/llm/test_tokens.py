"""Token ids, their files and their packing, against the tokenizers library itself."""

import tempfile
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelens.llm import simple8b
from pricelens.llm.packing import pack_documents
from pricelens.llm.token_files import ids_checksum, read_token_files, write_token_files
from pricelens.llm.tokens import TextEncoder


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


tokenizer = cache(Tokenizer.from_file)


def plain_ids(vocabulary, texts):
    return [[*tokenizer(vocabulary).encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_ids_equal_the_librarys(vocabulary):
    encoder = TextEncoder(vocabulary)
    part = st.sampled_from(["<|endoftext|>", "<|EndOfText|>", "<|", "|>", "don't", "I'LL", "'s", "a≠b", "é", " ", " ", "\r\n", "\t", "  ", "Σας", "İ", "x.y", "12,5", "文字", "\x00"])
    texts = st.lists(st.lists(part | st.text(max_size=6), max_size=12).map("".join), max_size=6)

    @settings(max_examples=400, deadline=None)
    @given(texts)
    def check(texts):
        ids, rows = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:])] == plain_ids(vocabulary, texts)

    check()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 70).map(lambda bits: min((1 << bits) - (bits > 0), (1 << 64) - 1)) | st.integers(0, 3), max_size=3000))
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_simple8b_packs_small_numbers_densely():
    words, _, _ = simple8b.encode(np.ones(60 * 17, np.uint64))
    assert len(words) == 17


def test_files_hold_every_document_in_order(spark, odd_documents, odd_rows, vocabulary):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    write_token_files(odd_documents, folder, vocabulary)
    got = [tuple(r) for r in read_token_files(spark, folder, "ids_crc32 long", ids_checksum).orderBy("start").collect()]
    rows = sorted(((r[0], r[1] or "") for r in odd_rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    want, start = [], 0
    for (doc_id, _), ids in zip(rows, plain_ids(vocabulary, [t for _, t in rows])):
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want


def test_files_of_no_documents(spark, no_documents, vocabulary):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    write_token_files(no_documents, folder, vocabulary)
    assert read_token_files(spark, folder).count() == 0


def test_packing_places_every_id_once(odd_documents, odd_rows, vocabulary):
    pieces = pack_documents(odd_documents, vocabulary).collect()
    ids = defaultdict(list)
    for (doc_id, text), own in zip([r[:2] for r in odd_rows], plain_ids(vocabulary, [r[1] for r in odd_rows])):
        ids[doc_id].append(own)
    for doc_id, texts in ids.items():
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sum(p.length for p in own) == sum(map(len, texts))
        for p in own:
            assert any(len(t) == p.doc_tokens and crc(t[p.start:p.start + p.length]) == p.ids_crc32 for t in texts)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        total = 0
        for p in own:
            assert p.offset == total and p.length > 0
            total += p.length
        assert total == own[0].window <= 4096 and total & (total - 1) == 0


def test_packed_ids_and_steps_over_all_tasks(spark, vocabulary):
    docs = spark.range(400).selectExpr("id doc_id", "repeat(concat('word ', id, ' '), 100) text").repartition(4)
    pieces = pack_documents(docs, vocabulary, step_tokens=1 << 14).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = dict(zip(texts, plain_ids(vocabulary, list(texts.values()))))
    assert all(np.frombuffer(p.ids, "<u4").tolist() == list(want[p.doc_id][p.start:p.start + p.length]) for p in pieces)
    steps = defaultdict(int)
    for p in pieces:
        steps[p.window, p.step] += p.length
    for window in {w for w, _ in steps}:
        tokens = [steps[key] for key in sorted(steps) if key[0] == window]
        assert set(tokens[:-1]) <= {1 << 14}


def test_packing_nothing(no_documents, vocabulary):
    assert pack_documents(no_documents, vocabulary).count() == 0
