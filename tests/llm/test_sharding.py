"""Shards along the curve."""

import tempfile
import zlib
from collections import Counter
from itertools import product

import numpy as np

from pricelens.llm.sharding import hilbert_index, quantiles, shard_documents


def test_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        order = hilbert_index(cells, bits)
        assert sorted(order.tolist()) == list(range(len(cells)))
        path = cells[np.argsort(order)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_every_row_has_one_place(spark, odd_documents, odd_rows, no_documents):
    many = odd_documents.union(spark.range(500).selectExpr("id + 100", "repeat('x', cast(id % 7 as int))", "'en'", "'s'", *["null"] * 8))
    for docs, n in ((odd_documents, len(odd_rows)), (many, len(odd_rows) + 500), (no_documents, 0)):
        rows = shard_documents(docs).collect()
        counts = Counter(r.shard for r in rows)
        assert len(rows) == n and set(counts) <= set(range(40))
        assert {c for s in range(40) for c in [counts[s]]} <= {n // 40, -(-n // 40)}
        assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, c in counts.items() for k in range(c)}
    text = next(r[1] for r in odd_rows if r[0] == 4)
    row = next(r for r in shard_documents(odd_documents).collect() if r.doc_id == 4)
    assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text.encode()))


def test_shard_files_hold_whole_rows_and_ranges_that_skip(spark, odd_documents):
    folder = tempfile.mkdtemp(prefix="shards-") + "/files"
    pages = spark.range(3000).selectExpr("id doc_id", "concat('text ', id) text", "concat('https://site', pmod(id * 7, 30) + 10, '.example') source", "'en' lang")
    shard_documents(pages, dimensions=("source", "doc_id"), folder=folder).count()
    files = spark.read.parquet(folder + "/rows")
    assert sorted(files.select(pages.columns).collect()) == sorted(pages.collect())
    ranges = spark.read.parquet(folder + "/ranges").collect()
    assert len(ranges) == 40 and sum(r.rows for r in ranges) == 3000
    assert sum(r.min_source <= "https://site25.example" <= r.max_source for r in ranges) <= 10

    shard_documents(odd_documents, folder=folder + "-odd")
    files = spark.read.parquet(folder + "-odd/rows").select(odd_documents.columns)
    assert Counter(files.collect()) == Counter(odd_documents.collect())


def test_columns_named_like_added_ones_stay(spark):
    folder = tempfile.mkdtemp(prefix="shards-") + "/files"
    docs = spark.range(90).selectExpr("id doc_id", "concat('text ', id) text", "'en' lang", "'s' source", "id * 2 Shard", "'x' slot", "id curve", "id cell", "id part", "id rank", "id `row`", "id doc")
    rows = shard_documents(docs, folder=folder).collect()
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in Counter(r.shard for r in rows).items() for k in range(n)} and len(rows) == 90
    assert sorted(spark.read.parquet(folder + "/rows").select(docs.columns).collect()) == sorted(docs.collect())
    assert spark.read.parquet(folder + "/ranges").where("shard between 0 and 39").count() == 40


def test_cuts_come_from_every_row(spark):
    values = [None] * 300 + [i * i % 7919 for i in range(39_700)]
    rows = spark.range(len(values)).selectExpr("id doc_id", "xxhash64(id) copy", "if(id < 300, null, pmod((id - 300) * (id - 300), 7919)) value")
    ordered = sorted(values, key=lambda v: (v is not None, v))
    assert quantiles(rows, "value", 200) == list(dict.fromkeys(ordered[len(ordered) * i // 200] for i in range(1, 200)))
    assert quantiles(rows.limit(0), "value", 8) == []
