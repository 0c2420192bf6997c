"""Alignment of two tokenizers over a corpus, with corpus-wide counts of linked ids.

Texts are aligned in runs of rows; a very long one is cut into byte ranges
that go to tasks of their own and are joined in a tree. Each run keeps its
distinct words and their linked id pairs, so counting and looking up counts
takes one row per run and distinct pair instead of one per token.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .storage import shuffle_partitions, stored
from .text import return_memory, slices
from .token_alignment import Fragment, TokenizerPair, class_changes, word_starts

#: Text of a run; its distinct words are in memory together.
RUN_BYTES = 2 << 20
#: Bytes of a range of a long text.
RANGE_BYTES = 1 << 17
#: Neighbouring fragments joined at once.
FAN_IN = 8
_TEXT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_RUN = pa.schema([("run", pa.int64()), ("texts", pa.list_(pa.struct(_TEXT))), ("words", pa.binary()), ("text_ends", pa.binary()), ("links", pa.binary()),
                  ("word_ends", pa.binary()), ("pairs", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64()))])
_RANGE = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()), ("a_text", pa.binary()), ("a_from", pa.int64()), ("b_text", pa.binary()), ("b_from", pa.int64())])
_FRAGMENT = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()), ("fragment", pa.binary())])
_RESULT = pa.schema([*_TEXT, ("n_best", pa.int64()), ("count_sum", pa.int64())])


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i4").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i4")


def _run(number: int, texts: list[dict], words: np.ndarray, text_ends: np.ndarray, links: list[np.ndarray]) -> dict:
    """A run's row: ``words`` are its texts' words by number, ``links`` each word's linked pairs."""
    sizes = np.array([len(x) for x in links], np.int64)
    flat = np.concatenate([*links, np.zeros(0, np.int64)])
    pairs, which = np.unique(flat, return_inverse=True)
    times = np.repeat(np.bincount(words, minlength=len(links)), sizes)
    totals = np.bincount(which, times, len(pairs)).astype(np.int64)
    return {"run": number, "texts": texts, "words": _packed(words), "text_ends": _packed(text_ends), "links": _packed(which), "word_ends": _packed(np.cumsum(sizes)), "pairs": pairs, "totals": totals}


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive parts of ``values`` that end at ``ends``."""
    done = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return np.diff(done[ends], axis=0, prepend=done[:1])


def _text_row(doc_id: int | None, counts: list[int], groups: list[str]) -> dict:
    return dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links"), (doc_id, *counts)), groups_sha256=hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def _align_texts(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = TokenizerPair.shared(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", RUN_BYTES):
                slots, words, firsts = pair.words(part.column("text"))
                counts = pair.counts[slots[words]]
                flawed = _sums((counts[:, 0] < 0).astype(np.int64), firsts[1:]) > 0
                kept = ~np.repeat(flawed, np.diff(firsts))
                per_text = np.where(flawed[:, None], 0, _sums(counts, firsts[1:]))
                groups, places = [pair.texts[s] for s in slots], words.tolist()
                texts = [_text_row(doc_id, n, [] if bad else [groups[w] for w in places[i:j]]) for doc_id, n, bad, i, j in
                         zip(part.column("doc_id").to_pylist(), per_text.tolist(), flawed.tolist(), firsts.tolist(), firsts[1:].tolist())]
                row = _run(number, texts, words[kept], np.cumsum(np.where(flawed, 0, np.diff(firsts))), [pair.links[s] for s in slots])
                yield pa.RecordBatch.from_pylist([row], _RUN)
                number += 1
        return_memory()
    return run


def _cut_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = np.frombuffer(b" " + text.as_py().encode(), np.uint8)
                marks = np.arange(size, len(data), size)
                cuts = []
                for safe in (np.union1d(class_changes(data), word_starts(data)), word_starts(data)):
                    cuts.append([0, *np.append(safe, len(data))[np.searchsorted(safe, marks)].tolist(), len(data)])
                for k, (a, a_end, b, b_end) in enumerate(zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])):
                    yield pa.RecordBatch.from_pylist([{"row": row, "part": k, "doc_id": doc_id, "a_text": data[a:a_end].tobytes(), "a_from": a, "b_text": data[b:b_end].tobytes(), "b_from": b}], _RANGE)
                row += 1
    return run


def _align_ranges(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair.shared(*files)
        for batch in batches:
            for r in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                fragment = pair.range_fragment(r["a_text"], r["a_from"], r["b_text"], r["b_from"])
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "part": r["part"], "doc_id": r["doc_id"], "fragment": fragment and pickle.dumps(fragment)}], _FRAGMENT)
    return run


def _join_fragments(group: pa.Table) -> pa.Table:
    rows = group.sort_by("part").to_pylist()
    joined: Fragment | None = None
    for k, r in enumerate(rows):
        own = r["fragment"] and pickle.loads(r["fragment"])
        joined = own if k == 0 else joined and own and joined + own
    return pa.Table.from_pylist([{"row": rows[0]["row"], "part": rows[0]["part"] // FAN_IN, "doc_id": rows[0]["doc_id"], "fragment": joined and pickle.dumps(joined)}], _FRAGMENT)


def _as_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts' fragments as runs of one text with one word."""
    for batch in batches:
        for number, doc_id, fragment in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "fragment"))):
            closed = pickle.loads(fragment).closed if fragment else None
            counts = [closed.n_a, closed.n_b, closed.n_groups, len(closed.links)] if closed else [0] * 4
            row = _run(-1 - number, [_text_row(doc_id, counts, closed.text if closed else [])], np.zeros(1, np.int64), np.ones(1, np.int64), [closed.links if closed else np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_pylist([row], _RUN)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, its links' counts added up and how many of them are the best of their B id."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            words, links, text_ends, word_ends = (_unpacked(row[c].as_py()) for c in ("words", "links", "text_ends", "word_ends"))
            found = row["found"].values
            values = np.zeros((0 if found is None else len(found), 2), np.int64)
            if len(values):
                values[found.field("at").to_numpy()] = np.column_stack([found.field("best").to_numpy(), found.field("total").to_numpy()])
            per_text = _sums(_sums(values[links], word_ends)[words], text_ends)
            texts = row["texts"].values
            yield pa.RecordBatch.from_arrays([*(texts.field(i) for i in range(6)), pa.array(per_text[:, 0]), pa.array(per_text[:, 1])], schema=_RESULT)


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level vocabulary and the piece model, in ``folder`` or the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_tokenizers(docs: DataFrame, files: tuple[str, str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how usual its links are in the corpus.

    ``files`` are a byte-level vocabulary (A) and a piece model (B). A link is
    an A and a B token that share bytes, a group the tokens between two
    offsets where both end one. Per document: doc_id, numbers of A and B
    tokens, groups and links; ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``; ``n_best``, links whose id pair is the most
    frequent of its B id, ties included; ``count_sum``, the links' id pairs'
    frequencies added up.

    A null or empty text, and one whose tokens don't spell it, has zeros and
    an empty ``groups_sha256``. Repeated rows and null doc_ids stay as they
    are. No documents give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") > 2 * range_bytes
    runs = stored(docs.where(~is_long).mapInArrow(_align_texts(files), from_arrow_schema(_RUN)), "token-runs")
    ranges = docs.where(is_long).mapInArrow(_cut_texts(range_bytes), from_arrow_schema(_RANGE)).repartition(shuffle_partitions(docs.sparkSession), "row", "part")
    fragments = stored(ranges.mapInArrow(_align_ranges(files), from_arrow_schema(_FRAGMENT)), "fragments")
    while not fragments.where("part > 0").isEmpty():
        fragments = stored(fragments.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInArrow(_join_fragments, from_arrow_schema(_FRAGMENT)), "fragments")
    runs = runs.union(stored(fragments.mapInArrow(_as_runs, from_arrow_schema(_RUN)), "token-runs"))

    pairs = runs.select("run", F.posexplode(F.arrays_zip("pairs", "totals")).alias("at", "pair")).select("run", "at", "pair.pairs", "pair.totals")
    counted = pairs.groupBy("pairs").agg(F.sum("totals").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.expr("pairs & 4294967295")))
    counted = counted.select("pairs", "total", (F.col("total") == highest).cast("long").alias("best"))
    found = pairs.select("run", "at", "pairs").join(counted, "pairs").groupBy("run").agg(F.collect_list(F.struct("at", "best", "total")).alias("found"))
    return (runs.drop("pairs", "totals").join(found, "run", "left").mapInArrow(_look_up, from_arrow_schema(_RESULT))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
