"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest run that the dictionary of
earlier phrases lacks, as a compressor would. The phrase set's smallest hashes
are the fingerprint; the share of smallest hashes that two texts have in
common estimates the likeness of their dictionaries, and so how well one text
would compress given the other.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranges import with_range
from .text import mix

HASHES = 128
_BASE = 0xD6E8FEB86659FD93
_CODES = np.arange(1, 257, dtype=np.uint64)


def phrase_ends(text: bytes, known: list[int] = []) -> list[int]:
    """Where each phrase of ``text`` ends; ``known`` holds the ends of phrases parsed already.

    Every prefix of a phrase is a phrase, so the longest known run is found
    by probing lengths from the usual one up or down.
    """
    ends = list(known)
    seen, start, size, guess = {b""}, 0, len(text), 3
    for end in ends:
        seen.add(text[start:end])
        start = end
    while start < size:
        end = start + guess
        phrase = text[start:end]
        if phrase in seen:
            while phrase in seen and end < size:
                end += 1
                phrase = text[start:end]
        else:
            while (shorter := text[start:end - 1]) not in seen:
                phrase = shorter
                end -= 1
        start = min(end, size)
        seen.add(phrase)
        ends.append(start)
        if not len(ends) % 64:
            guess = start // len(ends)
    return ends


def _powers(n: int, made: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    if not made or len(made["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            made[name] = np.multiply.accumulate(steps)
    return made["up"], made["down"]


def signature(text: bytes, ends: list[int], hashes: int = HASHES) -> np.ndarray:
    """The smallest distinct 32-bit hashes of the phrases, ascending; empty for an empty text."""
    if not ends:
        return np.zeros(0, np.uint32)
    up, down = _powers(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_CODES[np.frombuffer(text, np.uint8)] * up[:len(text)], out=total[1:])
    stops = np.array(ends)
    starts = np.concatenate([[0], stops[:-1]])
    values = (mix((total[stops] - total[starts]) * down[starts]) >> np.uint64(32)).astype(np.uint32)
    return np.unique(values)[:hashes]


def likeness(a: np.ndarray, b: np.ndarray, hashes: int = HASHES) -> float:
    """Estimated Jaccard similarity of two phrase sets, 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    common = both[1:] == both[:-1]
    place = np.arange(1, len(both)) - np.cumsum(common)  # of a value among the union's
    return int((common & (place < hashes)).sum()) / min(hashes, len(both) - int(common.sum()))


def encoded(values: np.ndarray) -> str:
    return base64.b64encode(values.astype("<u4").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_successor(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt to partitions of id ranges, descending, each closed by its successor.

    ``own`` is false for that last row, a copy of the first document of the
    range below (for the lowest range, of the very first document). Only one
    row per range is copied, found from the ranges' largest ids.
    """
    ranged = with_range(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "range")
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    tops = sorted(ranged.groupBy("range").agg(F.max(key)).collect())  # a row per range
    targets = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    spark = docs.sparkSession
    copies = F.broadcast(spark.createDataFrame(targets, "top long, target int"))
    places = F.when(F.col("target").isNull(), F.array(F.struct("range", F.lit(True).alias("own")))).otherwise(
        F.array(F.struct("range", F.lit(True).alias("own")), F.struct(F.col("target").alias("range"), F.lit(False).alias("own"))))
    dealt = (ranged.join(copies, key == F.col("top"), "left").select("doc_id", "text", F.explode(places).alias("place"))
             .select("doc_id", "text", "place.range", "place.own"))
    parts = max([r for r, _ in tops], default=0) + 1
    return dealt.repartitionById(parts, F.col("range")).sortWithinPartitions(F.desc("own"), F.desc_nulls_last("doc_id"), "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and the likeness to that and to the next document.

    The edited text has the last floor(n / 2) of a text's n code points
    replaced by as many of the next document in descending doc_id order; the
    first follows the last. Null texts are empty; of rows with one doc_id the
    smaller text comes first, and null ids come last. A single document is
    its own successor. Other columns are not read.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, before = [], None
        for batch in batches:
            for doc_id, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                ends = phrase_ends(data)
                print_ = signature(data, ends)
                if before:
                    made.append(compare(*before, text, print_))
                    if len(made) == 500:
                        yield pa.RecordBatch.from_pylist(made, schema)
                        made = []
                if not own:
                    before = None
                    break
                before = doc_id, text, data, ends, print_
        if made:
            yield pa.RecordBatch.from_pylist(made, schema)

    def compare(doc_id: int | None, text: str, data: bytes, ends: list[int], own: np.ndarray, following: str, next_print: np.ndarray) -> dict:
        half = len(text) // 2
        kept = text[:len(text) - half]
        edited = (kept + following[:half]).encode()
        edited_print = signature(edited, phrase_ends(edited, ends[:bisect_right(ends, len(kept.encode()))]))
        return dict(zip(names, (doc_id, len(text), hashlib.sha256(edited).hexdigest(), encoded(own), encoded(edited_print),
                                likeness(own, edited_print), likeness(own, next_print))))

    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])))
    return with_successor(docs).select("doc_id", "text", "own").mapInArrow(
        fingerprints, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
