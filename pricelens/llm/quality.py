"""Text quality by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text. A text is compressed in pieces with either; the normalised difference
of the compressed sizes says which kind it resembles, and together with the
compression rate it is calibrated into a probability by logistic regression
on labelled documents that neither dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

PIECE = 1024
DICTIONARY_BYTES = 112 << 10
#: Labelled documents that a model is fitted on; half train the dictionaries, half the calibration.
SAMPLE_ROWS = 12_000
#: Pieces of text per class that a dictionary is trained on.
SAMPLE_PIECES = 8_000
THRESHOLD = 0.3


def pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    """Dictionaries by label (bad, good) and the calibration's weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        return made


def features(text: str, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, ...]:
    """Normalised size difference, log compression rate, and their products; zeros for an empty text."""
    cut = pieces(text)
    size = sum(map(len, cut))
    # An empty frame's size is no information about the text.
    bad, good = (sum(len(c.compress(p)) for p in cut) - len(cut) * len(c.compress(b"")) for c in compressors)
    difference = 10 * (bad - good) / (bad + good + 16)
    rate = float(np.log((bad + good + 16) / (2 * size + 16)))
    return 1.0, difference, rate, difference * rate, rate * rate


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(x, weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_pieces: int = SAMPLE_PIECES) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    It is fitted on at most ``sample_rows`` labelled documents, chosen by a
    hash of their id. Rows without a label or text are left out; with no
    labelled text every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(order).limit(sample_rows)
    sample = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .withColumn("trains", F.pmod(F.shiftright(order, 7), F.lit(2)) == 0), "quality-sample")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for quality, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pydict({"quality": pa.array([quality] * len(p := pieces(text)), pa.int32()), "piece": pa.array(p, pa.binary())})

    by_class = Window.partitionBy("quality").orderBy(F.xxhash64("piece"), "piece")
    rows = (sample.where("trains").select("quality", "text").mapInArrow(cut, "quality int, piece binary")
            .withColumn("n", F.row_number().over(by_class)).where(F.col("n") <= sample_pieces).select("quality", "piece").collect())
    dictionaries = tuple(train_dictionary([bytes(r.piece) for r in rows if r.quality == q]) for q in (0, 1))
    model = QualityModel(dictionaries, np.zeros(5))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([features(t.as_py(), compressors) for t in batch.column(1)], pa.list_(pa.float64()))], ["quality", "x"])

    measured = sample.where("not trains").select("quality", "text").mapInArrow(measure, "quality int, x array<double>").collect()
    if measured:
        model.weights = logistic_weights(np.array([r.x for r in measured]), np.array([r.quality for r in measured]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, from the whole text.

    A null text is scored as an empty one. A column named score is replaced.
    """
    plain = docs.drop("score")
    fields = T.StructType([*plain.schema.fields, T.StructField("score", T.DoubleType())])
    texts = plain.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            x = np.array([features(t.as_py() or "", compressors) for t in batch.column(texts)]).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probability(x, model.weights))], [*batch.schema.names, "score"])

    return plain.mapInArrow(score, fields)
