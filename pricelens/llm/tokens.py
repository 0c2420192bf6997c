"""Token ids of whole text columns.

The tokenizer ends every token at white space and between a letter and
punctuation, so a text's ids are those of its pieces in order. Pieces repeat
far more than texts do: each distinct one is encoded once and its ids are
gathered with array operations.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import column_bytes

#: Memory for pieces kept between batches; beyond it the store starts afresh. Less memory takes more time.
KEPT_BYTES = 192 << 20
#: What a kept piece takes besides its characters.
PIECE_BYTES = 200
END_ID = 2


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text columns with one vocabulary file of the tokenizers library.

    The special tokens' strings in a text get their own ids, as the library
    does by default. ``end_id`` follows each text.
    """

    _shared: dict[tuple[str, int, int], "TextEncoder"] = {}

    def __init__(self, path: str, end_id: int = END_ID, kept_bytes: int = KEPT_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id, self.limit = end_id, kept_bytes
        self.longest_special = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        self.byte_class = np.zeros(256, np.uint8)
        self.byte_class[[b for b in range(97, 123)]] = 1
        # The apostrophe starts contractions and "<", "|" and ">" belong to special tokens.
        self.byte_class[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = 2
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.lower[10] = 32
        self._forget()

    @classmethod
    def shared(cls, path: str, end_id: int = END_ID, kept_bytes: int = KEPT_BYTES) -> "TextEncoder":
        """One encoder for all tasks of a Python worker."""
        key = path, end_id, kept_bytes
        if key not in cls._shared:
            cls._shared[key] = cls(*key)
        return cls._shared[key]

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.kept_bytes = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _pieces(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, rows = column_bytes(column)
        raw, data = data, self.lower[data]
        # Special tokens count only as they are written, so what may be one keeps its case.
        special = np.flatnonzero((raw[:-1] == 60) & (raw[1:] == 124))
        for k in range(2, self.longest_special if len(special) else 0):
            at = special[special + k < len(raw)] + k
            data[at] = np.where(raw[at] == 10, 32, raw[at])
        kind = self.byte_class[data]
        cuts = np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2)) + 1
        spaced = np.full(len(data) + len(cuts), 32, np.uint8)
        keep = np.ones(len(spaced), bool)
        keep[cuts + np.arange(len(cuts))] = False
        spaced[keep] = data
        rows = rows + np.searchsorted(cuts, rows)
        texts = pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(rows), pa.py_buffer(spaced))
        split = pc.split_pattern(texts, " ")
        return split.flatten(), np.asarray(split.offsets, np.int64)

    def _slots(self, pieces: list[str]) -> np.ndarray:
        if self.kept_bytes > self.limit:
            self._forget()
        slots = list(map(self.slots.get, pieces))
        new = [i for i, slot in enumerate(slots) if slot is None]
        if new:
            self.kept_bytes += sum(len(pieces[i]) + PIECE_BYTES for i in new)
            texts = [pieces[i] for i in new]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            first = len(self.slots)
            self.slots.update(zip(texts, range(first, first + len(new))))
            flat = np.fromiter(chain.from_iterable(found), np.uint32)
            ends = np.cumsum([len(ids) for ids in found]) + (self.ends[first - 1] if first else 0)
            self.ends = _put(self.ends, first, ends)
            self.ids = _put(self.ids, ends[-1] - len(flat), flat)
            for slot, i in enumerate(new, first):
                slots[i] = slot
        return np.array(slots, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, each text closed by ``end_id``, and each text's offsets."""
        pieces, rows = self._pieces(column)
        coded = pieces.dictionary_encode()
        slot = self._slots(coded.dictionary.to_pylist())
        ends = self.ends[slot]
        starts = np.where(slot > 0, self.ends[np.maximum(slot, 1) - 1], 0)
        which = np.asarray(coded.indices)
        lengths = (ends - starts)[which]
        done = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(starts[which] - done[:-1], lengths) + np.arange(done[-1])
        closes = done[rows[1:]] + np.arange(len(rows) - 1)
        ids = np.full(done[-1] + len(rows) - 1, self.end_id, np.uint32)
        keep = np.ones(len(ids), bool)
        keep[closes] = False
        ids[keep] = self.ids[source]
        return ids, np.concatenate([[0], closes + 1])


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``values`` written at ``at``, in a longer copy if they don't fit."""
    if at + len(values) > len(array):
        longer = np.zeros(max(2 * len(array), at + len(values)), array.dtype)
        longer[:at] = array[:at]
        array = longer
    array[at:at + len(values)] = values
    return array
