"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers' tokens cut a text's bytes into runs; where both end a token,
a group of tokens that belong together is closed. A ``Fragment`` holds what is
known of a byte range: tokens in front of its first common end, closed groups,
and tokens behind its last. Joining neighbours is associative, so ranges can be
tokenized and joined anywhere and in any grouping.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import column_bytes

#: Words kept between batches; beyond them the store starts afresh.
KEPT_WORDS = 250_000
_NOTHING = np.zeros(0, np.int64)


@dataclass
class Tokens:
    """Token ids of both tokenizers and the offsets where they start and end, one more than there are ids."""

    a: np.ndarray
    a_at: np.ndarray
    b: np.ndarray
    b_at: np.ndarray

    def __add__(self, after: "Tokens") -> "Tokens":
        return Tokens(np.append(self.a, after.a), np.append(self.a_at, after.a_at[1:]), np.append(self.b, after.b), np.append(self.b_at, after.b_at[1:]))

    def between(self, low: int | None, high: int | None) -> "Tokens":
        """The tokens from one common end to another; None reaches to the edge."""
        i, k = (0 if low is None else int(np.searchsorted(at, low)) for at in (self.a_at, self.b_at))
        j, m = (len(at) - 1 if high is None else int(np.searchsorted(at, high)) for at in (self.a_at, self.b_at))
        return Tokens(self.a[i:j], self.a_at[i:j + 1], self.b[k:m], self.b_at[k:m + 1])


@dataclass
class Closed:
    """Finished groups: their tokens' numbers, linked id pairs (a << 32 | b) and written form."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = field(default_factory=lambda: _NOTHING)
    text: list[str] = field(default_factory=list)

    def __add__(self, after: "Closed") -> "Closed":
        return Closed(self.n_a + after.n_a, self.n_b + after.n_b, self.n_groups + after.n_groups, np.append(self.links, after.links), self.text + after.text)


def common_ends(tokens: Tokens) -> np.ndarray:
    """Offsets where a token of both tokenizers starts or ends, in order."""
    return tokens.a_at[tokens.b_at[np.minimum(np.searchsorted(tokens.b_at, tokens.a_at), len(tokens.b_at) - 1)] == tokens.a_at]


def link_tokens(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Linked id pairs and the offset of each one's A token."""
    first = np.searchsorted(tokens.b_at[1:], tokens.a_at[:-1], "right")
    count = np.searchsorted(tokens.b_at[:-1], tokens.a_at[1:], "left") - first
    which_a = np.repeat(np.arange(len(tokens.a)), count)
    which_b = np.arange(len(which_a)) - np.repeat(np.cumsum(count) - count - first, count)
    return tokens.a[which_a].astype(np.int64) << 32 | tokens.b[which_b], tokens.a_at[which_a]


def written_groups(tokens: Tokens, ends: np.ndarray, edges: np.ndarray) -> list[str]:
    """The groups between every two ``edges``, as a1,a2|b1;a3|b2,b3; ``ends`` are all common ends, the edges among them."""
    i, k = np.searchsorted(tokens.a_at, ends), np.searchsorted(tokens.b_at, ends)
    parts, places = [], []
    for ids, own, other, last in ((tokens.a, i, k[:-1], "|"), (tokens.b, k, i[1:], ";")):
        mark = np.zeros(len(ids), np.int64)
        mark[own[1:] - 1] = 1
        if last == ";":
            mark[k[np.searchsorted(ends, edges[1:])][edges[1:] > edges[:-1]] - 1] = 2
        parts.append(pc.binary_join_element_wise(pc.cast(pa.array(ids), pa.large_string()), pa.array([",", last, ""], pa.large_string()).take(pa.array(mark)), pa.scalar("", pa.large_string())))
        places.append(np.arange(len(ids)) + np.repeat(other, np.diff(own)))
    order = np.empty(len(tokens.a) + len(tokens.b), np.int64)
    order[np.concatenate(places)] = np.arange(len(order))
    at = np.searchsorted(ends, edges)
    lists = pa.LargeListArray.from_arrays(pa.array((i + k)[at]), pa.concat_arrays(parts).take(pa.array(order)))
    return pc.binary_join(lists, pa.scalar("", pa.large_string())).to_pylist()


@dataclass
class Fragment:
    """``closed`` is None while no common end is known; all tokens are then in ``left``."""

    left: Tokens
    closed: Closed | None = None
    right: Tokens | None = None

    @classmethod
    def of(cls, tokens: Tokens) -> "Fragment":
        ends = common_ends(tokens)
        if not len(ends):
            return cls(tokens)
        inside = tokens.between(ends[0], ends[-1])
        text = written_groups(inside, ends, ends[[0, -1]]) if len(ends) > 1 else []
        return cls(tokens.between(None, ends[0]), Closed(len(inside.a), len(inside.b), len(ends) - 1, link_tokens(inside)[0], text), tokens.between(ends[-1], None))

    def __add__(self, after: "Fragment") -> "Fragment":
        middle = Fragment.of((self.left if self.closed is None else self.right) + after.left)
        if middle.closed is None:
            return middle
        return Fragment(middle.left if self.closed is None else self.left, (self.closed or Closed()) + middle.closed + (after.closed or Closed()),
                        middle.right if after.closed is None else after.right)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 as it is, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _marks(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space or control characters."""
    white = (data <= 0x20) | (data == 0x7F)
    for lead, rest in ((0xC2, lambda x, _: (x <= 0xA0)), (0xE1, lambda x, y: ((x == 0x9A) & (y == 0x80)) | ((x == 0xA0) & (y == 0x8E))),
                       (0xE2, lambda x, y: ((x == 0x80) & ((y <= 0x8F) | ((y >= 0xA8) & (y <= 0xAF)))) | ((x == 0x81) & (y <= 0xAF))), (0xE3, lambda x, y: (x == 0x80) & (y == 0x80))):
        size = 2 if lead == 0xC2 else 3
        at = np.flatnonzero(data[:len(data) - size + 1] == lead)
        at = at[rest(data[at + 1], data[at + size - 1])]
        for k in range(size):
            white[at + k] = True
    return white


def word_starts(data: np.ndarray) -> np.ndarray:
    """Single spaces between other characters: no token of either tokenizer reaches over them from the left."""
    white = _marks(data)
    return np.flatnonzero((data[1:-1] == 0x20) & ~white[:-2] & ~white[2:]) + 1


def class_changes(data: np.ndarray) -> np.ndarray:
    """Ends of runs of ASCII letters or digits in front of other ASCII characters, where the byte-level tokenizer always cuts."""
    digit = (data >= 48) & (data < 58)
    letter = ((data | 32) >= 97) & ((data | 32) < 123)
    return np.flatnonzero(((letter[:-1] & ~letter[1:]) | (digit[:-1] & ~digit[1:])) & (data[1:] < 128)) + 1


class TokenizerPair:
    """A byte-level vocabulary of the tokenizers library (A) and a sentencepiece model (B).

    Both read a text with one space in front, which B adds by itself. Special
    tokens' strings are ordinary text.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            self.a_bytes[number] = entry.encode() if entry in special else bytes(letters[c] for c in entry)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array([len(b) for b in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        if any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.get_piece_size())):
            raise ValueError("pieces that hold a space behind a letter can't be cut at spaces")
        self._forget()

    @classmethod
    @cache
    def shared(cls, byte_level: str, pieces: str) -> "TokenizerPair":
        """One pair for all tasks of a Python worker."""
        return cls(byte_level, pieces)

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by A and by B of words that start with a space."""
        texts = [t.decode() for t in texts]
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)], self.b.encode([t[1:] for t in texts], num_threads=1)

    def _by_words(self, text: bytes, side: int) -> list[int]:
        """Ids by A (side 0) or B of a whole range, each distinct word encoded once."""
        cuts = [0, *word_starts(np.frombuffer(text, np.uint8)).tolist(), len(text)]
        words = [text[i:j].decode() for i, j in zip(cuts, cuts[1:]) if i < j]
        known = dict.fromkeys(words)
        ids = [e.ids for e in self.a.encode_batch_fast(list(known), add_special_tokens=False)] if side == 0 else self.b.encode([w[1:] for w in known], num_threads=1)
        known.update(zip(known, ids))
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def range_fragment(self, a_text: bytes, a_from: int, b_text: bytes, b_from: int) -> Fragment | None:
        """The fragment of a range, whose ends may differ between the tokenizers; None if the tokens' bytes aren't the text's."""
        a, b = (self._by_words(text, side) for side, text in enumerate((a_text, b_text)))
        if b"".join(map(self.a_bytes.__getitem__, a)) != a_text or b"".join(map(self.b_bytes.__getitem__, b)) != b_text:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Fragment.of(Tokens(a, np.append(a_from, a_from + np.cumsum(self.a_size[a])), b, np.append(b_from, b_from + np.cumsum(self.b_size[b]))))

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        #: Per known word: tokens by A and B, groups, links; -1 tokens where the bytes differ.
        self.counts = np.zeros((0, 4), np.int64)
        self.links: list[np.ndarray] = []
        self.texts: list[str] = []

    def _spelt(self, words: list[bytes], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether both tokenizers' tokens have the bytes of their word."""
        for table, sizes, ids in ((self.a_bytes, self.a_size, a), (self.b_bytes, self.b_size, b)):
            flat = list(chain.from_iterable(ids))
            ends = np.append(0, np.cumsum(sizes[flat]))[np.cumsum(list(map(len, ids)))]
            if not np.array_equal(ends, np.cumsum(list(map(len, words)))) or b"".join(map(table.__getitem__, flat)) != b"".join(words):
                return [b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == w for w, x, y in zip(words, a, b)]
        return [True] * len(words)

    def _learn(self, words: list[bytes]) -> None:
        a, b = self.encode(words)
        whole = self._spelt(words, a, b)
        size = np.array([len(w) if ok else 0 for w, ok in zip(words, whole)])
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x for x, ok in zip(ids, whole) if ok), np.int64) for ids in (a, b))
        tokens = Tokens(ids_a, np.append(0, np.cumsum(self.a_size[ids_a])), ids_b, np.append(0, np.cumsum(self.b_size[ids_b])))
        ends, edges = common_ends(tokens), np.append(0, np.cumsum(size))
        links, offsets = link_tokens(tokens)
        link_edges = np.searchsorted(offsets, edges)
        cuts = link_edges.tolist()
        self.links += [links[i:j] for i, j in zip(cuts, cuts[1:])]
        self.texts += written_groups(tokens, ends, edges)
        self.counts = np.vstack([self.counts, np.column_stack([[len(x) if ok else -1 for x, ok in zip(a, whole)], list(map(len, b)), np.diff(np.searchsorted(ends, edges)), np.diff(link_edges)])])
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of the column's distinct words, each word's place among them, and each text's first word."""
        data, rows = column_bytes(column)
        spaced = np.insert(data, rows[:-1], 0x20)
        rows = rows + np.arange(len(rows))
        is_start = np.zeros(len(spaced), bool)
        is_start[word_starts(spaced)] = True
        is_start[rows[:-1]] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(spaced)).astype(np.int64)), pa.py_buffer(spaced)])
        coded = words.dictionary_encode()
        known = coded.dictionary.to_pylist()
        if len(self.slots) + len(known) > KEPT_WORDS:
            self._forget()
        if new := [w for w in known if w not in self.slots]:
            self._learn(new)
        return np.array([self.slots[w] for w in known], np.int64), coded.indices.to_numpy(), np.searchsorted(starts, rows)
