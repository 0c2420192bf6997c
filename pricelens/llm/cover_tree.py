"""Exact searches by inner product in a cover tree held in arrays.

Each vector gets one more component that brings all to the same length, so a
larger inner product with a query is a smaller distance to it. A node's centre
and covering radius then bound the inner products of everything below it.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
LEAF_ROWS = 256
#: Rows that a search reads together at most.
MOST_ROWS = 1 << 13


class CoverTree:
    """Whole-number vectors, one a row, with an id and a label each.

    A node's centres are picked farthest first: they lie at least as far apart
    as the radius that they cover. ``low`` and ``high`` delimit a node's rows.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = norms.max(initial=0.0)
        points = np.column_stack([vectors, np.sqrt(self.longest - norms)])
        order = np.arange(len(points))
        self.low, self.high, self.radius, self.children, centres = [], [], [], [], []

        def node(low: int, high: int, centre: np.ndarray, distance: np.ndarray) -> int:
            self.low.append(low)
            self.high.append(high)
            self.radius.append(distance.max(initial=0.0))
            self.children.append([])
            centres.append(centre)
            return len(centres) - 1

        open_nodes = []
        if len(points):
            open_nodes.append(node(0, len(points), points[0], np.linalg.norm(points - points[0], axis=1)))
        while open_nodes:
            at = open_nodes.pop()
            low, high = self.low[at], self.high[at]
            if high - low <= LEAF_ROWS or not self.radius[at]:
                continue
            rows = order[low:high].copy()
            own = points[rows]
            nearest = np.linalg.norm(own - centres[at], axis=1)
            which, picked = np.zeros(len(rows), np.int64), [centres[at]]
            while len(picked) < FAN_OUT and nearest.max() > 0:
                picked.append(own[nearest.argmax()])
                distance = np.linalg.norm(own - picked[-1], axis=1)
                which[distance < nearest] = len(picked) - 1
                np.minimum(nearest, distance, out=nearest)
            by_centre = np.argsort(which, kind="stable")
            order[low:high] = rows[by_centre]
            ends = low + np.searchsorted(which[by_centre], np.arange(len(picked) + 1))
            for k, centre in enumerate(picked):
                if ends[k] < ends[k + 1]:
                    child = node(ends[k], ends[k + 1], centre, nearest[which == k])
                    self.children[at].append(child)
                    open_nodes.append(child)
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.centres = np.array(centres).reshape(len(centres), points.shape[1])
        self.radius, self.low, self.high = np.array(self.radius), np.array(self.low, int), np.array(self.high, int)
        self.leaves = np.array([at for at, below in enumerate(self.children) if not below], int)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each query (a row) with what each leaf (a column) can hold."""
        both = np.einsum("ij,ij->i", queries, queries)[:, None] + self.longest
        distance = np.sqrt(np.maximum(both - 2 * (queries @ self.centres[self.leaves, :-1].T), 0))
        radius, slack = self.radius[self.leaves], 1e-9 * both + 1e-6  # rounding never hides a row
        return (both - (distance + radius) ** 2) / 2 - slack, (both - np.maximum(distance - radius, 0) ** 2) / 2 + slack

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """The queries' numbers, those closest to the same leaf together."""
        return np.argsort(self.bounds(queries)[1].argmax(axis=1), kind="stable") if len(self.leaves) else np.arange(0)

    def search(self, query: np.ndarray, windows: list[tuple[float, float]], count: int, wanted) -> list[list[tuple[int, int]]]:
        """Per window, the first ``count`` (score, id) with low <= score <= high, higher scores and then smaller ids first.

        ``wanted`` takes ids and labels and tells which rows count.
        """
        found = [[] for _ in windows]
        for _, window, score, number in zip(*self.search_all(query[None], np.array([windows], float), count, wanted)):
            found[window].append((int(score), int(number)))
        return found

    def search_all(self, queries: np.ndarray, windows: np.ndarray, count: int, wanted) -> tuple[np.ndarray, ...]:
        """The same for several queries at once: query, window, score and id of what each finds, in order.

        ``windows[query, window]`` is (low, high), and ``wanted`` may answer with
        one row per query. Leaves are read from the highest possible score down,
        each time as many rows as before; one that can improve no query's
        window is skipped. Queries that lie close together skip more.
        """
        low, high = windows[..., 0], windows[..., 1]
        least, most = self.bounds(queries)
        first = np.minimum(most[:, None], high[:, :, None]).max(axis=(0, 1), initial=-np.inf)
        waiting = np.argsort(-first, kind="stable")
        sizes = self.high[self.leaves] - self.low[self.leaves]
        # Of each query's windows: the lowest score that still counts, and the id that it must come before.
        floor, before = low.copy(), np.full(low.shape, np.iinfo(np.int64).max)
        best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        together = LEAF_ROWS
        while len(waiting):
            useful = np.zeros(len(waiting), bool)
            for w in range(low.shape[1]):
                useful |= ((most[:, waiting] >= floor[:, w, None]) & (least[:, waiting] <= high[:, w, None])).any(axis=0)
            waiting = waiting[useful]
            taken = np.searchsorted(np.cumsum(sizes[waiting]), together) + 1
            leaves, waiting, together = self.leaves[waiting[:taken]], waiting[taken:], min(2 * together, MOST_ROWS)
            if not len(leaves):
                break
            rows = np.concatenate([np.arange(self.low[x], self.high[x]) for x in leaves])
            ids = self.ids[rows]
            scores = np.where(wanted(ids, self.labels[rows]), queries @ self.vectors[rows].T, np.nan)
            slots, found, numbers = [best[0]], [best[1]], [best[2]]
            for w in range(low.shape[1]):
                query, at = np.nonzero((scores >= floor[:, w, None]) & (scores <= high[:, w, None]))
                score, number = scores[query, at], ids[at]
                keep = (score > floor[query, w]) | (number < before[query, w])
                slots.append(query[keep] * low.shape[1] + w)
                found.append(score[keep])
                numbers.append(number[keep])
            slot, score, number = map(np.concatenate, (slots, found, numbers))
            order = np.lexsort((number, -score, slot))
            slot, score, number = slot[order], score[order], number[order]
            place = np.arange(len(slot)) - np.searchsorted(slot, slot)
            last = place == count - 1
            floor.flat[slot[last]], before.flat[slot[last]] = score[last], number[last]
            best = tuple(x[place < count] for x in (slot, score, number))
        return best[0] // max(low.shape[1], 1), best[0] % max(low.shape[1], 1), best[1], best[2]
