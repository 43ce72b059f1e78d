"""All segmentations of many short words at once, over one piece vocabulary.

Words of about one length form a matrix of characters, and every step of a
recursion over their lattices runs on a whole column of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farebox.llm.pieces import PieceVocabulary

#: Base of the polynomial that gives every character sequence a 64-bit key.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Each key lies in one of two places of a table, so a look-up needs no search.
PLACE_BITS, FIRST, SECOND = 18, np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)


#: Stands behind the end of the shorter words of a group; no character has this code.
PAD = 0xFFFFFFFF


class Edge(NamedTuple):
    """Pieces from character ``start`` to ``end``: the words (rows) that have one, its id and log-probability."""

    rows: np.ndarray
    start: int
    end: int
    ids: np.ndarray
    log_p: np.ndarray


class WordLattice:
    """The pieces that words can be cut into.

    A character that is no piece is spelled in byte pieces; its edge has the
    id ``-1 - code point`` and the summed log-probability of those bytes.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        known: dict[int, int] = {}
        for text, i in vocabulary.ids.items():
            key = 0
            for c in text:
                key = (key * int(BASE) + ord(c) + 1) % 2**64
                known.setdefault(key, -1)
            known[key] = i
        self.keys, self.ids = _placed(known)
        self.byte_ids = vocabulary.byte_ids
        self.log_p = np.full(max([*vocabulary.log_p, 0]) + 1, -np.inf)
        self.log_p[list(vocabulary.log_p)] = list(vocabulary.log_p.values())

    @staticmethod
    def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of words of about one length: their positions, lengths, and code points padded with ``PAD``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        size = lengths[order]
        grade = np.where(size <= 32, size, 32 + np.ceil(8 * np.log2(np.maximum(size, 1) / 32)))
        for here in np.split(order, np.flatnonzero(np.diff(grade)) + 1):
            if len(here):
                length = lengths[here]
                codes = np.full((len(here), length[-1]), PAD, np.uint32)
                text = "".join([words[i] for i in here.tolist()])
                codes[np.arange(length[-1]) < length[:, None]] = np.frombuffer(text.encode("utf-32-le"), "<u4")
                yield here, length, codes

    def spelled_log_p(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each character in byte pieces."""
        distinct, back = np.unique(codes, return_inverse=True)
        return np.array([self.log_p[[self.byte_ids[b] for b in chr(c).encode()]].sum()
                         for c in distinct.tolist()])[back]

    def edges(self, codes: np.ndarray) -> Iterator[Edge]:
        """Edges of all words in ``codes`` by start, then by end."""
        codes = codes.astype(np.uint64) + np.uint64(1)
        count, length = codes.shape
        for start in range(length):
            rows, key = np.arange(count), np.zeros(count, np.uint64)
            for end in range(start + 1, length + 1):
                key = key * BASE + codes[rows, end - 1]
                first, second = _places(key)
                place = np.where(self.keys[first] == key, first, second)
                live = self.keys[place] == key
                ids = np.where(live, self.ids[place], -1)
                if end == start + 1 and (ids < 0).any():
                    lost = np.flatnonzero((ids < 0) & (codes[:, start] <= PAD))
                    if len(lost):  # else only words that have ended are without a piece here
                        code = codes[lost, start].astype(np.int64) - 1
                        yield Edge(lost, start, end, -1 - code, self.spelled_log_p(code))
                whole = ids >= 0
                if whole.any():
                    yield Edge(rows[whole], start, end, ids[whole], self.log_p[ids[whole]])
                rows, key = rows[live], key[live]
                if not len(rows):
                    break

    def best_ids(self, words: list[str]) -> list[bytes]:
        """Ids (as 32-bit integers) of each word's most probable segmentation."""
        found = [b""] * len(words)
        for here, lengths, codes in self.by_length(words):
            count, length = codes.shape
            best = np.full((length + 1, count), -np.inf)
            best[0] = 0
            back, piece = np.zeros((2, length + 1, count), np.int64)
            for rows, start, end, ids, log_p in self.edges(codes):
                score = best[start, rows] + log_p
                better = score > best[end, rows]
                rows = rows[better]
                best[end, rows], back[end, rows], piece[end, rows] = score[better], start, ids[better]
            path = np.zeros((count, length), np.int32)
            used, at, row = np.zeros(count, np.int64), lengths.copy(), np.arange(count)
            while len(row):
                used[row] += 1
                path[row, length - used[row]] = piece[at[row], row]
                at[row] = back[at[row], row]
                row = row[at[row] > 0]
            spelled = (path < 0).any(axis=1)
            width, data = 4 * length, path.tobytes()
            for n, (i, k) in enumerate(zip(here.tolist(), used.tolist())):
                found[i] = data[(n + 1) * width - 4 * k:(n + 1) * width]
                if spelled[n]:
                    found[i] = np.array([b for p in path[n, length - k:].tolist() for b in
                                         ([p] if p >= 0 else [self.byte_ids[x] for x in chr(-1 - p).encode()])],
                                        np.int32).tobytes()
        return found

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, summed over all of its segmentations."""
        total = np.zeros(len(words))
        for here, lengths, codes in self.by_length(words):
            total[here] = self._forward(self.edges(codes), codes.shape)[lengths, np.arange(len(here))]
        return total

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``weights`` occurrences of the words, over all segmentations."""
        counts = np.zeros(len(self.log_p))
        for here, lengths, codes in self.by_length(words):
            ends = lengths, np.arange(len(here))
            edges = list(self.edges(codes))
            forward = self._forward(edges, codes.shape)
            behind = np.full_like(forward, -np.inf)
            behind[ends] = 0
            whole = forward[ends]
            for rows, start, end, ids, log_p in reversed(edges):
                through = log_p + behind[end, rows]
                behind[start, rows] = np.logaddexp(behind[start, rows], through)
                used = np.exp(forward[start, rows] + through - whole[rows]) * weights[here[rows]]
                if ids[0] >= 0:
                    counts += np.bincount(ids, used, len(counts))
                else:
                    for code in np.unique(ids).tolist():
                        np.add.at(counts, [self.byte_ids[b] for b in chr(-1 - code).encode()],
                                  used[ids == code].sum())
        return counts

    @staticmethod
    def _forward(edges: Iterator[Edge], shape: tuple[int, int]) -> np.ndarray:
        count, length = shape
        total = np.full((length + 1, count), -np.inf)
        total[0] = 0
        for rows, start, end, _, log_p in edges:
            total[end, rows] = np.logaddexp(total[end, rows], total[start, rows] + log_p)
        return total


def _places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - PLACE_BITS)
    return ((key * FIRST) >> shift).astype(np.int64), ((key * SECOND) >> shift).astype(np.int64) + (1 << PLACE_BITS)


def _placed(known: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their values, each at one of its two places (cuckoo hashing)."""
    keys, values = np.zeros(2 << PLACE_BITS, np.uint64), np.full(2 << PLACE_BITS, -1, np.int64)
    firsts, seconds = (p.tolist() for p in _places(np.array([*known], np.uint64)))
    places = dict(zip(known, zip(firsts, seconds)))
    held: dict[int, int] = {}
    for key in known:
        at = places[key][0]
        for _ in range(len(known) + 1):
            held[at], key = key, held.get(at)
            if key is None:
                break
            first, second = places[key]
            at = second if at == first else first
        else:
            raise ValueError("the vocabulary has too many pieces for the table")
    for at, key in held.items():
        keys[at], values[at] = key, known[key]
    return keys, values
