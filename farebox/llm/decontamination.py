"""Benchmark passages in documents, found by pigeonhole pieces and bit-parallel edit distance.

An item may occur with a number of edits in proportion to its length.  Cut into
one piece more than that, at least one piece of any such occurrence is left
without an edit.  One automaton finds the pieces of all items in a document;
around each hit Myers' bit-parallel algorithm computes the true distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import UNSPACED

WORD = re.compile(r"[^\W_]+")
ONE_UNSPACED = re.compile(UNSPACED)
WORD_OR_UNSPACED = re.compile(rf"{UNSPACED}|(?:(?!{UNSPACED})[^\W_])+")


def plain_words(text: str | None) -> str:
    """Lower-cased words and numbers with single spaces between and around them.

    In scripts without spaces every character is a word.
    """
    text = (text or "").lower()
    word = WORD_OR_UNSPACED if ONE_UNSPACED.search(text) else WORD
    return f" {' '.join(word.findall(text))} "


def length_in_words(plain: str) -> float:
    """Words in a result of :func:`plain_words`; two characters of a script without spaces count as one."""
    return plain.count(" ") - 1 - len(ONE_UNSPACED.findall(plain)) / 2


def least_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some substring of ``text`` (Myers 1999)."""
    at = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = at.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more = down | (full & ~(across | up))
        less = up & across
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
            best = min(best, distance)
        more, less = more << 1, less << 1
        kept = same | down
        up = full & (less | ~(kept | more))
        down = full & more & kept
    return best


class PassageFinder:
    """Finds (item id, edits) of all items that occur in a text within their error budget."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float) -> None:
        self.items = [(i, text, int(len(text) * error_rate)) for i, text in items]
        pieces = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for low, high in zip(cuts, cuts[1:]):
                pieces[text[low:high]].append((n, high))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int]]:
        text = plain_words(text)
        starts = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                starts[n].add(end + 1 - offset)
        found = []
        for n, places in starts.items():
            item_id, item, budget = self.items[n]
            edits = min(least_distance(item, text[low:high]) for low, high in
                        _windows(sorted(places), len(item), budget))
            if edits <= budget:
                found.append((item_id, edits))
        return found


def _windows(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """The parts of the text that an occurrence near one of ``starts`` can cover, overlaps merged."""
    low, high = max(0, starts[0] - budget), starts[0] + length + budget
    for start in starts[1:]:
        if start - budget > high:
            yield low, high
            low = start - budget
        high = start + length + budget
    yield low, high


def with_passages(docs: DataFrame, text_col: str, items: DataFrame, item_id_col: str, item_text_col: str,
                  name: str = "passages", error_rate: float = 0.05, least_words: int = 8,
                  block_chars: int = 4_000_000) -> DataFrame:
    """``docs`` with an array column ``name`` of the items that each text contains.

    Every entry has ``item_id`` and ``edits``.  Texts and items are compared
    by their lower-cased words, so case, punctuation and white space don't
    matter; an item may differ by ``error_rate`` edits for each of its
    characters.  Items of fewer than ``least_words`` words (or twice as many
    characters in scripts without spaces), empty and null ones occur anywhere
    by chance and are not searched for.  A null or empty text
    contains nothing; a repeated item is found as often as it is given; rows
    and all other columns stay as they are.

    The items are the search's fixed query set, a benchmark that doesn't grow
    with the documents: they are sent to the tasks in blocks of at most
    ``block_chars`` characters (or one item), and every block reads all texts.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    def search(block: list[tuple[int | None, str]]) -> F.Column:
        finders = []

        @F.arrow_udf("array<struct<item_id:long,edits:int>>")
        def of(texts: pa.Array) -> pa.Array:
            if not finders:
                finders.append(PassageFinder(block, error_rate))
            return pa.array([[{"item_id": i, "edits": e} for i, e in finders[0].find(t.as_py())]
                             for t in texts], kind)

        return of(F.col(text_col))

    found, block, chars = [], [], 0
    for row in items.select(F.col(item_id_col).cast("long"), item_text_col).toLocalIterator():
        item = plain_words(row[1])
        if length_in_words(item) < least_words:
            continue
        if block and chars + len(item) > block_chars:
            found.append(search(block))
            block, chars = [], 0
        block.append((row[0], item))
        chars += len(item)
    if block:
        found.append(search(block))
    none = F.array().cast("array<struct<item_id:long,edits:int>>")
    return docs.withColumn(name, F.concat(*found) if found else none)
