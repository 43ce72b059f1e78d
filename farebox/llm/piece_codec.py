"""SentencePiece ids of texts and back, by a streaming Viterbi search.

The best segmentation is searched from left to right.  Only positions within
one piece length of the current one can still be continued; as soon as the
best paths to all of them pass one boundary, the ids before it are final and
are given out, so a text of any length needs a small window.  No piece crosses
from a word to the space after it, which makes every such place a boundary
that all paths share: the words between them are searched many at a time, once
each, and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.lattice import WordLattice
from farebox.llm.pieces import PieceVocabulary

WORDS = re.compile(r" *[^ ]+| +")
#: Longer stretches without a space are searched alone, by the streaming search.
LONGEST_WORD = 40
#: Words remembered by each task, characters encoded and texts decoded at a time.
REMEMBERED_WORDS, BLOCK_CHARS, DECODED_TEXTS = 200_000, 1_000_000, 500


class PieceDecoder:
    """Turns ids back into texts."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        size = max([*vocabulary.log_p, 0]) + 1
        spelled = [b""] * size
        for text, i in vocabulary.ids.items():
            spelled[i] = text.encode()
        for byte, i in enumerate(vocabulary.byte_ids):
            if i >= 0:
                spelled[i] = bytes([byte])
        self.spelled = pa.array(spelled, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the leading space; null for null."""
        ends = ids.offsets.to_numpy().astype(np.int64)  # a slice shares the values of the whole array
        pieces = pa.LargeListArray.from_arrays(pa.array(ends - ends[0]),
                                               self.spelled.take(ids.values.slice(ends[0], ends[-1] - ends[0])))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())
        return pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(texts, 1), None).cast(pa.string())


class PieceCodec(PieceDecoder):
    """Encodes and decodes single texts; every text survives the round trip."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        super().__init__(vocabulary)
        self.longest = vocabulary.longest
        self.byte_ids = vocabulary.byte_ids
        self.log_p = vocabulary.log_p
        self.pieces = {text: (i, vocabulary.log_p[i]) for text, i in vocabulary.ids.items()}
        self.starts = {text[:n] for text in self.pieces for n in range(1, len(text) + 1)}
        crossing = any(re.search(r"[^ ] ", text) for text in self.pieces)
        self.words = (lambda text: [text]) if crossing else WORDS.findall
        self.lattice = WordLattice(vocabulary)
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, which is given a leading space as the vocabulary expects."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars > BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self.words(" " + text) for text in texts]
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered = {}
        new = list(set().union(*cut).difference(self.remembered))
        short = [w for w in new if len(w) <= LONGEST_WORD]
        known = self.remembered
        known.update(zip(short, self.lattice.best_ids(short)))
        long = {w: self._search(w) for w in new if len(w) > LONGEST_WORD}
        for words in cut:
            if long and not long.keys().isdisjoint(words):
                found = [known.get(w) or long[w] for w in words]
            else:
                found = map(known.__getitem__, words)
            yield np.frombuffer(b"".join(found), np.int32)

    def _search(self, text: str) -> bytes:
        """Ids (as 32-bit integers) of the most probable segmentation of ``text``."""
        pieces, starts, longest = self.pieces, self.starts, self.longest
        best = {0: 0.0}  # of the positions that can still be continued
        back: dict[int, tuple[int, tuple[int, ...]]] = {}  # since the last boundary given out
        out: list[int] = []
        base, wait = 0, 4 * longest
        for i in range(len(text)):
            score = best.pop(i, None)
            if score is None:
                continue
            if i - base > wait:
                given = self._give_out(back, base, [i, *best], out)
                base, wait = given, 4 * longest if given > base else 2 * wait
            if text[i] not in pieces:
                spelled = tuple(self.byte_ids[b] for b in text[i].encode())
                total = score + sum(self.log_p[b] for b in spelled)
                if total > best.get(i + 1, -np.inf):
                    best[i + 1], back[i + 1] = total, (i, spelled)
            for j in range(i + 1, min(i + longest, len(text)) + 1):
                part = text[i:j]
                if part not in starts:
                    break
                if part in pieces:
                    piece, log_p = pieces[part]
                    if score + log_p > best.get(j, -np.inf):
                        best[j], back[j] = score + log_p, (i, (piece,))
        self._give_out(back, base, [len(text)], out)
        return np.array(out, np.int32).tobytes()

    @staticmethod
    def _give_out(back: dict, base: int, ends: list[int], out: list[int]) -> int:
        """Move the ids before the last boundary that all paths to ``ends`` share to ``out``."""
        open_ends = set(ends)
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(back[furthest][0])
        shared = at = open_ends.pop()
        if shared == base:
            return base
        ids = []
        while at > base:
            at, piece = back[at]
            ids += reversed(piece)
        out += reversed(ids)
        for done in [end for end in back if end <= shared]:
            del back[done]
        return shared


def with_piece_ids(docs: DataFrame, text_col: str, vocabulary: PieceVocabulary, name: str = "ids") -> DataFrame:
    """``docs`` with the array of piece ids of each text.

    A null text has null ids; an empty one has the ids of the leading space.
    Characters outside the vocabulary are spelled in byte pieces.  Rows and
    all other columns stay as they are.
    """
    codec = []

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        if not codec:
            codec.append(PieceCodec(vocabulary))
        encoded = list(codec[0].encode(t.as_py() or "" for t in texts))
        offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in encoded]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*encoded, np.empty(0, np.int32)]),
                                        mask=texts.is_null())

    # Spark would otherwise encode again for every later use of the ids.
    return docs.withColumn(name, of.asNondeterministic()(F.col(text_col)))


def with_piece_text(docs: DataFrame, ids_col: str, vocabulary: PieceVocabulary, name: str = "text") -> DataFrame:
    """``docs`` with the text that each array of piece ids stands for; null ids give null."""
    codec = []

    @F.arrow_udf("string")
    def of(ids: pa.Array) -> pa.Array:
        if not codec:
            codec.append(PieceDecoder(vocabulary))
        parts = [codec[0].decode(ids.slice(i, DECODED_TEXTS)) for i in range(0, len(ids), DECODED_TEXTS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(name, of(F.col(ids_col)))
