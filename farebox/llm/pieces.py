"""SentencePiece vocabularies: their pieces with log-probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import sentencepiece

SPACE = "▁"
#: Offset of the Zipf-Mandelbrot law that turns merge ranks into frequencies.
ZIPF_SHIFT = 2.7


@dataclass
class PieceVocabulary:
    """Text pieces (spaces written as such) and the pieces that stand for single bytes."""

    ids: dict[str, int] = field(default_factory=dict)
    log_p: dict[int, float] = field(default_factory=dict)
    byte_ids: list[int] = field(default_factory=lambda: [-1] * 256)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)


def load_pieces(model_file: str) -> PieceVocabulary:
    """Read a SentencePiece model on the driver; control and unknown pieces are left out.

    A unigram model's scores are log-probabilities already.  A merge model's
    scores only rank its pieces (0, -1, -2, ...); they become the frequencies
    that Zipf's law gives to those ranks.  Byte pieces, which carry no score,
    rank last.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids = {}, {}, [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece.replace(SPACE, " ")] = i
            scores[i] = model.get_score(i)
    least = min(scores.values(), default=0.0)
    if all(s == int(s) for s in scores.values()):
        scores |= {i: least - 1 for i in byte_ids if i >= 0}
        mass = sum(1 / (ZIPF_SHIFT - s) for s in scores.values())
        log_p = {i: -math.log((ZIPF_SHIFT - s) * mass) for i, s in scores.items()}
    else:
        log_p = scores | {i: least - 1 for i in byte_ids if i >= 0}
    return PieceVocabulary(ids, log_p, byte_ids)
