"""Piece vocabularies read from SentencePiece model files."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import sentencepiece

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"  # stands for a space at the start of a piece


@dataclass
class Vocabulary:
    """Pieces as UTF-8 bytes with log probabilities, and the ids of single-byte pieces."""

    scores: dict[bytes, float]
    ids: dict[bytes, int]
    byte_ids: list[int]
    byte_score: float
    longest: int = field(init=False)
    word_mark: bytes = WORD_MARK.encode()

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores), default=1)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file; by default MODEL_FILE in the folder that TOKENIZER_DIR names.

    Models that store merge ranks instead of log probabilities get those of Zipf's law, by which
    the r-th most frequent piece has a probability in proportion to 1 / r. A byte outside all pieces
    costs more than any piece.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: -scores[i]), 1)}
        total = sum(1 / r for r in ranks.values())
        scores = {i: -math.log(r * total) for i, r in ranks.items()}
    names = {i: model.id_to_piece(i).encode() for i in plain}
    return Vocabulary(scores={names[i]: scores[i] for i in plain}, ids={names[i]: i for i in plain},
                      byte_ids=[model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                      byte_score=min(scores.values()) - 10)
