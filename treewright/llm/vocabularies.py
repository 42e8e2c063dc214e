"""Load pieces from an existing SentencePiece vocabulary."""

from __future__ import annotations

import math
import os
from collections import Counter

import sentencepiece

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


def load_piece_weights(path: str | None = None) -> dict[bytes, float]:
    """Map each piece's bytes to its relative probability. The default file is read from ``$TOKENIZER_DIR``.

    Unigram vocabulary scores are log probabilities. Byte-pair encoding (BPE) scores are integers
    that only rank the pieces, so the ranks are converted to probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(len(vocabulary))
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))
    ]
    scores = dict(zip(ids, vocabulary.get_score(ids)))
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    weights: Counter[bytes] = Counter()
    for rank, piece_id in enumerate(sorted(ids, key=scores.get, reverse=True), start=1):
        piece = vocabulary.id_to_piece(piece_id)
        piece_bytes = (
            bytes([int(piece[1:-1], 16)])
            if vocabulary.is_byte(piece_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        weights[piece_bytes] += (
            1 / rank if scores_are_ranks else math.exp(scores[piece_id])
        )
    return dict(weights)
