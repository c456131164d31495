"""Pieces of a public SentencePiece model, read on the driver and sent to the tasks."""

from __future__ import annotations

import os
from dataclasses import dataclass

SPACE = "▁"  # stands for a space in pieces


@dataclass(frozen=True)
class Vocabulary:
    """`ids` and `scores` of the ordinary pieces (the highest score merges first), ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]


def default_model() -> str:
    """The 32k piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def default_tokenizer() -> str:
    """The JSON of the 50k byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def default_model_bytes() -> bytes:
    with open(default_model(), "rb") as file:
        return file.read()


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback and no text normalisation besides spaces."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = range(sp.vocab_size())
    byte_ids = [i for i in pieces if sp.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte fallback")
    ordinary = {sp.id_to_piece(i): i for i in pieces if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
    return Vocabulary(ordinary, {p: sp.get_score(i) for p, i in ordinary.items()}, tuple(byte_ids))
