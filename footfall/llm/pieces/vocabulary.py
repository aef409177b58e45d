"""Load and validate the vocabulary of a SentencePiece model."""

import os
import re
from dataclasses import dataclass
from typing import Self

import sentencepiece

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their scores, indexed by id.

    Each piece is stored as the text it matches, with literal spaces, which occur only at its start.
    Ids that match no text (control, unknown and byte tokens) map to the empty string.
    """

    pieces: list[str]
    scores: list[float]
    unknown_id: int
    # Token ids for bytes 0 to 255, used as the byte fallback for out-of-vocabulary characters.
    byte_ids: list[int]
    # True if scores are merge priorities (BPE); False if they are additive (unigram).
    merges: bool = True

    @classmethod
    def read(cls, model_file: str | None = None, merges: bool = True) -> Self:
        """Load a model file, defaulting to `$TOKENIZER_DIR/piece_bpe_32k.model`.

        The model must be lossless: it must use byte fallback and leave text unchanged apart from
        adding one leading space. The file is only needed on the driver.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            "" if any(flags) else piece.replace(SPACE_MARK, " ")
            for piece, *flags in zip(
                model.id_to_piece(ids), *(check(ids) for check in special_checks)
            )
        ]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  Ａ\tb "
        if (
            model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or model.unk_id() in byte_ids
            or any(re.search("[^ ] ", piece) for piece in pieces)
        ):
            raise ValueError(
                f"{model_file} is not lossless, or has pieces that span words"
            )
        return cls(pieces, model.get_score(ids), model.unk_id(), byte_ids, merges)
