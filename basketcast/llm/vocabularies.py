"""Load pretrained tokenizer files. They are read on the driver and broadcast, so executors need no local copy."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

CONTINUATION_PREFIX = "##"

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORD_START = "\u2581"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {filename}, or set {_TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, filename)


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary, in which continuation pieces are prefixed with `##`.

    Accepts a text file with one piece per line, or a SentencePiece `.model`. In a model, pieces with the
    word-start marker become word-initial and the rest become continuations; a single character may be both.
    """
    if not path.endswith(".model"):
        return [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        raw_piece = model.id_to_piece(piece_id)
        piece = raw_piece.removeprefix(_WORD_START)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
            or _WORD_START in piece
        ):
            continue
        if piece != raw_piece or len(piece) == 1:
            pieces.add(piece)
        if piece == raw_piece:
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces - {""})
