"""Resolve the paths of pretrained tokenizer files."""

from __future__ import annotations

import os

FOLDER_VARIABLE = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(FOLDER_VARIABLE)
    if not directory:
        raise ValueError(
            f"give the path of a tokenizer, or set {FOLDER_VARIABLE} to the folder that holds {file_name}"
        )
    return os.path.join(directory, file_name)
