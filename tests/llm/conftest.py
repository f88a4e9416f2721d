"""Fixtures for the sample corpus and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curbcast.llm.vocabularies import BYTE_BPE_FILE, FOLDER_VARIABLE


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the sample corpus folder."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Return the sample texts, keyed by document ID."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    """The folder of tokenizer files."""
    if FOLDER_VARIABLE not in os.environ:
        pytest.skip(f"{FOLDER_VARIABLE} does not name the folder of tokenizer files")
    return Path(os.environ[FOLDER_VARIABLE])


@pytest.fixture(scope="session")
def token_ids(tokenizer_folder):
    """Return a function that encodes a whole text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
