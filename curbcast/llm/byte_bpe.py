"""Byte-level BPE encoding that produces the same token ids as the `tokenizers` library at a fraction of the cost.

Texts are split at guaranteed pre-token boundaries, and only the distinct words are encoded, using `tiktoken`
with the tokenizer file's vocabulary.
"""

from __future__ import annotations

import json
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from curbcast.llm.batches import RaggedArray, encode_by_word, lengths_to_offsets
from curbcast.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path

# Pre-tokenization pattern for byte-level BPE. Tokens never span pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a vocabulary file. All others map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE_BYTES = bytes((*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)))
_LETTERS = string.ascii_letters.encode()
_CLAUSE_ENDS = b",.;:!?\n"


def _byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))),
        np.bool_,
    )


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file and validate that it is plain byte-level BPE with token ids in merge order."""
    definition = Path(path or vocabulary_path(BYTE_BPE_FILE)).read_text(
        encoding="utf-8"
    )
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", ())
    ]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("end_of_word_suffix")
        )
        and merge_ids == sorted(merge_ids)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class ByteBpeEncoder:
    """Encoder for the output of `read_tokenizer_definition`. Special token literals in a text encode to their ids."""

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._encoding = tiktoken.Encoding(
            "byte-bpe",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._special = set(special_tokens)

        vocab = ranks | {token.encode(): rank for token, rank in special_tokens.items()}
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        # Special tokens are matched before pre-tokenization, so never split inside or immediately before one.
        self._word_openers = _VISIBLE_BYTES.translate(
            None, bytes(token.encode()[0] for token in special_tokens)
        )
        self._clause_ends = _CLAUSE_ENDS.translate(
            None, "".join(special_tokens).encode()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        try:
            return self._encoding.encode_to_numpy(
                text, allowed_special=self._special, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def starts_word(self, text: str, position: int) -> bool:
        """Return whether `position` holds a space followed by a visible character, which always starts a pre-token."""
        pair = text[position : position + 2]
        return (
            len(pair) == 2 and pair[0] == " " and pair.encode()[1] in self._word_openers
        )

    def word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the `starts_word` mask for every byte in a batch of UTF-8 texts."""
        is_start = texts.values == ord(" ")
        is_start[:-1] &= _byte_mask(texts.values[1:], self._word_openers)
        is_start[texts.offsets[texts.offsets > 0] - 1] = False
        return is_start

    def encode_all(self, texts: RaggedArray) -> RaggedArray:
        """Encode a batch of UTF-8 texts as uint32 token ids."""
        split_mask = self.word_starts(texts)
        split_mask[1:] |= _byte_mask(texts.values[:-1], _LETTERS) & _byte_mask(
            texts.values[1:], self._clause_ends
        )
        return encode_by_word(texts, split_mask, self._encode_words)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words, batching each space-prefixed word with the previous one. This does not affect token ids."""
        is_chunk_start = ~self.word_starts(words)[words.offsets[:-1]]
        is_chunk_start[:1] = True
        chunks = (
            words.merge(np.flatnonzero(np.append(is_chunk_start, True)))
            .to_binary()
            .to_pylist()
        )
        ids = np.concatenate(
            [np.empty(0, np.uint32), *(self.encode(chunk.decode()) for chunk in chunks)]
        )
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )
