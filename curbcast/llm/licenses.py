"""Find short license notices in documents, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so by the pigeonhole principle any match contains at least
one seed exactly. A single Aho-Corasick pass finds all seeds. Only the few words around each hit are then verified,
using the `regex` library's bounded-error matching.

Texts and notices are normalized to words: A to Z are lowercased, and any non-alphanumeric ASCII character is a delimiter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm.batches import iter_string_bytes
from curbcast.llm.documents import document_id, sanitized_text


class Notice(NamedTuple):
    """A phrase that indicates a license, with the maximum character edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int


# Names of the three most common software licenses.
LICENSE_NAMES = (
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 1),
    Notice("general public license", "gpl", 2),
)

# The license names above, plus the standard wording of other notices.
NOTICES = (
    *LICENSE_NAMES,
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("gnu gpl", "gpl", 0),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("cc by 4 0", "cc-by", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("attribution noncommercial", "cc-by-nc", 2),
    Notice("released into the public domain", "public-domain", 3),
    Notice("all rights reserved", "proprietary", 2),
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def _normalize_text(text: bytes) -> str:
    """Return the normalized words joined by single spaces, with a leading and a trailing space."""
    normalized = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    in_word = normalized != ord(" ")
    return " " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes().decode()


class NoticeFinder:
    """Fuzzy matcher that holds the seed automaton and verification patterns for a set of notices."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = [
            notice._replace(phrase=_normalize_text(notice.phrase.encode()).strip(" "))
            for notice in notices
        ]
        if not notices or not all(
            0 <= notice.max_edits < len(notice.phrase) for notice in self._notices
        ):
            raise ValueError(
                "there must be notices, each with more characters than allowed edits"
            )
        self._patterns = [
            regex.compile(f"(?b)(?:{regex.escape(n.phrase)}){{e<={n.max_edits}}}")
            for n in self._notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_id, (phrase, _, max_edits) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, ()), (notice_id, end)]
                )
        self._seeds.make_automaton()

    def _candidates(self, text: str) -> set[tuple[int, int, int]]:
        """Return (notice_id, start, end) for whole-word spans whose boundaries are within `max_edits` of a seed alignment."""
        alignments = {
            (notice_id, hit_end + 1 - end)
            for hit_end, hits in self._seeds.iter(text)
            for notice_id, end in hits
        }
        spans = set()
        for notice_id, start in alignments:
            phrase, _, max_edits = self._notices[notice_id]
            left_spaces, right_spaces = (
                [
                    i
                    for i in range(
                        max(boundary - max_edits, 0),
                        min(boundary + max_edits + 1, len(text)),
                    )
                    if text[i] == " "
                ]
                for boundary in (start - 1, start + len(phrase))
            )
            spans.update(
                (notice_id, space + 1, end)
                for space in left_spaces
                for end in right_spaces
                if end > space
            )
        return spans

    def _verified(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return sorted (start, end, notice_id, edits), dropping fuzzy matches that overlap a better one for that notice."""
        matches = [
            (sum(match.fuzzy_counts), start, end, notice_id)
            for notice_id, start, end in self._candidates(text)
            if (match := self._patterns[notice_id].fullmatch(text[start:end]))
        ]
        selected = []
        covered = {
            notice_id: bytearray(len(text))
            for notice_id in {match[-1] for match in matches}
        }
        for edits, start, end, notice_id in sorted(matches):
            if not edits or not any(covered[notice_id][start:end]):
                covered[notice_id][start:end] = b"\x01" * (end - start)
                selected.append((start, end, notice_id, edits))
        return sorted(selected)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matches, in the format described in `find_notices`."""
        normalized, matches = _normalize_text(text), []
        if verified := self._verified(normalized):
            code_points = np.frombuffer(
                text.translate(_NORMALIZATION_TABLE).decode().encode("utf-32-le"),
                np.uint32,
            )
            word_spans = np.flatnonzero(
                np.diff(code_points != ord(" "), prepend=False, append=False)
            ).reshape(-1, 2)
            first_word, prev_start = -1, 0
            for start, end, notice_id, edits in verified:
                first_word = first_word + normalized.count(" ", prev_start, start)
                prev_start = start
                phrase, label, _ = self._notices[notice_id]
                last_word = first_word + normalized.count(" ", start, end)
                matches.append(
                    (
                        label,
                        phrase,
                        edits,
                        first_word,
                        word_spans[first_word, 0],
                        word_spans[last_word, 1],
                    )
                )
        return normalized.count(" ") - 1, matches


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return one row per row of `docs`: `doc_id`, `n_words` in the full text, and `matches` ordered by position.

    Each match spans whole words and holds the notice's `label` and `phrase`, the number of `edits`, the zero-based
    index of its first `word`, and `start` and `end` character offsets in the original text. Every exact occurrence
    is reported. A null or empty text has no words and no matches. Null ids and duplicate rows pass through, and
    other columns are ignored. No shuffle is required.
    """
    finder = NoticeFinder(notices)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_words, matches = zip(*map(finder.scan, iter_string_bytes(batch["text"])))
            yield pa.record_batch(
                [batch["doc_id"], n_words, matches], schema=_RESULT_SCHEMA
            )

    return docs.select(document_id(), sanitized_text()).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
