"""Encode and decode documents with a SentencePiece vocabulary, using unigram Viterbi segmentation.

Each text is encoded as the sequence of pieces with the highest total log score. Pieces are stored in a double-array
trie, and out-of-vocabulary characters fall back to their UTF-8 bytes. Texts are not normalised, and a literal
whitespace marker in the input is encoded as bytes, so decoding restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from curbcast.llm.batches import (
    RaggedArray,
    encode_by_word,
    lengths_to_offsets,
    slice_text_batches,
)
from curbcast.llm.documents import document_id, sanitized_text
from curbcast.llm.double_array import NO_KEY, ROOT, DoubleArrayTrie
from curbcast.llm.vocabularies import SENTENCEPIECE_FILE, vocabulary_path

# The character that SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

# Scores are summed as integer millionths, so ties are exact. Ties go to the longer piece.
_SCORE_UNIT = 1e-6
_FALLBACK_PENALTY = 10.0
_NO_PATH = -(2**62)

# Words of up to this many bytes use the vectorised search.
_LOCKSTEP_BYTES = 96
_SLICE_BYTES = 8 * 1024**2


class UnigramModel:
    """A unigram tokenizer. `pieces` maps each piece to (id, log score); `byte_ids` holds the 256 byte-fallback ids."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        ids = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, (piece_id, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie.build(ids)
        self._byte_ids = np.array(byte_ids, np.int32)

        # A sentinel entry after the last id represents every id that isn't a piece, including the trie's NO_KEY.
        id_to_bytes = {piece_id: piece for piece, piece_id in ids.items()} | {
            n: bytes([b]) for b, n in enumerate(byte_ids)
        }
        self._surfaces = RaggedArray.from_binary(
            pa.array(
                [
                    id_to_bytes.get(piece_id, b"")
                    for piece_id in range(max(id_to_bytes) + 2)
                ]
            )
        )
        self._lengths = np.diff(self._surfaces.offsets)
        self._scores = np.full(len(self._lengths), _NO_PATH)
        for piece_id, score in pieces.values():
            self._scores[piece_id] = round(score / _SCORE_UNIT)
        fallback_score = (
            min((score for _, score in pieces.values()), default=0) - _FALLBACK_PENALTY
        )
        is_continuation_byte = np.arange(256) >> 6 == 0b10
        self._scores[self._byte_ids] = np.where(
            is_continuation_byte, 0, round(fallback_score / _SCORE_UNIT)
        )

        # If a byte pair occurs in no piece, texts can safely be split into words between those two bytes.
        self._never_joined = np.ones(256 * 256, np.bool_)
        self._never_joined[
            [
                left << 8 | right
                for piece in ids
                for left, right in zip(piece, piece[1:])
            ]
        ] = False

    @classmethod
    def from_file(cls, path: str | None = None) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model with byte fallback.

        BPE models store integer merge ranks instead of log scores. Zipf's law converts these to log probabilities.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or vocabulary_path(SENTENCEPIECE_FILE)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no pieces for byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            {
                model.id_to_piece(piece_id): (piece_id, score)
                for piece_id, score in zip(ids, scores)
            },
            byte_ids,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids. As in SentencePiece, a space is prepended to non-empty texts."""
        data, offsets = RaggedArray.from_binary(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        is_boundary = np.ones(len(data), np.bool_)
        is_boundary[1:] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return encode_by_word(
            RaggedArray(data, offsets + lengths_to_offsets(is_non_empty)),
            is_boundary,
            self._best_paths,
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        sentinel_id = len(self._lengths) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < sentinel_id), ids.values, sentinel_id
        )
        texts = (
            self._surfaces.take(lookup_ids).merge(ids.offsets).to_binary().to_pylist()
        )
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )

    def count_byte_pieces(self, ids: RaggedArray) -> np.ndarray:
        """Count the byte-fallback ids in each row."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(np.isin(ids.values, self._byte_ids)), ids.offsets
            )
        )

    def _best_paths(self, words: RaggedArray) -> RaggedArray:
        data = words.values
        starts = words.offsets[:-1].astype(np.intp)
        ends = words.offsets[1:].astype(np.intp)
        # Per byte: the first piece of the best path to the end of the word, and whether a selected piece starts there.
        best_ids = self._byte_ids[data]
        on_path = np.zeros(len(data), np.bool_)
        is_short = ends - starts <= _LOCKSTEP_BYTES
        self._search_together(data, starts[is_short], ends[is_short], best_ids, on_path)
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._search_alone(
                data[start:end].tobytes(),
                best_ids[start:end].data,
                on_path[start:end].data,
            )
        piece_starts = np.flatnonzero(on_path)
        return RaggedArray(
            best_ids[piece_starts], np.searchsorted(piece_starts, words.offsets)
        )

    def _search_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        best_ids: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        best_scores = np.zeros(len(data), np.int64)
        lengths = ends - starts
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            pos = ends[lengths >= suffix_length] - suffix_length
            best_scores[pos] = self._scores[best_ids[pos]] + (
                best_scores[pos + 1] if suffix_length > 1 else 0
            )
            nodes = np.full(len(pos), ROOT)
            for length in range(1, suffix_length + 1):
                active, nodes = self._trie.step(nodes, data[pos + (length - 1)])
                if not len(active):
                    break
                pos = pos[active]
                piece_ids = self._trie.value[nodes]
                total = self._scores[piece_ids] + (
                    best_scores[pos + length] if length < suffix_length else 0
                )
                to_update = np.flatnonzero(
                    (piece_ids != NO_KEY) & (total >= best_scores[pos])
                )
                best_scores[pos[to_update]], best_ids[pos[to_update]] = (
                    total[to_update],
                    piece_ids[to_update],
                )
        while len(starts):
            on_path[starts] = True
            starts = starts + self._lengths[best_ids[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]

    def _search_alone(
        self, word: bytes, best_ids: memoryview, on_path: memoryview
    ) -> None:
        best_scores = np.zeros(len(word) + 1, np.int64).data
        scores = self._scores.data
        lengths = self._lengths.data
        for pos in reversed(range(len(word))):
            best_scores[pos] = scores[best_ids[pos]] + best_scores[pos + 1]
            for end, piece_id in self._trie.prefixes(word, pos):
                if (total := scores[piece_id] + best_scores[end]) >= best_scores[pos]:
                    best_scores[pos], best_ids[pos] = total, piece_id
        pos = 0
        while pos < len(word):
            on_path[pos] = True
            pos += lengths[best_ids[pos]]


def encode_documents(
    docs: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, the token `ids` and the byte-fallback count `n_byte_pieces`.

    With `verify`, a `round_trip` column reports whether the ids decode to the original text. Null and empty texts
    have no ids. Null document ids and duplicate rows pass through, and other columns are ignored. Does not shuffle.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids = model.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids.to_lists(),
                "n_byte_pieces": model.count_byte_pieces(ids),
            }
            if verify:
                columns["round_trip"] = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, ids array<int>, n_byte_pieces long"
        + ", round_trip boolean" * verify
    )
    return docs.select(document_id(), sanitized_text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null, control and unknown ids are skipped.
    """

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return model.decode(
            RaggedArray(
                id_lists.flatten().fill_null(NO_KEY).to_numpy(),
                lengths_to_offsets(lengths),
            )
        )

    return encoded.withColumn("text", decode_pieces("ids"))
