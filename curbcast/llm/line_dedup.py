"""Remove duplicate runs of lines using winnowing. Implemented entirely with built-in Spark functions.

A run of consecutive lines qualifies if it has at least `min_lines` lines or `min_chars` characters. The shortest
qualifying run starting at each line is a window, and its minimum line hash is a fingerprint (Schleimer et al.,
"Winnowing"). Every qualifying run contains a full window, so its copies are guaranteed to share a fingerprint.

Positions that share a fingerprint are extended in both directions. Extensions are grouped by hash rather than
compared pairwise, so a very common passage costs no more per occurrence than a rare one. Extensions are capped at
`min_lines` lines, because those of adjacent fingerprints overlap and together cover a duplicate of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbcast.llm.documents import (
    WHITE_SPACE,
    document_key,
    unique_column_name,
    sanitized_text,
)
from curbcast.sources.scratch import (
    broadcast_if_small,
    materialize_lookup,
    short_lived_tables,
)

MIN_LINES = 3
# Any passage of more than 50 words exceeds this threshold.
MIN_CHARS = 99


class LineBreaks(NamedTuple):
    """The regex used to split text into lines, and the separator used to rejoin the retained lines."""

    pattern: str
    joiner: str

    def all_lines(self) -> Column:
        """Split the `text` column into an array of lines, including blank ones."""
        return split(sanitized_text(), self.pattern)


LINE_FEEDS = LineBreaks("\n", "\n")
# Treat each sentence and its trailing space as a line. Newlines become blank lines, preserving paragraph breaks.
SENTENCE_ENDS = LineBreaks(r"(?=\n)|(?<=[\n。！？]|[.!?] )", "")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside an array lambda."""
    return transform(array(value), func)[0]


def _hashed_lines(breaks: LineBreaks) -> Column:
    """Return the line number, length and two independent hashes of each trimmed, non-blank line."""
    trimmed = transform(breaks.all_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))
    hashed = transform(
        trimmed,
        lambda line, line_number: struct(
            line_number.alias("number"),
            length(line).alias("chars"),
            xxhash64(line).alias("hash"),
            xxhash64(lit(1), line).alias("check"),
        ),
    )
    return F.filter(hashed, lambda line: line["chars"] > 0)


def _meets_run_threshold(run: Column, min_lines: int, min_chars: int) -> Column:
    lengths = [coalesce(get(run, i)["chars"], lit(0)) for i in range(min_lines - 1)]
    return (F.size(run) >= min_lines) | (sum(lengths, lit(0)) >= min_chars)


def _max_extension_lines(min_lines: int) -> int:
    """Return the extension limit: at least two lines, so blank lines between two duplicate lines are covered."""
    return max(min_lines, 2)


def _winnow_fingerprints(
    docs: DataFrame, min_lines: int, min_chars: int, breaks: LineBreaks
) -> DataFrame:
    """Return one row per fingerprint, with its context lines (`around`) and 1-based position in them (`place`)."""
    context_size = _max_extension_lines(min_lines) - 1

    def winnow(lines: Column) -> Column:
        def min_hash_position(_: Column, offset: Column) -> Column:
            runs = transform(
                sequence(lit(1), lit(min_lines)),
                lambda size: F.slice(lines, offset + 1, size),
            )
            window = get(
                F.filter(
                    runs, lambda run: _meets_run_threshold(run, min_lines, min_chars)
                ),
                0,
            )
            return offset + _bind_once(
                window["hash"], lambda hashes: array_position(hashes, array_min(hashes))
            )

        def with_context(position: Column) -> Column:
            start = greatest(position - context_size, lit(1))
            return struct(
                element_at(lines, position)["hash"].alias("fingerprint"),
                F.slice(lines, start, position + context_size - start + 1).alias(
                    "around"
                ),
                (position - start + 1).alias("place"),
            )

        positions = array_distinct(
            array_compact(transform(lines, min_hash_position)).cast("array<int>")
        )
        return transform(positions, with_context)

    keyed = docs.select(
        document_key().alias("key"),
        _bind_once(_hashed_lines(breaks), winnow).alias("winnowed"),
    )
    # Use inline_outer: with inline, Spark evaluates the array a second time to check whether it is empty.
    return keyed.select("key", inline_outer("winnowed")).filter(
        col("fingerprint").isNotNull()
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Extend each match into qualifying runs and return the 128-bit hash and location of each run.

    A run is skipped as redundant if two overlapping sub-runs qualify: one omitting its first line, one its last.
    """
    extensions = [
        struct(lit(lookback).alias("back"), lit(size).alias("size"))
        for size in range(1, _max_extension_lines(min_lines) + 1)
        for lookback in range(size)
    ]
    run_start = col("place") - col("back")
    run = col("run")
    size = col("size")
    first_line = array_min(run["number"])
    last_line = array_max(run["number"])
    prefix_qualifies, suffix_qualifies = (
        _meets_run_threshold(F.slice(run, start, size - 1), min_lines, min_chars)
        for start in (1, 2)
    )
    is_redundant = (size > 2) & prefix_qualifies & suffix_qualifies
    return (
        matches.select("*", inline(array(*extensions)))
        .filter((run_start >= 1) & (run_start + size <= F.size("around") + 1))
        .select(
            "key", F.slice("around", greatest(run_start, lit(1)), "size").alias("run")
        )
        .filter(_meets_run_threshold(run, min_lines, min_chars) & ~is_redundant)
        .select(
            xxhash64(run["hash"]).alias("hash"),
            xxhash64(run["check"]).alias("check"),
            "key",
            first_line.alias("first_line"),
            last_line.alias("last_line"),
        )
    )


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int, breaks: LineBreaks
) -> DataFrame:
    """Return a materialized lookup from document key to the line `numbers` of runs that duplicate earlier ones."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with short_lived_tables(docs.sparkSession, "winnowing") as store:
        fingerprints = store(_winnow_fingerprints(docs, min_lines, min_chars, breaks))
        shared_fingerprints = store(
            fingerprints.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        matches = fingerprints.join(
            broadcast_if_small(shared_fingerprints), "fingerprint", "left_semi"
        )
        runs = store(_extend_matches(matches, min_lines, min_chars))
        position = struct("key", "first_line")
        originals = runs.groupBy("hash", "check").agg(
            F.min(position).alias("original"), count("*").alias("copies")
        )
        originals = broadcast_if_small(
            store(originals.filter("copies > 1").drop("copies"))
        )
        duplicates = runs.join(originals, ["hash", "check"]).filter(
            position > col("original")
        )
        lines = duplicates.select(
            "key", explode(sequence("first_line", "last_line")).alias("number")
        )
        return materialize_lookup(
            lines.groupBy("key").agg(collect_set("number").alias("numbers")),
            "repeated-lines",
        )


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    deleted_column: str | None = None,
    breaks: LineBreaks = LINE_FEEDS,
) -> DataFrame:
    """Remove qualifying runs of lines that duplicate an earlier run, ordered by `doc_id` and then line number.

    Text is split on newlines, and lines are trimmed for comparison. Blank lines are ignored when matching and are
    removed only inside a deleted run. Duplicates within a document are also removed, and the first occurrence of
    a line is always kept. If `deleted_column` is set, that column lists the 0-based numbers of the deleted lines.

    Pass `SENTENCE_ENDS` as `breaks` to deduplicate sentences instead of lines. This also detects passages embedded
    in a longer line, except for a first or last sentence that merges with the surrounding text.

    All rows and columns are preserved. Text with no deletions, including null text, is unchanged; text with every
    line deleted becomes empty. Null ids sort last. Rows with the same id and text are treated as one document and
    get the same result; different texts with the same id are ordered by hash.
    """
    lookup_column = unique_column_name(docs, "repeated")
    duplicates = _find_repeated_lines(docs, min_lines, min_chars, breaks).select(
        struct("*").alias(lookup_column)
    )
    deleted_indices = col(lookup_column)["numbers"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), deleted_indices
        )
        return array_join(
            transform(retained_indices, lambda i: lines[i]), breaks.joiner
        )

    updates = {
        "text": when(deleted_indices.isNull(), col("text")).otherwise(
            _bind_once(breaks.all_lines(), rebuild_text)
        )
    }
    if deleted_column:
        updates[deleted_column] = coalesce(
            sort_array(deleted_indices), array().cast("array<int>")
        )
    return (
        docs.join(duplicates, document_key() == col(lookup_column)["key"], "left")
        .withColumns(updates)
        .drop(lookup_column)
    )
