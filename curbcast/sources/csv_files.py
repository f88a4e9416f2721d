"""Read source CSV files into typed DataFrames using an external schema descriptor.

Headers vary between deliveries, so they are skipped and cells map to the schema by position. Lines are split by
`split_cells` because Spark's parser only recognizes quotes at the start of a cell and fails on very wide lines.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    url_decode,
    when,
)

from curbcast.functions.parsing import prevent_inlining, parse_iso_time, parse_number
from curbcast.sources.folders import Folder, fingerprint_files
from curbcast.sources.inputs import MAX_BATCH_BYTES

SUFFIX = ".csv"

# Lines never contain a carriage return, so Spark's CSV source returns them whole, skipping headers and blank lines.
_WHOLE_LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": ""}
# Matches a comma and captures everything up to the next unquoted comma.
_CELL_PATTERN = ',((?:[^,"]++|"[^"]*+"?)*+)'
_FILE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{SUFFIX}"}
_PARSERS = {
    "float": lambda column: parse_number(column, "float"),
    "timestamp": parse_iso_time,
}


def _unquote(cell: Column) -> Column:
    inner_text = substring(cell, 2, length(cell) - 2)
    return when(cell.like('"%"'), replace(inner_text, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_cells(line: Column) -> Column:
    """Split a line into an array of cells on unquoted commas. An unclosed quote extends to the end of the line.

    Enclosing quotes are stripped and doubled quotes inside them are unescaped. This uses a single `transform`, only
    on lines with quotes, because per-column expressions make the generated code too large for the JVM to compile.
    """
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN)), _unquote
    )
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def find_search_roots(spark: SparkSession, folder: str) -> list[str]:
    """Return the glob-escaped root paths Spark needs to discover every CSV file under `folder`.

    Spark treats names starting with `_` or `.` as hidden. It reads a hidden folder if given its path explicitly,
    but never reads a hidden file, so a hidden CSV file raises `ValueError`.
    """
    hidden_folders, hidden_files = Folder(spark, folder).hidden_entries()
    if unreadable_files := [path for path in hidden_files if path.endswith(SUFFIX)]:
        raise ValueError(
            f"Spark can't read files whose names start with _ or .; rename {', '.join(unreadable_files)}"
        )
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in (folder, *hidden_folders)
    ]


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to `folder`, which must contain the file."""
    root = Folder(spark, folder).uri_path().rstrip("/") + "/"
    absolute_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    relative_path = substr(absolute_path, lit(len(root) + 1))
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class CsvSchema:
    """The ordered column names and types of a CSV file. Unnamed columns are allowed but skipped."""

    names: tuple[str, ...]
    types: tuple[str, ...]

    @classmethod
    def parse(cls, descriptor: str) -> CsvSchema:
        """Parse a two-line CSV descriptor: column names, then types (`string`, `float` or `timestamp`)."""
        lines = [tuple(cells) for cells in csv.reader(descriptor.splitlines()) if cells]
        if len(lines) != 2 or len(lines[0]) != len(lines[1]):
            raise ValueError(
                "a schema descriptor needs one line of names and one line with as many types"
            )
        unknown_types = set(lines[1]) - {"string", *_PARSERS}
        if unknown_types:
            raise ValueError(
                f"unknown types in the schema descriptor: {sorted(unknown_types)}"
            )
        return cls(*lines)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> CsvSchema:
        """Load the schema from a descriptor file."""
        return cls.parse(spark.read.text(path, wholetext=True).first().value)

    @classmethod
    def from_table(cls, descriptors_df: DataFrame, folder: str) -> CsvSchema:
        """Load a folder's schema from a descriptor table with `folder` and `schema_text` columns."""
        row = descriptors_df.filter(col("folder") == folder).first()
        if row is None:
            raise LookupError(f"no schema descriptor for folder {folder}")
        return cls.parse(row.schema_text)

    @property
    def columns(self) -> list[str]:
        """The non-empty column names."""
        return [name for name in self.names if name]

    def cell_texts(self, cells_col: str) -> list[str]:
        """Return aliased SQL expressions that extract each named column as a string from a `split_cells` array.

        Missing cells and empty `string` cells are null. Empty cells of other types become null when parsed.
        """

        def build_cell_expr(index: int) -> str:
            cell = f"get({cells_col}, {index})"
            return cell if self.types[index] in _PARSERS else f"nullif({cell}, '')"

        return [
            f"{build_cell_expr(index)} AS `{name}`"
            for index, name in enumerate(self.names)
            if name
        ]

    def typed_cells(self, prefix: str = "") -> dict[str, Column]:
        """Return expressions that parse each non-string column from the raw text in `prefix` + its name."""
        fields = zip(self.names, self.types)
        return {
            name: _PARSERS[dtype](f"{prefix}`{name}`")
            for name, dtype in fields
            if name and dtype in _PARSERS
        }


@dataclass(frozen=True)
class CsvFolder:
    """Reads a single `.csv` file or a folder of them recursively. Rows include a `file_path` relative to `path`."""

    spark: SparkSession
    path: str
    schema: CsvSchema

    def read(self) -> DataFrame:
        """Read all files into a typed DataFrame."""
        return self._load(self.spark.read, self.roots())

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream typed rows from existing and new files. Files must arrive atomically, on non-hidden paths."""
        root, *hidden_folders = self.roots()
        if hidden_folders:
            raise ValueError(
                f"a stream can't follow folders whose names start with _ or .: {', '.join(hidden_folders)}"
            )
        return self._load(
            self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes), root
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that detects schema changes and added, removed or rewritten files. Opens no files."""
        return f"{fingerprint_files(self.spark, self.roots(), SUFFIX)}:{self.schema}"

    def roots(self) -> list[str]:
        """Return the root paths for file discovery. See `find_search_roots`."""
        return find_search_roots(self.spark, self.path)

    def file_path(self) -> Column:
        """Return each row's source file path relative to the folder."""
        return relative_file_path(self.spark, self.path)

    def _load(self, reader, roots: str | list[str]) -> DataFrame:
        lines_df = (
            reader.schema("line string")
            .options(**_WHOLE_LINE_OPTIONS, **_FILE_LOOKUP_OPTIONS)
            .csv(roots)
        )
        cells_df = lines_df.select(self.file_path().alias("file_path"), "line").select(
            "file_path", prevent_inlining(split_cells(col("line"))).alias("cells")
        )
        return cells_df.selectExpr(
            "file_path", *self.schema.cell_texts("cells")
        ).withColumns(self.schema.typed_cells())
