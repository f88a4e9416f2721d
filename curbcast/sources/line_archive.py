"""Convert text files to and from an archive table with one row per line (`file_path`, `line_no`, `line_text`).

A file is normally restored to its original path. There are two exceptions, both marked with `~` and both
reversed when `RestoredFolder` reports a row's path:

* A very long file is split into additional chunks, `<folder>/~<n>~/<name>`, so that it can be written
  in parallel. Each chunk starts with a header line.
* Names that are unsafe, or that Spark would skip as hidden, are escaped, and overlong ones are split
  across subfolders. No path resolves outside the target folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    url_decode,
    when,
)

from curbcast.sources.csv_files import (
    CsvFolder,
    CsvSchema,
    relative_file_path,
    find_search_roots,
)
from curbcast.sources.folders import Folder
from curbcast.sources.scratch import materialize_lookup, materialize

LINES_PER_CHUNK = 500_000

_STAGING_DIR = "_staging"

# File systems limit names to 255 bytes. The last few characters are never split, to preserve the extension.
_OVERLONG_NAME_PATTERN = "[^/]{200}(?=[^/]{16})"

# Spark treats a file's first non-blank line as its header, so a header must not be blank.
_EMPTY_HEADER = ","


def archive_lines(spark: SparkSession, root: str, folder_name: str) -> DataFrame:
    """Read the lines of every file in the top-level folder `folder_name`, with paths relative to `root`.

    Large files are read in splits. Rows get consecutive IDs within a split, and the row counts of a file's
    earlier splits convert these to line numbers, so the text is never shuffled.
    """
    folder = f"{root}/{folder_name}"
    lines = materialize(
        spark.read.text(
            find_search_roots(spark, folder), recursiveFileLookup=True
        ).select(
            concat(lit(f"{folder_name}/"), relative_file_path(spark, folder)).alias(
                "file_path"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_path").orderBy("split"))
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("size"), F.max("id").alias("last_id"))
        .select("file_path", "split", (last_line_no - col("last_id")).alias("shift"))
    )
    lines_with_offsets = lines.join(
        materialize_lookup(split_offsets, "splits"), ["file_path", "split"]
    )
    return lines_with_offsets.selectExpr(
        "file_path", "id + shift AS line_no", "line_text"
    )


def _safe_path() -> Column:
    encoded_path = expr(
        "replace(replace(url_encode(file_path), '%2F', '/'), '*', '%2A')"
    )
    escaped_path = regexp_replace(
        regexp_replace(encoded_path, _OVERLONG_NAME_PATTERN, "$0~~/"),
        r"(?<![^/])(?=[_./]|\z)",
        "~",
    )
    chunk_path = regexp_replace(
        escaped_path, lit(r"[^/]+\z"), format_string("~%d~/$0", "piece")
    )
    return when(col("piece") == 0, escaped_path).otherwise(chunk_path)


def _move_into_place(files: DataFrame, target: str) -> None:
    """Move the file for each `staged` hash to its `path`. Idempotent: a retried task skips files already moved."""
    uri = Folder(files.sparkSession, target).uri().replace("s3a://", "s3://", 1)

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                destination = f"{root}/{file['path']}"
                fs.create_dir(destination.rpartition("/")[0])
                for entry in fs.get_file_info(
                    FileSelector(f"{root}/{_STAGING_DIR}/staged={file['staged']}")
                ):
                    if entry.base_name.startswith("part-"):
                        fs.move(entry.path, destination)
            yield batch

    files.mapInArrow(move_files, files.schema).write.format("noop").mode(
        "append"
    ).save()


def restore_files(
    lines: DataFrame, target: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write the archive's files under the new folder `target`.

    Spark doesn't support custom output file names, so each file is staged under a hash of its path and then
    moved into place by the executors. The line data never leaves the JVM.
    """
    chunked_lines = lines.selectExpr(
        "file_path",
        f"(line_no - 1) div {lines_per_chunk} AS piece",
        "line_no",
        rf"if(line_no = 1 AND line_text NOT RLIKE '[^\\x00- ]', '{_EMPTY_HEADER}', line_text) AS line_text",
    )
    extra_chunks = (
        chunked_lines.filter(col("line_no") > lines_per_chunk)
        .select("file_path", "piece")
        .distinct()
    )
    headers = extra_chunks.withColumns(
        {"line_no": lit(1), "line_text": lit(_EMPTY_HEADER)}
    )
    staging_key = md5(concat_ws("/", "piece", "file_path")).alias("staged")
    (
        chunked_lines.unionByName(headers)
        .select(staging_key, "line_no", "line_text")
        .repartition("staged")
        .sortWithinPartitions("staged", "line_no")
        .drop("line_no")
        .write.partitionBy("staged")
        .option("maxRecordsPerFile", 0)
        .text(f"{target}/{_STAGING_DIR}", compression="none")
    )
    chunks = chunked_lines.select("file_path", "piece").distinct()
    _move_into_place(chunks.select(staging_key, _safe_path().alias("path")), target)


@dataclass(frozen=True)
class RestoredFolder(CsvFolder):
    """The top-level folder `name` of a restored archive. Rows keep their original archived `file_path`."""

    name: str

    def roots(self) -> list[str]:
        """Return only the folder itself, since restored names are never hidden."""
        return [self.path]

    def file_path(self) -> Column:
        """Return the original archived path of each row's file."""
        encoded_path = regexp_replace(super().file_path(), r"~\d*~/|~", "")
        return concat(lit(f"{self.name}/"), url_decode(encoded_path))


def restore_csv_folder(
    lines: DataFrame, folder_name: str, schema: CsvSchema, target: str
) -> RestoredFolder:
    """Restore an archive's top-level folder `folder_name` under the new folder `target`, and return a reader for it."""
    restore_files(lines.filter(col("file_path").startswith(f"{folder_name}/")), target)
    Folder(lines.sparkSession, target).create_subfolder(folder_name)
    return RestoredFolder(
        lines.sparkSession, f"{target}/{folder_name}", schema, folder_name
    )
