"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from curbcast.llm.documents import WHITE_SPACE, unique_column_name
from curbcast.llm.line_dedup import delete_repeated_runs
from curbcast.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from curbcast.llm.quality import drop_low_quality
from curbcast.llm.queries import train_quality_model, read_table, table_path
from curbcast.llm.simhash import drop_near_duplicates
from curbcast.session import create_session
from curbcast.sources.folders import fingerprint_files
from curbcast.sources.scratch import short_lived_tables
from curbcast.sources.table_set import TableSet

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Arrow buffers and Python workers use off-heap memory. They stay at their peak size across stages while the
    intervening stages fill the heap, so Spark's default 64 MB batches do not fit on small executors.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def _restore_batch_size_on_exit(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as cleanup:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            cleanup.callback(spark.conf.unset, _BATCH_SETTING)
        yield


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop rejected documents. Null text counts as empty."""
    _set_arrow_batch_size(spark)
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified text. All other rows pass through, including null, empty and duplicate ones.
    """
    deleted_column = unique_column_name(docs, "deleted")
    is_modified = size(deleted_column) > 0
    cleaned_df = delete_repeated_runs(docs, deleted_column=deleted_column)
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(
        ~is_modified | col("text").rlike(f"[^{WHITE_SPACE}]")
    ).drop(deleted_column)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id. Null and blank texts form a single group."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids`, checksum and packed position. Null text counts as empty."""
    _set_arrow_batch_size(spark)
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, then restore the session configuration.

    Each stage reads its input from Parquet in shared scratch space. That input is deleted as soon as the stage's
    output is written, so scratch holds at most two copies of the corpus. Packing materializes its own chunks and
    positions, so token ids are written only once.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with _restore_batch_size_on_exit(spark), ExitStack() as scratch_stack:
        for name, stage in cleaning_stages:
            with scratch_stack.pop_all():
                materialize_output = scratch_stack.enter_context(
                    short_lived_tables(spark, name)
                )
                docs = materialize_output(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work: TableSet) -> DataFrame:
    """Like `run`, but checkpoint each cleaning stage's output to a table in `work` named after the stage.

    Stages already checkpointed from the same document and label files are skipped, so an interrupted job resumes
    where it stopped. Changes to stage code are not detected and require a new `work`.
    """
    fingerprint = fingerprint_files(
        spark, [table_path(sf_dir, table) for table in ("documents", "labels")]
    )
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with _restore_batch_size_on_exit(spark):
        for name, stage in cleaning_stages:
            if work.snapshot().notes.get(name) != fingerprint:
                with work.update() as update:
                    update.replace_table(name, stage(spark, docs, sf_dir))
                    update.notes[name] = fingerprint
            docs = work.read(name)
        return packing_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean and pack a folder's documents, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's documents, so that a stopped job can resume",
    )
    args = parser.parse_args(arguments)
    spark = create_session("corpus pipeline")
    tables_dir = args.tables
    packed_df = (
        resume(spark, tables_dir, TableSet(spark, args.work))
        if args.work
        else run(spark, tables_dir)
    )
    assemble_sequences(packed_df).write.parquet(args.out)


if __name__ == "__main__":
    main()
