"""Tests for the corpus pipeline, in which each stage consumes the previous stage's output."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit

import corpus_pipeline
from curbcast.llm import queries
from curbcast.llm.line_dedup import MIN_CHARS, MIN_LINES
from curbcast.sources import scratch
from curbcast.sources.folders import Folder
from curbcast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    preserves_extra_columns,
)
from tests.llm.test_line_dedup import reference_deduplicate_lines
from tests.llm.test_packing import reference_pieces
from tests.llm.test_simhash import reference_groups


@pytest.fixture(autouse=True)
def restore_batch_size(spark):
    yield
    spark.conf.unset(corpus_pipeline._BATCH_SETTING)


def test_preserves_configured_arrow_batch_size(spark):
    corpus_pipeline._set_arrow_batch_size(spark)
    assert (
        spark.conf.get(corpus_pipeline._BATCH_SETTING) == corpus_pipeline._BATCH_BYTES
    )
    spark.conf.set(corpus_pipeline._BATCH_SETTING, "9m")
    corpus_pipeline._set_arrow_batch_size(spark)
    assert spark.conf.get(corpus_pipeline._BATCH_SETTING) == "9m"


def test_pipeline_matches_reference_implementation(spark, corpus, texts, token_ids):
    high_quality = {
        row.doc_id: texts[row.doc_id]
        for row in queries.score_quality(spark, corpus).collect()
        if row.predicted
    }
    cleaned = {
        doc_id: text
        for doc_id, (text, _) in reference_deduplicate_lines(
            high_quality, MIN_LINES, MIN_CHARS
        ).items()
        if text.strip()
    }
    deduplicated = [
        (doc_id, cleaned[doc_id])
        for doc_id, _, canonical_id in reference_groups(list(cleaned.items()))
        if doc_id == canonical_id
    ]
    assert (
        len(texts)
        > len(high_quality)
        > len(cleaned)
        >= len(deduplicated)
        > len(texts) / 2
    )
    packed = collect_multiset(
        corpus_pipeline.run(spark, corpus), "doc_id", "piece", "start", "length", "ids"
    )
    assert packed == Counter(reference_pieces(deduplicated, token_ids, 1024))
    assert spark.conf.get(corpus_pipeline._BATCH_SETTING, None) is None


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (40, "ONE"), (41, "a\nb\nc\nd\na\nb\nc")]],
    ids=["empty", "odd"],
)
def test_stages_preserve_input_columns(spark, tokenizer_folder, tmp_path, rows):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    input_df = docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
    output_rows = docs.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        rows and [1, 4, 5, 6, 6, None, -7, 2**62, 41]
    )
    assert preserves_extra_columns(output_rows) and all(
        row.text is None or row.n_chars == len(row.text) for row in output_rows
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_multiset(pieces.filter("piece = 0"), "doc_id") == collect_multiset(
        docs, "doc_id"
    )


def use_stub_stages(monkeypatch, on_start) -> None:
    """Replace the pipeline stages with stubs `a` to `d`, each of which appends its name to every text."""

    def make_stage(name: str):
        def append_name(spark, docs, _):
            on_start(name)
            tagged_docs = docs.withColumn("text", concat("text", lit(name)))
            return materialize(tagged_docs, "result") if name == "d" else tagged_docs

        return name, append_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcd")))


@pytest.fixture
def tiny_corpus(spark, tmp_path) -> str:
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, [(1, "x")]).withColumn("part", lit("own")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_deletes_stage_input_after_writing_output(
    spark, tiny_corpus, tmp_path, monkeypatch
):
    def list_scratch_tables() -> list[str]:
        return sorted(
            path.name.split("-")[1]
            for path in tmp_path.glob("curbcast-*")
            if any(path.iterdir())
        )

    tables_at_start = []
    monkeypatch.setattr(
        scratch, "_scratch_root", lambda session: Folder(session, str(tmp_path))
    )
    use_stub_stages(
        monkeypatch, lambda _: tables_at_start.append(list_scratch_tables())
    )
    assert corpus_pipeline.run(spark, tiny_corpus).first().text == "xabcd"
    assert [*tables_at_start, list_scratch_tables()] == [
        [],
        ["a"],
        ["b"],
        ["c"],
        ["result"],
    ]


def test_interrupted_job_resumes_unless_input_changed(
    spark, tiny_corpus, new_store, monkeypatch
):
    started, checkpoint_store = [], new_store()

    def interrupt_once(name: str) -> None:
        started.append(name)
        if started == ["a", "b", "c"]:
            raise InterruptedError

    use_stub_stages(monkeypatch, interrupt_once)
    with pytest.raises(InterruptedError):
        corpus_pipeline.resume(spark, tiny_corpus, checkpoint_store)
    (row,) = corpus_pipeline.resume(spark, tiny_corpus, checkpoint_store).collect()
    assert (row.text, row.part, "".join(started)) == (
        "xabcd",
        "own",
        "abccd",
    ) and preserves_extra_columns([row])
    for table in ("labels", "documents"):
        queries.read_table(spark, tiny_corpus, table).write.parquet(
            queries.table_path(tiny_corpus, table), "append"
        )
        started[:] = [table]
        result = corpus_pipeline.resume(spark, tiny_corpus, checkpoint_store)
        assert started == [table, *"abcd"]
    assert collect_multiset(result, "text") == {("xabcd",): 2}


@pytest.mark.parametrize("resumable", [False, True])
def test_cli_writes_complete_sequences(spark, token_ids, tmp_path, resumable):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(
        spark, [(1, "One two"), (2, "ONE TWO"), (3, "Three")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    work_args = [f"--work={tmp_path}/work"] if resumable else []
    corpus_pipeline.main(
        [f"--tables={tmp_path}", f"--out={tmp_path}/sequences", *work_args]
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sequence.doc_ids == [1, 3]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids("One two"),
        2,
        *token_ids("Three"),
        2,
    ]
