"""End-to-end pipeline tests on a corpus with one test case per stage."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowgauge import storage
from flowgauge.llm import plans
from flowgauge.llm.__main__ import main
from tests.llm.corpora import collect_by_doc_id, generate_prose, write_corpus


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_prose(i, 80) for i in range(5)]
    repeated_lines = "\n".join(generate_prose(f"line {i}", 20) for i in range(3))
    long_text = generate_prose("long", 50_000)
    unique_text = generate_prose("own", 60)
    benchmark_item = generate_prose("item", 12)
    texts = [f"{text}\nShare this page" for text in clean_texts]
    texts += [
        repeated_lines,
        f"{unique_text}\n{repeated_lines}",
        long_text,
        repeated_lines,
        f"{long_text} more",
        f"{generate_prose('leak', 60)} {benchmark_item}",
    ]
    texts += [None, "", "too short", "again and " * 50]
    corpus_dir = write_corpus(tmp_path, texts, [benchmark_item])

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    tokenizer = Tokenizer.from_file(plans.tokenizer_file())
    expected = tokenizer.encode_batch(
        [*clean_texts, repeated_lines, unique_text, long_text], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(expected)
    }

    docs_df = plans.read_table(spark, corpus_dir, "documents")
    filtered = collect_by_doc_id(
        corpus_pipeline.filter_by_quality(spark, docs_df, corpus_dir)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in filtered)


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, ["a", "b", "c"], [])
    output_dir = tmp_path / "out[1]"
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                (version_dir,) = (output_dir / "first").iterdir()
                incomplete_dir = (
                    output_dir / "second" / version_dir.name / "attempt-stopped"
                )
                incomplete_dir.mkdir(parents=True)
                write_corpus(incomplete_dir, ["half written"], [])
                raise InterruptedError
            return docs.filter(docs.doc_id != doc_id)

        return stage

    stages = [("first", make_drop_stage(0)), ("second", make_drop_stage(1))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    corpus_pipeline.main([corpus_dir, str(output_dir)])
    assert [
        row.text
        for row in corpus_pipeline.run(spark, corpus_dir, str(output_dir)).collect()
    ] == ["c"]
    assert calls == [0, 1, 1]


def test_stage_output_is_not_reused_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", corpus_pipeline.drop_contaminated)]
    )

    def run_pipeline(texts, benchmark_items):
        corpus_dir = write_corpus(tmp_path, texts, benchmark_items)
        result = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
        return [row["text"] for row in collect_by_doc_id(result)]

    assert run_pipeline(["one", "three"], ["one"]) == ["three"]
    assert run_pipeline(["one", "three", "four"], ["one"]) == ["three", "four"]
    assert run_pipeline(["one", "three", "four"], ["three"]) == ["one", "four"]


def test_completed_stage_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("lines", corpus_pipeline.dedup_lines)]
    )
    corpus_dir = write_corpus(tmp_path, ["a\nb\nc"] * 2, [])
    intermediate_glob = f"{storage.get_shared_root(spark)}/*"
    existing_paths = set(storage.glob(spark, intermediate_glob))
    result = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    assert set(storage.glob(spark, intermediate_glob)) <= existing_paths
    assert [row.doc_id for row in result.collect()] == [0]


def test_cli_writes_output_table(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, ["Released under the MIT License."], [])
    main(["document_licenses", corpus_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().licenses == "MIT"
