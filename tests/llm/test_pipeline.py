"""End-to-end corpus pipeline tests on synthetic documents, with one test case per stage."""

import corpus_pipeline
from riskloom.llm.stages import run_stages
from riskloom.storage import create_small_df
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int"
)


def write_corpus(spark, data_dir, texts, toxic_ids):
    docs = [(n, text, None, "web", text and len(text) or None, 7) for n, text in texts]
    labels = [
        (n, 1, int(n in toxic_ids)) for n, _ in texts if n is not None and n < 100
    ]
    create_small_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    schema = "doc_id bigint, quality int, toxic int"
    create_small_df(spark, labels, schema).write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    toxic_ids = {*range(0, 100, 5), 100}
    texts = {
        n: generate_text(n, 150, 300) + " blargle" * (n in toxic_ids)
        for n in range(101)
    }
    texts |= {
        101: texts[1].upper(),
        102: texts[2] + " and more",
        103: f"before {texts[3][:300]}|after",
        104: None,
        105: generate_text(105, 50_000),
        None: generate_text(106, 50),
    }
    write_corpus(spark, tmp_path, [*texts.items(), (4, texts[4])], toxic_ids)
    sequences_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    remaining_ids = set(texts)
    for stage_number, dropped_ids in enumerate([toxic_ids, {1}, {102}, set()], start=1):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_number}-*")
        remaining_ids -= dropped_ids
        assert stage_df.dtypes == create_small_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    assert stage_df.count() == len(remaining_ids)
    changed_rows = [row for row in stage_df.collect() if row.text != texts[row.doc_id]]
    assert changed_rows == [(103, "before |after", None, "web", 13, 7)]
    assert {row.doc_id for row in sequences_df.collect()} == remaining_ids

    stub_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    resumed_df = run_stages(spark, str(tmp_path), stub_stages, f"{tmp_path}/out")
    assert resumed_df.count() == sequences_df.count()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
