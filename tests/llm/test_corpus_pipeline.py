import pytest

import corpus_pipeline
from rosterlake.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    random_sentence,
    with_conflicting_columns,
)

FOOTER = random_sentence(900, 6, vocabulary=300)
BENCHMARK_TEXT = random_sentence(901, 15, vocabulary=300)
CLEAN_DOCS = {n: random_sentence(n, 200, vocabulary=300) for n in range(90)}
INJECTED_DOCS = {
    100: "BUY!! NOW!! " * 80,
    101: None,
    102: "",
    103: CLEAN_DOCS[50] + " w7",
    104: CLEAN_DOCS[51],
    105: f"{random_sentence(902, 100, vocabulary=300)} {BENCHMARK_TEXT}",
    None: random_sentence(903, 200, vocabulary=300),
}


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx", ["a", "b", None][i % 3])
        for i, (doc_id, text) in enumerate(texts)
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        ),
        "labels": spark.range(40).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_injected_documents(spark, tmp_path):
    rows = [
        (n, f"{text}\n{FOOTER}" if n < 30 else text) for n, text in CLEAN_DOCS.items()
    ]
    docs = write_tables(spark, tmp_path, [*rows, *INJECTED_DOCS.items(), rows[-1]])
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            set(collect_ids(docs)) - set(collect_ids(output_df)),
            output_df,
        )
    assert dropped_ids == {
        "quality": {100, 101, 102},
        "line_dedup": set(),
        "near_duplicates": {103, 104},
        "decontamination": {105},
    }
    remaining = docs.where("doc_id IS NOT NULL").collect()
    assert all(
        row.text == CLEAN_DOCS[row.doc_id] and row.n_chars == len(row.text)
        for row in remaining
    )
    pieces = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    assert sum(len(piece.text.split()) for piece in pieces) == pytest.approx(
        1.5 * 90 * 200, abs=2
    )


def test_removes_cross_source_boilerplate_and_preserves_duplicate_documents(spark):
    bodies = [random_sentence(n, 8) for n in range(1_940)] + [
        f"{BENCHMARK_TEXT}\n{CLEAN_DOCS[0]}"
    ] * 60
    bodies[100:110] = [f"{body}\n{CLEAN_DOCS[1]}" for body in bodies[100:110]]
    rows = [
        (n, f"{body}\n{FOOTER}" if n < 60 else body, "xx", f"source {n % 20}")
        for n, body in enumerate(bodies)
    ]
    stripped = corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), "")
    assert collect_by_id(stripped, "text") == dict(enumerate(bodies))


def test_empty_input_produces_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
