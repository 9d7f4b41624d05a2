"""Tests for the toxicity classifier. All toxic terms are synthetic."""

import math

import pyarrow as pa
import pytest

from rosterlake.llm import queries
from rosterlake.llm.arrays import TextBatch
from rosterlake.llm.character_ngrams import ngram_presence
from rosterlake.llm.toxicity import labelled_documents, score_toxicity, train_toxicity
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_sentence,
    with_conflicting_columns,
)

EXAMPLES = [
    (
        n,
        random_sentence(n, 40, vocabulary=200) + (" Blörk!" if n % 5 == 0 else ""),
        int(n % 5 == 0),
    )
    for n in range(300)
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(300, "blörk", None), (301, "blörk", 7)]
    return train_toxicity(
        with_conflicting_columns(make_labelled_df(spark, EXAMPLES + invalid_rows))
    )


def test_character_ngrams_respect_word_boundaries():
    texts = ["añb, añb añbc", "", "é", "añbc zz"]
    expected = [
        {
            padded[i : i + length]
            for padded in (f" {word} " for word in text.replace(",", "").split())
            for length in (3, 4, 5, len(padded))
            for i in range(len(padded) - length + 1)
        }
        for text in texts
    ]
    batch = pa.record_batch({"text": [text.encode() for text in texts]})
    row_indices, feature_ids, _ = ngram_presence(TextBatch.of(batch))
    actual = [feature_ids[row_indices == i].tolist() for i in range(len(texts))]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set(actual[0]) & set(actual[3])) == len(expected[0] & expected[3])


def test_labelled_documents_returns_one_row_per_document_and_label(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "b", "c", "d", "e", (None, "f")])
    )
    label_rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (9, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    examples_df = labelled_documents(docs.withColumnRenamed("lang", "toxic"), labels_df)
    assert sorted(examples_df.collect()) == [(0, "a", 1), (1, "b", 0), (1, "b", 1)]


def test_features_are_scaled_by_log_count_ratios(model):
    assert model.ratios[0] == pytest.approx(math.log((61 / 62) / (1 / 242)))


def test_handles_edge_case_rows(spark, model):
    clean_text = random_sentence(999, 200_000, vocabulary=200)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, f"{clean_text} BLÖRK"),
        (None, "blörk"),
        (None, "blörk"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.predicted) for row in scored] == [
        (doc_id, int(i > 2)) for i, (doc_id, _) in enumerate(rows)
    ]
    assert 0 < scored[0].score == scored[1].score < 0.1
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, predicted", [([], 1), ([(None, None, 0), (1, "fine", 0)], 0)]
)
def test_insufficient_labels_give_constant_prediction(spark, rows, predicted):
    scored_df = score_toxicity(
        documents(spark, ["a", None]), train_toxicity(make_labelled_df(spark, rows))
    )
    assert collect_by_id(scored_df, "predicted") == {0: predicted, 1: predicted}


def test_weights_use_deterministic_sample_and_ratios_use_all_rows(spark, model):
    sampled_models = [
        train_toxicity(
            make_labelled_df(spark, rows).repartition(num_partitions),
            max_fitted_rows=100,
        )
        for rows, num_partitions in ((EXAMPLES, 2), (EXAMPLES[::-1], 5))
    ]
    assert (
        sampled_models[0].weights.tolist()
        == sampled_models[1].weights.tolist()
        != model.weights.tolist()
    )
    assert sampled_models[0].ratios.tolist() == model.ratios.tolist()


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    positive_rates = dict(
        held_out_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
