import math
from collections import Counter, defaultdict

import pytest

from rosterlake.llm import kneser_ney, queries
from rosterlake.llm.kneser_ney import (
    modified_discounts,
    score_documents,
    train_language_model,
)
from rosterlake.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    random_sentence,
    with_conflicting_columns,
)


class ReferenceModel:
    """In-memory reference implementation of the modified Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for level in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[level] = [
                0,
                *modified_discounts(*(counts_of_counts[n] for n in (1, 2, 3, 4))),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + text.encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def surprisal(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


TRUSTED_TEXTS = [random_sentence(n, 150, vocabulary=300) for n in range(40)] + [
    "Grüße, \0 señor!"
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, [*TRUSTED_TEXTS, None, ""]))
    )


def test_computes_discounts_from_counts_of_counts():
    assert modified_discounts(100, 50, 30, 20) == pytest.approx([0.5, 1.1, 5 / 3])
    assert modified_discounts(0, 0, 0, 0) == [0.5, 1.0, 1.5]


@pytest.mark.parametrize("context", [b" w12", b"\xff" * 4, b"zz w", b"????"])
def test_reference_model_probabilities_sum_to_one(context):
    reference_model = ReferenceModel(TRUSTED_TEXTS, 5)
    assert sum(
        reference_model.probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order, shards", [(5, 32), (3, 3), (7, 2)])
def test_sharded_scores_match_reference_model(spark, monkeypatch, order, shards):
    monkeypatch.setattr(kneser_ney, "MIN_SHARDS", shards)
    texts = (
        [random_sentence(100 + n, n, vocabulary=400) for n in range(30)]
        + TRUSTED_TEXTS[-2:]
        + ["日本語"]
    )
    model = train_language_model(documents(spark, TRUSTED_TEXTS), order)
    actual = collect_by_id(score_documents(model, documents(spark, texts)), "surprisal")
    expected = dict(
        enumerate(map(ReferenceModel(TRUSTED_TEXTS, order).surprisal, texts))
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_perplexity_threshold_is_per_language(spark, model, either_join):
    in_domain = [random_sentence(100 + n, 200, vocabulary=300) for n in range(20)]
    out_of_domain = [text.replace("w", "qz") for text in in_domain]
    rows = [(n, text, "known") for n, text in enumerate(in_domain + out_of_domain[:1])]
    rows += [(100 + n, text, None) for n, text in enumerate(out_of_domain)]
    keep_by_id = collect_by_id(evaluate_quality(documents(spark, rows), model), "keep")
    assert [doc_id for doc_id, keep in keep_by_id.items() if not keep] == [20]


# Synthetic spam for the tests.
SPAM_TEXT = "BUY!! NOW!! " * 80
VARIED_TEXTS = [
    random_sentence(200 + n, 400, vocabulary=300 + n % 40) for n in range(200)
]


@pytest.mark.parametrize("copied", [SPAM_TEXT, VARIED_TEXTS[0]], ids=["junk", "clean"])
def test_thresholds_are_unchanged_when_a_third_of_rows_are_duplicates(
    spark, model, copied
):
    rows = [
        (n, text, "rare" if n < 20 else "common")
        for n, text in enumerate([SPAM_TEXT, *VARIED_TEXTS])
    ]
    duplicates = [(1000 + n, copied, "rare") for n in range(101)]
    baseline, with_duplicates = (
        collect_by_id(
            evaluate_quality(documents(spark, input_rows), model),
            "keep",
            "max_perplexity",
        )
        for input_rows in (rows, rows + duplicates)
    )
    assert {n: with_duplicates[n] for n in baseline} == baseline
    assert all(
        with_duplicates[n][0] == (text != SPAM_TEXT) for n, text, _ in rows + duplicates
    )


def test_rejects_spam_even_when_it_is_a_third_of_distinct_texts(spark, tmp_path):
    docs = documents(spark, VARIED_TEXTS + [f"{SPAM_TEXT}{n}" for n in range(100)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(160).selectExpr("id AS doc_id", "1 AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = queries.perplexity_quality(spark, str(tmp_path))
    assert collect_ids(result.where("keep")) == list(range(200))


def test_handles_edge_cases(spark, model):
    text = random_sentence(500, 100, vocabulary=300)
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, "###"), (4, "w1")]
    rows += [(5, random_sentence(501, 400_000, vocabulary=300), "alone")]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs, model)
    assert (filtered_df.columns, collect_ids(filtered_df)) == (
        docs.columns,
        [-1, 3, 3, 4, 5],
    )
    assert evaluate_quality(documents(spark, []), model).count() == 0


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    untrained_model = train_language_model(documents(spark, []))
    scored_rows = evaluate_quality(
        documents(spark, ["any text", "#" * 999]), untrained_model
    ).collect()
    assert [(round(row.perplexity), row.keep) for row in scored_rows] == [
        (256, True)
    ] * 2


def test_separates_high_and_low_quality_held_out_documents(spark, large_sample_dir):
    docs = queries.read_table(spark, large_sample_dir, "documents")
    labels = queries.read_table(spark, large_sample_dir, "labels")
    model = train_language_model(
        docs.join(labels, "doc_id").where("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = (
        evaluate_quality(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1")
    )
    retention_rates = dict(
        held_out.selectExpr("quality", "int(keep)")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
