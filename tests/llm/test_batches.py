"""Tests that the Arrow batch size is bounded and does not affect results."""

import pyarrow as pa
import pytest

from rosterlake.llm.arrays import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    iter_chunk_groups,
    limit_arrow_batch_size,
)
from rosterlake.llm.jaccard_join import find_similar_pairs
from tests.llm.corpus import documents, random_sentence


@pytest.mark.parametrize("own_size", [None, "12345"])
def test_sets_batch_size_only_when_not_configured(spark, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set(BATCH_BYTES_SETTING, own_size)
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(BATCH_BYTES_SETTING) == (own_size or str(BATCH_BYTES))


def test_small_batches_are_regrouped_in_order():
    texts = [bytes([i]) * 1_000 for i in range(25)]
    batches = [pa.record_batch({"text": [text]}) for text in texts]
    groups = [
        [text for chunk in chunks for text in chunk.rows["text"].to_pylist()]
        for chunks in iter_chunk_groups(batches, 10_400)
    ]
    assert groups == [texts[:10], texts[10:20], texts[20:]]
    assert list(iter_chunk_groups([], 10_400)) == []


def test_finds_similar_pairs_when_groups_span_multiple_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "500")
    texts = [f"{random_sentence(1, 200)} {suffix}" for suffix in "abc"] + [
        random_sentence(2, 200)
    ]
    pairs = find_similar_pairs(documents(session, texts)).pairs.select(
        "doc_id", "other_id"
    )
    assert sorted(pairs.collect()) == [(0, 1), (0, 2), (1, 2)]
