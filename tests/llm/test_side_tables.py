"""Test that every side-table join strategy matches a plain join and minimizes text shuffling."""

from collections import Counter

import pytest

from rosterlake.llm import side_tables
from rosterlake.llm.side_tables import (
    join_documents,
    semi_join_documents,
    anti_join_documents,
)
from rosterlake.sources.scratch import materialize
from tests.llm.corpus import documents

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
LOOKUP_IDS = [*BOUNDARY_IDS, 0, 5, None]
ROWS = [
    (doc_id, f"text {doc_id}")
    for doc_id in [*BOUNDARY_IDS, -63, 1, 62, 63, 127, 2**40, None, None]
]
# Broadcast thresholds that force each strategy: the lookup IDs take 13 rows, or 7 as a bitmap.
BOUNDS = {"broadcast": 13, "bitmap": 7, "shuffled": 6}


@pytest.fixture
def take_way(without_broadcasts, monkeypatch):
    return lambda strategy: monkeypatch.setattr(
        side_tables, "MAX_BROADCAST_ROWS", BOUNDS[strategy]
    )


@pytest.fixture(scope="module")
def docs(spark):
    conflicting_df = documents(spark, ROWS).withColumnsRenamed(
        {"lang": "word", "source": "bits"}
    )
    return materialize(conflicting_df.coalesce(1), "docs")


@pytest.fixture(scope="module")
def side(spark):
    lookup_df = spark.createDataFrame(
        list(enumerate(LOOKUP_IDS)), "note int, doc_id long"
    )
    return materialize(lookup_df.coalesce(1), "side")


def count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.mark.parametrize("way", BOUNDS)
def test_join_strategy_matches_plain_join(docs, side, take_way, way):
    take_way(way)
    results = {
        "inner": join_documents(docs, side),
        "left": join_documents(docs, side, "left"),
        "left_semi": semi_join_documents(docs, side),
        "left_anti": anti_join_documents(docs, side),
    }
    assert count_shuffles(results["left_anti"]) == (2 if way == "shuffled" else 0)
    for how, result_df in results.items():
        expected_df = docs.join(side, "doc_id", how)
        assert result_df.columns == expected_df.columns
        assert Counter(result_df.collect()) == Counter(expected_df.collect())


def test_non_integer_join_keys_skip_bitmap_encoding(spark, take_way):
    take_way("bitmap")
    string_ids_df = spark.range(20).selectExpr("concat('page-', id) AS doc_id")
    unmatched_df = anti_join_documents(
        string_ids_df, string_ids_df.where("doc_id != 'page-3'")
    )
    assert unmatched_df.collect() == [("page-3",)]


def test_bucketed_documents_are_not_shuffled(spark, docs, side, take_way):
    take_way("shuffled")
    docs.write.bucketBy(8, "doc_id").saveAsTable("texts_in_buckets")
    bucketed_df = spark.table("texts_in_buckets")
    assert count_shuffles(join_documents(bucketed_df, side, "left")) == 1
    assert count_shuffles(anti_join_documents(bucketed_df, side)) == 1


def test_unsupported_join_type_raises(docs, side):
    with pytest.raises(ValueError):
        join_documents(docs, side, "full")
