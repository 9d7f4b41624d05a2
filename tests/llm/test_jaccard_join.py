import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import components, jaccard_join, queries
from rosterlake.llm.arrays import TextBatch
from rosterlake.llm.components import connected_components
from rosterlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from rosterlake.llm.parity_sketch import Similarity, folded_sketches, hamming_distances
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    random_words,
    random_sentence,
    with_conflicting_columns,
)

STRICT_SIMILARITY = Similarity(4, Fraction(85, 100))


def shingles(text, length):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_links(shingle_sets, threshold):
    return {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts():
    """Generate near duplicates around the similarity threshold and across size bands.

    Also includes transitive chains and texts that share a passage.
    """
    rng, texts = random.Random(5), []
    for seed, length in enumerate([1, 3, 9, 20, 34, 66, 70, 130, 260]):
        for _ in range(25):
            words = random_words(seed, length)[
                : length - rng.randrange(length // 7 + 1)
            ]
            for _ in range(rng.randrange(length // 40 + 2)):
                words[rng.randrange(len(words))] = f"X{rng.randrange(3)}"
            texts.append(rng.choice(" \n\t").join(words))
    texts += [
        " ".join(random_words(77, 400)[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [
        f"{random_sentence(88, 100)} {random_sentence(200 + n, n)}"
        for n in range(1, 40)
    ]
    texts += ["A b", "a  B", "É", "é", "la " * 50, "la " * 9]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 150), min_size=1), st.sets(st.integers(0, 150), max_size=12)
)
def test_sketch_distance_is_bounded_by_symmetric_difference(base_set, symmetric_diff):
    texts = [
        " ".join(map(str, tokens)).encode()
        for tokens in (base_set, base_set ^ symmetric_diff)
    ]
    similarity = Similarity(1)
    hashes, offsets = similarity.shingle_sets(
        TextBatch.of(pa.record_batch({"text": texts}))
    )
    sketches = folded_sketches(hashes, offsets)
    assert hamming_distances(sketches[0], sketches[1:])[0] <= len(symmetric_diff)
    set_indices, bands, keys = similarity.segments(hashes, offsets)
    for shared_band in set(bands[set_indices == 0]) & set(bands[set_indices == 1]):
        left_keys, right_keys = (
            keys[(set_indices == i) & (bands == shared_band)] for i in (0, 1)
        )
        assert (left_keys != right_keys).sum() <= len(symmetric_diff)


@pytest.mark.parametrize(
    "similarity, small_tiles", [(STRICT_SIMILARITY, False), (Similarity(), True)]
)
def test_components_match_brute_force(
    spark, request, monkeypatch, similarity, small_tiles
):
    if small_tiles:
        request.getfixturevalue("beyond_broadcasts")
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    texts = make_near_duplicate_texts()
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = reference_connected_components(
        range(len(sets)), brute_force_links(sets, similarity.threshold)
    )
    result = similarity_components(documents(spark, texts), similarity)
    assert collect_by_id(result, "n_shingles", "component_id") == {
        doc_id: (len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    }


def test_each_similar_pair_of_distinct_sets_is_reported_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    texts = make_near_duplicate_texts()
    sets = [shingles(text, 4) for text in texts]
    representatives = [sets.index(shingle_set) for shingle_set in sets]
    edges = brute_force_links(sets, STRICT_SIMILARITY.threshold)
    result = find_similar_pairs(documents(spark, texts), STRICT_SIMILARITY)
    assert collect_by_id(result.members, "representative") == dict(
        enumerate(representatives)
    )
    assert sorted(map(tuple, result.pairs.collect())) == [
        (a, b, jaccard)
        for (a, b), jaccard in edges.items()
        if representatives[a] == a and representatives[b] == b
    ]


def test_handles_edge_cases(spark):
    long_text = random_sentence(1, 200_000, vocabulary=10**6)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "twice"), (4, "twice"), (None, "twice")]
    rows += [(-5, long_text), (6, long_text + " more")]
    at_threshold = [(7, random_sentence(2, 24)), (8, random_sentence(2, 20))]
    below_threshold = [(9, random_sentence(3, 23)), (10, random_sentence(3, 19))]
    docs = with_conflicting_columns(
        documents(spark, rows + at_threshold + below_threshold)
    )
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, collect_ids(deduped_df)) == (
        docs.columns,
        [-5, -1, 1, 2, 3, 4, 4, 7, 9, 10],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    result = similarity_components(documents(spark, texts))
    assert collect_by_id(result, "n_shingles", "component_id") == {
        i: (0, i) for i in range(len(texts))
    }


def test_connected_components_avoids_single_partition_plans(spark, monkeypatch):
    plans, materialize = [], components.materialize

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    edges = spark.createDataFrame(
        [(3, 2), (2, 1), (1, 2), (7, 7)], "doc_id long, other_id long"
    )
    assert collect_by_id(connected_components(edges), "component_id") == {
        1: 1,
        2: 1,
        3: 1,
        7: 7,
    }
    assert not any("Coalesce 1" in plan or "SinglePartition" in plan for plan in plans)
    assert collect_by_id(connected_components(edges.limit(0)), "component_id") == {}


def test_chain_and_star_components_are_labelled_with_min_id(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (-1, 1000),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    assert collect_by_id(result, "component_id") == reference_connected_components(
        set(sum(edges, ())), edges
    )


def test_query_matches_reference_sql(spark, sample_dir, plain_rows):
    actual = sorted(
        map(tuple, queries.near_duplicate_components(spark, sample_dir).collect())
    )
    assert actual == plain_rows("near_duplicate_components")
