from collections import Counter, defaultdict

import pytest

from rosterlake.llm import queries
from rosterlake.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    build_mixed_texts,
    count_sampled_tokens,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    has_no_python_udfs,
    random_sentence,
    with_conflicting_columns,
)

WEIGHTS = {"a": 3, "b": 1, "c": 2, None: 1}
ROWS = [
    (
        n,
        random_sentence(n, n % 23).replace(" w1", "\n\tw1"),
        None,
        ["a", "b", "b", "b", "c", None][n % 6],
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = documents(spark, ROWS)
    mix = mix_sources(docs, WEIGHTS, budget=1.2, block_tokens=8)
    return build_mixed_texts(docs, mix).orderBy("slot", "slot_offset").collect()


def test_redistributes_excess_from_capped_sources():
    caps = {"a": 20, "b": 1000, "c": 110, "d": 50}
    assert allocate_capped_targets(200, {"a": 3, "b": 1, "c": 2}, caps) == {
        "a": 20,
        "b": 70,
        "c": 110,
        "d": 0,
    }
    assert allocate_capped_targets(60, {"b": 1, "c": 2}, caps) == {
        "a": 0,
        "b": 20,
        "c": 40,
        "d": 0,
    }
    assert allocate_capped_targets(500, {"a": 1, "d": 1}, caps) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 50,
    }


def test_slots_follow_van_der_corput_sequence(pieces):
    source_by_slot = {piece.slot: piece.source for piece in pieces}
    block_counts = Counter(source_by_slot.values())
    block_sources = [source for source in WEIGHTS for _ in range(block_counts[source])]
    bits = (len(block_sources) - 1).bit_length()
    points = (int(f"{step:0{bits}b}"[::-1], 2) for step in range(2**bits))
    expected = [block_sources[point] for point in points if point < len(block_sources)]
    assert [source_by_slot[slot] for slot in range(len(block_sources))] == expected
    for end in range(0, len(block_sources), 7):
        prefix_counts = Counter(expected[:end])
        assert all(
            abs(prefix_counts[source] - end * block_counts[source] / len(block_sources))
            < 4
            for source in block_counts
        )


def test_blocks_are_full_and_contiguous(pieces):
    tokens_by_slot, last_slot = Counter(), {}
    for piece in pieces:
        assert piece.slot_offset == tokens_by_slot[piece.slot]
        assert len(piece.text.split()) == piece.n_tokens
        tokens_by_slot[piece.slot] += piece.n_tokens
        last_slot[piece.source] = piece.slot
    assert all(
        tokens == 8
        for slot, tokens in tokens_by_slot.items()
        if slot not in last_slot.values()
    )


def test_pieces_reconstruct_documents_and_epochs_are_reshuffled(pieces):
    reconstructed = defaultdict(str)
    doc_order = defaultdict(list)
    for piece in pieces:
        reconstructed[piece.doc_id, piece.epoch] += piece.text
        if piece.first_token == 0:
            doc_order[piece.source, piece.epoch].append(piece.doc_id)
    assert all(
        ROWS[doc_id][1].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert sum(
        text != ROWS[doc_id][1] for (doc_id, _), text in reconstructed.items()
    ) <= len(WEIGHTS)
    assert (
        sorted(doc_order["a", 0]) == sorted(doc_order["a", 1])
        and doc_order["a", 0] != doc_order["a", 1]
    )


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, pieces, beyond_broadcasts
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    result = build_mixed_texts(
        docs, mix_sources(docs, WEIGHTS, budget=1.2, block_tokens=8)
    )
    assert result.orderBy("slot", "slot_offset").collect() == pieces


def test_handles_edge_cases(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " \n", None, "empty"),
        (None, "no id", None, "z"),
    ]
    rows += [(3, "a b c", None, "z")] * 2 + [
        (4, random_sentence(1, 50_000), None, None)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = queries.build_standard_mix(docs)
    assert collect_by_id(
        count_sampled_tokens(mix), "size", "source_size", "target", "taken"
    ) == {
        1: (0, 0, 0, 0),
        2: (0, 0, 0, 0),
        3: (3, 3, 6, 6),
        4: (50_000, 50_000, 74_998.5, 74_998),
    }
    assert [
        row.text for row in build_mixed_texts(docs, mix).where("doc_id = 3").collect()
    ] == ["a b c"] * 2
    empty_df = documents(spark, [])
    assert (
        build_mixed_texts(empty_df, queries.build_standard_mix(empty_df)).count() == 0
    )


def test_query_meets_iteratively_allocated_targets(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    rows = result.collect()
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    capped_sources = set()
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[source] for source in capped_sources
        )
        rate = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        capped_sources |= {
            source for source in sizes if rate * weights[source] > 2 * sizes[source]
        }
    for row in rows:
        assert row.target == pytest.approx(
            min(rate * weights[row.source], 2 * row.source_size)
        )
        assert (
            abs(sampled_tokens[row.source] - row.target) <= 0.5
            and row.taken <= 2 * row.size
        )
    assert capped_sources and has_no_python_udfs(result)
