import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries, repeated_spans
from rosterlake.llm.deep_shallow import suffix_ranks
from rosterlake.llm.repeated_spans import extract_retained_bytes, remove_repeated_spans
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_sentence,
    with_conflicting_columns,
)


def brute_force_remove_spans(texts, length):
    """Yield the removed spans and retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def make_repeated_span_texts():
    """Build texts with shared substrings, duplicates, periodicity and boundary-length repeats."""
    rng = random.Random(2)
    passage = random_sentence(0, 150).replace("w1", "é")
    texts = []
    for n in range(1, 60):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randrange(150, 500)]
        texts.append(
            random_sentence(n, rng.randrange(60))
            + excerpt
            + random_sentence(100 + n, rng.randrange(60))
        )
    for length in (199, 200, 201):
        block = random_sentence(length + 500, 60)[:length]
        texts += [f"<{block}>", f"({block})"]
    full_text = random_sentence(300, 70)
    texts += [
        full_text[:150],
        full_text[150:300],
        full_text[:300],
        random_sentence(301, 80) * 2,
    ]
    return (
        texts
        + ["a" * 200, "b" * 201, "xyz" * 2000 + "!", "xyz" * 60]
        + [random_sentence(302, 90)] * 9
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"\0" * 30]), max_size=60),
    st.data(),
)
def test_suffix_ranks_match_naive_sort(parts, data):
    depth = data.draw(st.integers(1, 90))
    text = b"".join(parts) + bytes(depth)
    starts = np.arange(len(text) - depth + 1)
    first_bucket_size = data.draw(st.integers(0, len(starts)))
    keys = [(i >= first_bucket_size, text[i : i + depth]) for i in starts]
    bucket_sizes = np.array([first_bucket_size, len(starts) - first_bucket_size])
    ranks = suffix_ranks(np.frombuffer(text, np.uint8), starts, bucket_sizes, depth)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize("length, crowded", [(200, False), (200, True), (7, True)])
def test_span_removal_matches_brute_force(spark, request, monkeypatch, length, crowded):
    if crowded:
        request.getfixturevalue("beyond_broadcasts")
        monkeypatch.setattr(repeated_spans, "MAX_BUCKET_FRAGMENTS", 3)
    texts = make_repeated_span_texts()
    actual = collect_by_id(
        extract_retained_bytes(documents(spark, texts), length), "spans", "kept"
    )
    assert actual == dict(enumerate(brute_force_remove_spans(texts, length)))


def test_handles_edge_case_rows(spark):
    passage = random_sentence(1, 60)
    duplicate_text = random_sentence(2, 60)
    long_text = random_sentence(3, 300_000, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, passage),
    ]
    # The two accented letters differ only in their second byte, so the span ends mid-character.
    rows += [(4, f"{long_text}|{passage}é."), (5, f"{passage}è!")]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in cleaned_df.collect()) == Counter(
        [
            (1, None),
            (2, ""),
            (3, ""),
            (3, ""),
            (None, passage),
            (4, f"{long_text}|."),
            (5, "!"),
        ]
    )


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_empty_or_short_input_is_unchanged(spark, texts):
    assert collect_by_id(
        remove_repeated_spans(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_by_id(queries.read_table(spark, sample_dir, "documents"), "text")
    expected = {}
    for (doc_id, text), (spans, retained) in zip(
        texts.items(), brute_force_remove_spans(texts.values(), 200)
    ):
        size = len(text.encode())
        expected[doc_id] = (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
    result_df = queries.repeated_span_removal(spark, sample_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
