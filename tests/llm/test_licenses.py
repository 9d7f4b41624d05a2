import random
import re

import pytest

from rosterlake.llm import licenses, queries
from rosterlake.llm.license_notices import NOTICES
from rosterlake.llm.licenses import (
    BandingConfig,
    find_license_matches,
    licenses_by_document,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    has_no_python_udfs,
    random_sentence,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(texts, notices):
    template_shingles = [
        (name, shingles(text))
        for name, templates in notices.items()
        for text in templates
    ]
    matches = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for name, template in template_shingles:
            if (containment := len(template & doc_shingles) / len(template)) >= 0.8:
                matches[doc_id, name] = max(containment, matches.get((doc_id, name), 0))
    return matches


def collect_license_matches(spark, texts, notices):
    rows = find_license_matches(documents(spark, texts), notices).collect()
    return {(row.doc_id, row.license): row.containment for row in rows}


@pytest.mark.parametrize("piece", [1, 4, 8])
@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_banding_meets_target_collision_probability(piece, containment):
    banding = BandingConfig.for_piece(piece, containment, 1e-3)
    assert banding.collision_chance >= 0.999
    assert banding.window >= piece + banding.stride - 1


def test_detects_known_notices_at_every_offset_without_false_positives(spark):
    injected_notices = [
        (name, text)
        for name, texts in NOTICES.items()
        for text in texts
        for _ in range(5)
    ]
    texts = [
        f"{random_sentence(i, i % 5)}\n{text.upper()}\n{random_sentence(-i, i % 3)}"
        for i, (_, text) in enumerate(injected_notices)
    ]
    assert collect_license_matches(spark, texts, NOTICES) == {
        (i, name): 1.0 for i, (name, _) in enumerate(injected_notices)
    }


def test_edited_notice_detection_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(licenses, "TEMPLATES_PER_SCAN", 4)
    rng = random.Random(3)
    notices = {
        f"terms-{length}": [random_sentence(length, length)]
        for length in (3, 7, 9, 12, 30, 90)
    }
    texts = []
    for i in range(300):
        length = rng.choice([3, 7, 9, 12, 30, 90])
        words = random_words(length, length)
        for _ in range(rng.randrange(length // 10 + 2)):
            words[rng.randrange(length)] = "edited"
        texts.append(
            " ".join(
                random_words(1000 + i, i % 17) + words + random_words(2000 + i, i % 11)
            )
        )
    expected = brute_force_license_matches(texts, notices)
    assert 100 < len(expected) < 280 and min(expected.values()) == 0.8
    assert collect_license_matches(spark, texts, notices) == expected


def test_handles_edge_cases(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "rights reserved"),
        (None, notice),
        (4, notice),
        (4, notice),
    ]
    rows += [(5, f"{random_sentence(1, 50_000)} {notice} x {notice}")]
    docs = with_conflicting_columns(documents(spark, rows))
    matches = find_license_matches(docs)
    assert collect_by_id(matches, "near_word") == {None: 0, 4: 0, 5: 50_000}
    licenses_by_id = collect_by_id(licenses_by_document(docs, matches), "licenses")
    assert [
        doc_id for doc_id in (1, 2, 3, 4, 5, None) if not licenses_by_id[doc_id]
    ] == [1, 2, 3]
    assert find_license_matches(documents(spark, [])).count() == 0
    assert find_license_matches(docs, {"too short": ["rights reserved"]}).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    expected = brute_force_license_matches([row.text for row in docs], NOTICES)
    result = queries.document_licenses(spark, sample_dir)
    actual = {
        (doc_id, name)
        for doc_id, names in collect_by_id(result, "licenses").items()
        for name in names.split(",")
    }
    assert {pair for pair in actual if pair[1]} == {
        (docs[i].doc_id, name) for i, name in expected
    }
    assert expected and has_no_python_udfs(result)
