import re

from pyspark.sql.functions import split

from rosterlake.llm import queries
from rosterlake.llm.decontamination import (
    measure_contamination,
    decontaminate,
    find_shared_spans,
    winnow,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    random_words,
    random_sentence,
    with_conflicting_columns,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        length = min(10, len(item))
        ngrams = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
        for i in range(len(words) - length + 1 if length else 0):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids)


def test_contamination_matches_brute_force(spark, either_join):
    lengths = [1, 2, 3, 4, 6, 9, 10, 11, 40]
    benchmark = [(length, random_sentence(length, length)) for length in lengths]
    benchmark += [(100 + n, random_sentence(n, 30, vocabulary=2)) for n in range(3)]
    benchmark += [(200, "ha " * 12), (201, "Éa bé C"), (202, None), (203, "?!")]
    texts = [
        f"{random_sentence(-n, 7)} {text} {random_sentence(n + 50, n % 4)}"
        for n, text in benchmark[:9]
    ]
    texts += [random_sentence(n + 70, 200, vocabulary=2) for n in range(10)]
    texts += [
        " ".join(random_words(40, 40)[start : start + n])
        for start in (0, 13, 30)
        for n in (9, 10)
    ]
    texts += ["HA,ha\0" * 20, "ha " * 9, "Éa\tBé-c", "éa bé c", None, "", "..."]
    texts += [
        f"{random_sentence(99, 60_000, vocabulary=10**9)} {random_sentence(40, 40)}"
    ]
    result = measure_contamination(documents(spark, texts), items(spark, benchmark))
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == {
        doc_id: brute_force_contamination(text, benchmark)
        for doc_id, text in enumerate(texts)
    }


def test_hits_are_extended_to_maximal_spans(spark):
    benchmark = items(spark, [(1, "a b c d e"), (2, "d e f g")])
    docs = documents(spark, ["x a b c d e f g x x b c d"])
    assert sorted(
        map(tuple, find_shared_spans(docs, benchmark, window=3).collect())
    ) == [
        (0, 1, 7, [1, 2]),
        (0, 10, 3, [1]),
    ]


def test_winnowing_density_is_about_two_sevenths(spark):
    words_df = documents(spark, [random_sentence(1, 7000)]).select(
        split("text", " ").alias("words")
    )
    assert 1800 < winnow(words_df, [10]).count() < 2200


def test_handles_edge_cases(spark):
    leaked_text = random_sentence(1, 12)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, "clean"),
        (3, None),
        (4, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(
        items(spark, [(7, leaked_text), (7, leaked_text), (None, "no id")])
    )
    assert collect_by_id(
        measure_contamination(docs, benchmark), "n_hit", "item_ids"
    ) == {
        1: (12, [7]),
        2: (0, []),
        3: (0, []),
        4: (2, []),
    }
    clean_df = decontaminate(docs, benchmark)
    assert (clean_df.columns, collect_ids(clean_df)) == (docs.columns, [-1, 2, 3])
    assert decontaminate(docs, items(spark, [])).count() == 6
    assert measure_contamination(documents(spark, []), benchmark).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, plain_rows):
    actual = sorted(
        map(tuple, queries.benchmark_contamination(spark, sample_dir).collect())
    )
    assert actual == plain_rows("benchmark_contamination")
