import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from rosterlake.llm import queries
from rosterlake.llm.boilerplate import remove_boilerplate
from rosterlake.llm.web_pages import extract_host, extract_visible_text
from tests.llm.corpus import (
    collect_by_id,
    documents,
    has_no_python_udfs,
    with_conflicting_columns,
)


def test_matches_reference_implementation(spark, either_join):
    rng = random.Random(1)
    rows = []
    for doc_id in range(300):
        site = rng.choice(["hot", "hot", "hot", "a", "b", None])
        lines = [f"line {int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(8))]
        rows.append((doc_id, "\n".join(lines), None, site))
    page_counts = Counter(site for *_, site in rows)
    doc_freq = Counter(
        (site, line) for _, text, _, site in rows for line in set(text.split("\n"))
    )

    def should_keep(site, line):
        return (
            doc_freq[site, line] < 3 or doc_freq[site, line] / page_counts[site] <= 0.05
        )

    assert collect_by_id(
        remove_boilerplate(documents(spark, rows), "source"), "text"
    ) == {
        doc_id: "\n".join(line for line in text.split("\n") if should_keep(site, line))
        for doc_id, text, _, site in rows
    }


def test_frequency_is_per_site_and_lines_at_max_ratio_are_kept(spark):
    rows = [(n, f"menu\n{n}", None, "small") for n in range(3)]
    rows += [(10 + n, f"menu\n{n}" if n < 3 else None, None, "large") for n in range(6)]
    cleaned = collect_by_id(
        remove_boilerplate(documents(spark, rows), "source", max_ratio=0.5), "text"
    )
    assert (cleaned[0], cleaned[10], cleaned[15]) == ("0", "menu\n0", None)


def test_handles_edge_cases(spark, either_join):
    long_text = "\n".join(f"row {n}" for n in range(30_000))
    rows = [
        (1, "a\n\nmenu"),
        (None, " menu\t\r\n\nb"),
        (2, "menu\nmenu\n"),
        (3, ""),
        (4, None),
    ]
    rows += [(5, "twice\ntwice\ntwice")] + [(6, long_text, None, "copies")] * 3
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_boilerplate(docs, "source")
    assert cleaned.columns == docs.columns
    assert Counter((row.doc_id, row.text, row.page) for row in cleaned.collect()) == {
        (1, "a\n", "page"): 1,
        (None, "\nb", "page"): 1,
        (2, "", "page"): 1,
        (3, "", "page"): 1,
        (4, None, "page"): 1,
        (5, "twice\ntwice\ntwice", "page"): 1,
        (6, "", "page"): 3,
    }
    assert remove_boilerplate(documents(spark, []), "source").count() == 0


@pytest.mark.parametrize(
    "url, host",
    [
        ("https://User@WWW.Example.com:8080/a?b#c", "example.com"),
        ("blog.example.org/x@y", "blog.example.org"),
        ("http://[::1]/", "[::1]"),
        ("/only/a/path", None),
        (None, None),
    ],
)
def test_extracts_host(spark, url, host):
    assert (
        spark.range(1).select(extract_host(lit(url).cast("string"))).first()[0] == host
    )


def test_extracts_visible_text(spark):
    html = (
        "<title>t</title><script>var p = '</p>';</script><!-- <p>no</p> -->"
        "<ul><li><a href='/'>Home</a></li></ul><P>1 < 2 <b>&amp;lt;</b><br> x <style>never closed"
    )
    assert (
        spark.range(1).select(extract_visible_text(lit(html))).first()[0]
        == "Home\n1 < 2 &lt;\nx"
    )


def test_query_preserves_all_pages_and_most_text(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    cleaned = queries.pages_without_boilerplate(spark, sample_dir)
    before = pages.agg(
        count("*"), F.sum(length(extract_visible_text(col("html"))))
    ).first()
    after = cleaned.agg(count("*"), F.sum(length("text"))).first()
    assert after[0] == before[0] and 0.8 * before[1] < after[1] < before[1]
    assert has_no_python_udfs(cleaned)
