"""Remove boilerplate lines that are frequent within a site, such as menus and footers.

A line is boilerplate on a site if the fraction of the site's pages containing it exceeds a
threshold. The same line may be content on another site. Text is split on line feeds, and lines are
compared by 64-bit hash, ignoring carriage returns and leading or trailing spaces and tabs.

Only hashes are shuffled for counting, after map-side aggregation. A site's boilerplate line count
is bounded by its mean lines per page divided by the threshold, so the hashes fit in one row
regardless of the number of pages.

Edge cases: pages with a null site are treated as one site. Null or empty text counts as a page and
is left unchanged. Blank lines and lines exactly at the threshold are always kept. A line counts
once per page, and every row counts as a page, including duplicates. Text is never truncated, other
columns pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    log2,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from rosterlake.llm.expressions import bind
from rosterlake.operators.joins import lookup_join
from rosterlake.sources.scratch import materialize

MAX_RATIO = 0.05
MIN_PAGES = 3


def remove_boilerplate(
    pages: DataFrame,
    site: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each site's boilerplate lines from `text`, preserving all rows and columns.

    Args:
        pages: DataFrame with a `text` column.
        site: Name of the column that identifies a page's site.
        max_ratio: Maximum fraction of a site's pages a line can appear on and still be kept.
        min_pages: Lines on fewer pages than this are always kept, which protects small sites.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    keyed_pages = pages.select(
        struct("*").alias("page"),
        xxhash64(site).alias("site_key"),
        xxhash64(*_hashable_columns(pages)).alias("page_key"),
    )
    boilerplate = materialize(
        _boilerplate_by_site(keyed_pages, max_ratio, min_pages), "boilerplate"
    )
    text = col("page.text")
    boilerplate_keys = col("line_keys")
    content = F.filter(
        split(text, "\n"),
        lambda line: ~_sorted_array_contains(boilerplate_keys, _line_key(line)),
    )
    cleaned = when(boilerplate_keys.isNull(), text).otherwise(array_join(content, "\n"))
    joined = lookup_join(
        keyed_pages, boilerplate, "site_key", "left", spread_by="page_key"
    )
    return joined.select(
        *(
            (cleaned if name == "text" else col("page")[name]).alias(name)
            for name in pages.columns
        )
    )


def _hashable_columns(pages: DataFrame) -> list[str]:
    return [f"`{name}`" for name, dtype in pages.dtypes if "map<" not in dtype]


def _line_key(line: Column) -> Column:
    normalized = replace(replace(line, lit("\r")), lit("\t"), lit(" "))
    return xxhash64(trim(normalized))


def _boilerplate_by_site(
    keyed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted boilerplate `line_keys` for each `site_key`."""
    # Append a blank line to every page so that its count gives the site's total page count.
    lines = split(concat_ws("\n", "page.text", lit("")), "\n")
    counts = materialize(
        keyed_pages.select(
            "site_key",
            explode(array_distinct(transform(lines, _line_key))).alias("line_key"),
        )
        .groupBy("site_key", "line_key")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages),
        "line-counts",
    )
    is_blank = col("line_key") == _line_key(lit(""))
    totals = counts.where(is_blank).select("site_key", col("pages").alias("site_pages"))
    return (
        lookup_join(
            counts.where(~is_blank), totals, "site_key", "inner", spread_by="line_key"
        )
        .where(col("pages") / col("site_pages") > max_ratio)
        .groupBy("site_key")
        .agg(sort_array(collect_list("line_key")).alias("line_keys"))
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search a sorted, non-empty array. A linear scan would be quadratic in page length."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), bit)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        bits = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0), lit(-1))
        return get(sorted_array, aggregate(bits, lit(0), advance)) == target

    return bind(value, binary_search)
