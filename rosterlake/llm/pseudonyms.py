"""Keyed, format-preserving pseudonymization of PII.

Card, phone and social security numbers, IPv4 addresses, dates, email addresses and labelled
credentials are detected by regex and validated. Each valid value goes through a Feistel permutation
of the valid values of its format. For a given key, equal values therefore get equal pseudonyms
across documents and formats, distinct values never collide, and the mapping is reversible. No
lookup table or shuffle is needed.

Pseudonymization is not anonymization: it preserves linkability and frequencies by design. The key
is a literal in the query plan, so protect plans and event logs as you would the key itself.

Edge cases: null text stays null, with no replacements. Values that fail validation are unchanged,
and dates with slashes are parsed month first. Rows are processed independently, regardless of id or
length, so duplicates are preserved. Other columns pass through unchanged, and empty input produces
empty output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rosterlake.llm.expressions import bind
from rosterlake.llm.feistel import FeistelCipher
from rosterlake.llm.personal_formats import NUMERIC_FORMATS, TEXT_FORMATS

_TEXT_PATTERN = "|".join(fmt.pattern for fmt in TEXT_FORMATS)
_NUMERIC_PATTERN = "|".join(fmt.pattern for fmt in NUMERIC_FORMATS)
# Match a number only if it is not part of a word or of a longer dotted or dashed number.
# A date followed by an ISO 8601 time component still matches.
_NUMBER_END_PATTERN = r"(?:(?=T\d\d:)|(?!\w|[.-]\d))"
_CANDIDATE_PATTERN = rf"(?<!\w)(?:{_TEXT_PATTERN}|(?=[\d+(])(?<!\d[.-])(?:{_NUMERIC_PATTERN}){_NUMBER_END_PATTERN})"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms, preserving all rows and other columns."""
    return docs.withColumn("text", replace_pii(col("text"), key)["text"])


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return docs.withColumn("text", replace_pii(col("text"), key, inverse=True)["text"])


def replace_pii(text: Column, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized `text` and the `kinds` of replaced values, in order."""
    if not key:
        raise ValueError("the key must not be empty")
    round_key = hashlib.sha256(key.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        format_cases = (
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(
                    lit(fmt.kind).alias("kind"),
                    value.alias("old"),
                    fmt.substitute(
                        value, FeistelCipher(round_key, fmt.kind, inverse)
                    ).alias("new"),
                ),
            )
            for fmt in (*TEXT_FORMATS, *NUMERIC_FORMATS)
        )
        return coalesce(*format_cases)

    def apply_replacements(matches: Column) -> Column:
        segments = zip_with(
            split(text, _CANDIDATE_PATTERN),
            matches,
            lambda prefix, match: concat_ws(
                "", prefix, coalesce(match["new"], match["old"])
            ),
        )
        return struct(
            when(size(matches) > 0, array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(matches, lambda match: match["new"].isNotNull())["kind"].alias(
                "kinds"
            ),
        )

    candidates = regexp_extract_all(coalesce(text, lit("")), lit(_CANDIDATE_PATTERN), 0)
    return bind(transform(candidates, build_replacement), apply_replacements)
