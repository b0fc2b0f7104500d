"""Text normalization and tokenization expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All line terminators other than a plain line feed.
LINE_BREAK_PATTERN = r"\r\n|[\r\x0B\f\x1C-\x1E\x85\x{2028}\x{2029}]"
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1F]"


def normalize_line_breaks(text: Column | str) -> Column:
    """Replace every line terminator with a line feed."""
    return F.regexp_replace(text, LINE_BREAK_PATTERN, "\n")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace in linear time."""
    return F.regexp_extract(
        text, rf"(?s)^{WHITESPACE_PATTERN}*+(.*[^{WHITESPACE_PATTERN}])", 1
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens. Null text yields an empty array.

    Tokens are extracted before lowercasing, which maps a few non-ASCII characters to ASCII letters.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z0-9]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def tokenize_unicode(text: Column | str) -> Column:
    """Split text in any script into lowercase alphanumeric tokens. Null text yields an empty array."""
    tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def normalize_text(text: Column | str) -> Column:
    """Normalize case, spacing and punctuation by joining the tokens from `words` with spaces."""
    return F.array_join(words(text), " ")


def word_bigrams(tokens: Column) -> Column:
    """Build word bigrams, pairing the last token with the end-of-text marker '$'."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.zip_with(
        tokens, next_tokens, lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit("$")))
    )


def ordered_string_agg(
    value: Column, order_by: Sequence[Column | str], separator: str = ", "
) -> Column:
    """Aggregate function: concatenate values sorted ascending by `order_by`. Intended for small groups."""
    keyed_value = F.struct(F.struct(*order_by).alias("place"), value.alias("item"))
    return F.array_join(F.sort_array(F.collect_list(keyed_value))["item"], separator)
