"""Column functions: lenient parsers and derivations (all built-in Spark expressions)."""

from quayline.functions.derive import (
    bucket,
    coalesce_default,
    multiply_and_round,
    price_tag,
    replace_spaces,
    response_rate_tag,
    trim_upper,
)
from quayline.functions.parsing import (
    KINDS,
    parse_as,
    parse_bigint,
    parse_boolean,
    parse_date,
    parse_double,
    parse_int,
    parse_text,
    parse_timestamp,
    parses_as,
    safe_cast,
    strict_cast,
)

__all__ = [
    "KINDS", "bucket", "coalesce_default", "multiply_and_round", "parse_as",
    "parse_bigint", "parse_boolean", "parse_date", "parse_double", "parse_int",
    "parse_text", "parse_timestamp", "parses_as", "price_tag", "replace_spaces",
    "response_rate_tag", "safe_cast", "strict_cast", "trim_upper",
]
