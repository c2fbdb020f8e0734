"""Column derivations used by the silver layer and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.parsing import trimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def multiply_and_round(a: Column | str, b: Column | str, precision: int = 2) -> Column:
    """``round(a * b, precision)`` on doubles, halves away from zero; NULL in, NULL out."""
    return F.round(_col(a).cast("double") * _col(b).cast("double"), precision)


def bucket(c: Column | str, bounds: list[tuple[str, Column]], otherwise: str) -> Column:
    """First label whose predicate holds, else ``otherwise`` (also for NULL input)."""
    expr = None
    for label, predicate in bounds:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def price_tag(c: Column | str) -> Column:
    """Price tier: under 100 is low, under 200 medium, anything else (NULL too) high."""
    x = _col(c)
    return bucket(x, [("low", x < 100), ("medium", x < 200)], "high")


def response_rate_tag(c: Column | str) -> Column:
    """Response tier: above 95 very_good, above 80 good, above 60 fair, else (NULL too) poor."""
    x = _col(c)
    return bucket(x, [("very_good", x > 95), ("good", x > 80), ("fair", x > 60)], "poor")


def replace_spaces(c: Column | str) -> Column:
    """Every U+0020 space becomes an underscore; nothing is trimmed."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))


def coalesce_default(c: Column | str, default) -> Column:
    """First non-NULL of the column and a default literal of the column's type."""
    return F.coalesce(_col(c), default if isinstance(default, Column) else F.lit(default))


def trim_upper(c: Column | str) -> Column:
    """Strip white space at both ends and upper-case by Unicode rules; inner spaces stay."""
    return F.upper(trimmed(c))
