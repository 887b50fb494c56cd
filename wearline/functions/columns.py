"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)

# Plain numbers as staged logs write them: ids and cycles are an optional sign and digits;
# readings may add a decimal point with digits and an exponent. Nothing is trimmed.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def null_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = 2.0) -> Column:
    """(1 + b^2) TP / ((1 + b^2) TP + b^2 FN + FP), 0 when the denominator is 0."""
    b2 = float(beta) ** 2
    num = F.lit(1.0 + b2) * tp
    return ratio(num, num + F.lit(b2) * fn + fp)


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 32-bit draw from md5("seed:purpose:key..."), independent of partitioning."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """u in [0, 1) from ``seeded_hash``."""
    return seeded_hash(seed, purpose, *keys) / F.lit(TWO_POW_32)


def is_plain_integer(c: Column) -> Column:
    return c.rlike(PLAIN_INTEGER)


def is_plain_decimal(c: Column) -> Column:
    return c.rlike(PLAIN_DECIMAL)


def capped(c: Column, cap: int) -> Column:
    """c, or cap wherever c exceeds it; NULL stays NULL."""
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def bucket_of(c: Column, buckets: Sequence[tuple[int, int, str]]) -> Column:
    """Name of the right-closed interval (lower, upper] holding c, NULL outside all."""
    expr = None
    for lower, upper, name in buckets:
        cond = (c > F.lit(lower)) & (c <= F.lit(upper))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def bucket_rank(c: Column, buckets: Sequence[tuple[int, int, str]]) -> Column:
    """Position of a bucket name in bucket order; NULL comes last."""
    expr = None
    for i, (_, _, name) in enumerate(buckets):
        cond = c == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(buckets)))


def decision_of(early: Column, critical: Column, decisions: Iterable[tuple[int, int, str]]) -> Column:
    """Maintenance decision of an (early_warning, critical_action) flag pair."""
    expr = None
    for e, c, name in decisions:
        cond = (early == F.lit(e)) & (critical == F.lit(c))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def valid_score(c: Column) -> Column:
    """A usable score: neither NULL nor NaN (NaN compares as true against any threshold)."""
    return c.isNotNull() & ~F.isnan(c)
