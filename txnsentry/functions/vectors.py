"""Column expressions over ``array<float>`` embeddings.

All arithmetic runs in the JVM through higher-order functions, in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_finite(c) -> Column:
    """True when every element is neither NaN nor infinite."""
    return F.forall(_col(c), lambda x: ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(INF)))


def any_nonzero(c) -> Column:
    return F.exists(_col(c), lambda x: x != F.lit(0.0))


def usable_for_l2(c, dim: int = 32) -> Column:
    """Non-null, exactly ``dim`` elements, all finite (zero vectors allowed)."""
    v = _col(c)
    return v.isNotNull() & (F.size(v) == F.lit(dim)) & all_finite(v)


def usable_for_cosine(c, dim: int = 32) -> Column:
    """As :func:`usable_for_l2`, and not all zero (a direction exists)."""
    v = _col(c)
    return usable_for_l2(v, dim) & any_nonzero(v)


def sum_of_squares(c) -> Column:
    return F.aggregate(_col(c), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(c) -> Column:
    return F.sqrt(sum_of_squares(c))


def dot(a, b) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def cosine_distance(a, b) -> Column:
    """1 - cosine similarity; null when either norm is zero."""
    denom = l2_norm(a) * l2_norm(b)
    return F.lit(1.0) - F.try_divide(dot(a, b), F.when(denom != 0, denom))


def squared_l2(a, b) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b),
                   lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def normalized(c) -> Column:
    """Unit-length copy as ``array<float>``; an all-zero vector stays zero."""
    v = _col(c)
    norm = l2_norm(v)
    return F.when(norm == 0, v).otherwise(
        F.transform(v, lambda x: (x.cast("double") / norm).cast("float")))
