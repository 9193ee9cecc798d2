"""Dense vector expressions over ``array<float>`` columns.

Sums run in double precision and results are stored back as float arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x)


def l2_normalize(v: Column) -> Column:
    """Unit vector of ``v``; a zero vector stays zero."""
    norm = F.sqrt(squared_norm(v))
    return F.when(
        norm > 0, F.transform(v, lambda x: (x.cast("double") / norm).cast("float"))
    ).otherwise(F.transform(v, lambda x: x.cast("float")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def is_zero(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0)


def weighted_sum(a: Column, wa: Column, b: Column, wb: Column) -> Column:
    """Element-wise ``wa * a + wb * b`` in double precision."""
    return F.zip_with(a, b, lambda x, y: wa * x.cast("double") + wb * y.cast("double"))
