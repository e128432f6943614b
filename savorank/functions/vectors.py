"""Vector expressions over ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_bias(factors: Column, bias: Column) -> Column:
    """Add the scalar bias to every component of the factor vector (the saved model's folded form)."""
    return F.transform(factors, lambda x: x + bias)


def dot(a: Column, b: Column) -> Column:
    """Inner product, summed left to right in doubles (the order the block scorer reproduces)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def folded_score(p: Column, bu: Column, q: Column, bi: Column) -> Column:
    """Sum over components of (p_j + bu)(q_j + bi): how the saved model scores a pair."""
    return dot(fold_bias(p, bu), fold_bias(q, bi))


def additive_score(p: Column, bu: Column, q: Column, bi: Column) -> Column:
    """p . q + bu + bi: the form the factor model is trained in."""
    return dot(p, q) + bu + bi
