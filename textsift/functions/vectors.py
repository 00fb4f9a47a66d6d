"""Vector arithmetic as plain column expressions over fixed-width arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths up to this are unrolled into code-generated arithmetic; wider ones
# use one array expression so generated methods stay under the JVM's 64 KB limit.
UNROLL_LIMIT = 64


def _balanced_sum(terms: list[Column]) -> Column:
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0] if terms else F.lit(0.0)


def dot_literal(features, coefficients: Sequence[float]) -> Column:
    """``sum_j coefficients[j] * features[j]`` for an array column and fixed weights."""
    feats = F.col(features) if isinstance(features, str) else features
    coefs = [float(c) for c in coefficients]
    if len(coefs) <= UNROLL_LIMIT:
        return _balanced_sum([F.lit(c) * feats[j] for j, c in enumerate(coefs)])
    weights = F.array(*[F.lit(c) for c in coefs])
    products = F.zip_with(feats, weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(margin: Column) -> Column:
    """Logistic function ``1 / (1 + e^-m)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
