"""Standard normal distribution function as JVM column expressions.

``norm_cdf`` uses Hart's double-precision rational approximation (algorithm
5666, as popularised by West 2005); it is accurate to about 1e-15 and keeps
tail probabilities relative-accurate, so p-values stay inside whole-stage
code generation instead of a Python stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart 5666 coefficients: numerator and denominator of the central rational
# function, highest power first.
_HART_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
             33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376]
_HART_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207,
             86.7807322029461, 296.564248779674, 637.333633378831,
             793.826512519948, 440.413735824752]
_SQRT_2PI = 2.506628274631


def _horner(coefs, x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def _lower_tail_abs(z: Column) -> Column:
    """P(Z <= -|z|)."""
    a = F.abs(z)
    e = F.exp(-a * a / F.lit(2.0))
    central = e * _horner(_HART_NUM, a) / _horner(_HART_DEN, a)
    frac = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) / frac
    tail = e / frac / F.lit(_SQRT_2PI)
    return (F.when(a > 37.0, F.lit(0.0))
            .when(a < 7.07106781186547, central)
            .otherwise(tail))


def norm_cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z."""
    low = _lower_tail_abs(z)
    return F.when(z > 0, F.lit(1.0) - low).otherwise(low)


def norm_sf(z: Column) -> Column:
    """P(Z > z), accurate in the upper tail."""
    low = _lower_tail_abs(z)
    return F.when(z > 0, low).otherwise(F.lit(1.0) - low)


def with_norm_sf(df, z: Column, out: str):
    """Add ``out`` = P(Z > z) to ``df`` in staged projections.

    Staging keeps each generated method small: ``z`` is evaluated once into
    its own column instead of being inlined into every term of the
    approximation.
    """
    tmp = f"_{out}_z"
    return (df.withColumn(tmp, z)
            .withColumn(out, norm_sf(F.col(tmp)))
            .drop(tmp))
