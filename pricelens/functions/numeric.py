"""Numeric column expressions: finiteness, IEEE division, guarded statistics,
normal quantiles and keyed random draws, all inside the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")
EPS = 2.220446049250313e-16


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def ieee_div(a: Column, b: Column) -> Column:
    """a / b with IEEE semantics (x/0 is +-inf or NaN), without ANSI errors."""
    return (
        F.when(b != 0, a / b)
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
        .otherwise(F.lit(NAN))
    )


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL (not an error) for a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def poly(coefs, x: Column) -> Column:
    """coefs[0] + coefs[1] x + ... by Horner's rule."""
    out = F.lit(float(coefs[-1]))
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(float(c))
    return out


# Coefficients of Wichura's algorithm AS 241 (PPND16), the inverse of the
# standard normal distribution function, in increasing powers of r.
_PPND_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
           1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
           3.3430575583588128105e4, 2.5090809287301226727e3]
_PPND_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
           5.2264952788528545610e3]
_PPND_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4]
_PPND_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9]
_PPND_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
_PPND_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15]


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile (AS 241) as a column expression, for 0 < p < 1."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * poly(_PPND_A, r_c) / poly(_PPND_B, r_c)
    r_t = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = poly(_PPND_C, r_t - F.lit(1.6)) / poly(_PPND_D, r_t - F.lit(1.6))
    far = poly(_PPND_E, r_t - F.lit(5.0)) / poly(_PPND_F, r_t - F.lit(5.0))
    tail = F.when(r_t <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def norm_ppf_np(p: np.ndarray) -> np.ndarray:
    """NumPy twin of :func:`norm_ppf` for use inside pandas stages."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * np.polyval(_PPND_A[::-1], r) / np.polyval(_PPND_B[::-1], r)
    t = ~central
    r = np.sqrt(-np.log(np.minimum(p[t], 1.0 - p[t])))
    val = np.where(
        r <= 5.0,
        np.polyval(_PPND_C[::-1], r - 1.6) / np.polyval(_PPND_D[::-1], r - 1.6),
        np.polyval(_PPND_E[::-1], r - 5.0) / np.polyval(_PPND_F[::-1], r - 5.0),
    )
    out[t] = np.where(q[t] < 0, -val, val)
    return out


def keyed_uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from a hash of the row key.

    xxhash64 of the key columns gives 64 bits; the top 53 form an integer k
    and the draw is (k + 0.5) / 2^53. It depends only on the key, never on
    partitioning or task retries, and needs no string building.
    """
    k = F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")
    return (k + F.lit(0.5)) / F.lit(float(2 ** 53))


def keyed_normal(*parts: Column) -> Column:
    """A standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(*parts, F.lit(1))
    u2 = keyed_uniform(*parts, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _mixed(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash of an int, given the hash of what comes before it in the row."""
    a, b, c, d = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (key + (d + np.uint64(4))) ^ (np.asarray(number).astype(np.uint32).astype(np.uint64) * a)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * b + c
    h = (h ^ (h >> np.uint64(33))) * b
    h = (h ^ (h >> np.uint64(29))) * c
    return h ^ (h >> np.uint64(32))


def keyed_normal_np(key: np.ndarray, *numbers: np.ndarray) -> np.ndarray:
    """NumPy twin of :func:`keyed_normal` for many draws of a row.

    ``key`` is xxhash64 of the leading key columns, ``numbers`` are the int
    columns after them; all broadcast.
    """
    key = np.asarray(key, np.int64).view(np.uint64)
    for number in numbers:
        key = _mixed(key, number)
    u1, u2 = (((_mixed(key, np.array([which])) >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53 for which in (1, 2))
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2)
