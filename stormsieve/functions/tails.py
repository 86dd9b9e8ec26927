"""Tail probabilities of the F and t distributions, which Spark SQL does not provide."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TERMS = 1000
# Cap the degrees of freedom, because the continued fraction loses precision as they grow.
MAX_DEGREES_OF_FREEDOM = 1e6


def f_tail_p(
    f_value: Column, model_degrees: Column, residual_degrees: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic.

    The result is null if any input is null or either degrees-of-freedom value is 0.
    """
    inputs = (
        column.cast("double") for column in (f_value, model_degrees, residual_degrees)
    )
    return F.arrow_udf(_f_tail_p, "double")(*inputs)


def two_sided_p(t_value: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if either input is null."""
    return f_tail_p(t_value * t_value, F.lit(1), degrees_of_freedom)


def _f_tail_p(
    f_value: pa.Array, model_degrees: pa.Array, residual_degrees: pa.Array
) -> pa.Array:
    columns = f_value, model_degrees, residual_degrees
    f, k, nu = (column.to_numpy(zero_copy_only=False) for column in columns)
    valid = np.isfinite(f) & (k > 0) & (nu > 0)
    f, k, nu, p = np.maximum(f[valid], 0), k[valid], nu[valid], np.zeros(len(f))
    p[valid] = _beta_ratio(nu / 2, k / 2, -np.log1p(k * f / nu))
    return pa.array(p, mask=~valid)


def _beta_ratio(a: np.ndarray, b: np.ndarray, log_x: np.ndarray) -> np.ndarray:
    """Compute the regularized incomplete beta function I_x(a, b).

    Up to terms in 1 / a^2, it depends on a and x only through (a + (b - 1) / 2) ln x (DiDonato and
    Morris, 1992). Very large a is therefore capped, and ln x is rescaled to preserve that product.
    """
    capped_a = np.minimum(a, MAX_DEGREES_OF_FREEDOM / 2)
    a, log_x = capped_a, log_x * (a + (b - 1) / 2) / (capped_a + (b - 1) / 2)
    x, one_minus_x = np.exp(log_x), -np.expm1(log_x)
    prefactor = np.exp(a * log_x - _log_beta(a, b)) * one_minus_x**b
    # The continued fraction converges quickly below this threshold; use symmetry above it.
    use_direct = x < (a + 1) / (a + b + 2)
    alpha = np.where(use_direct, a, b)
    beta = np.where(use_direct, b, a)
    tail = (
        prefactor
        * _beta_fraction(alpha, beta, np.where(use_direct, x, one_minus_x))
        / alpha
    )
    return np.where(use_direct, tail, 1 - tail)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ln B(a, b).

    For large a, Stirling's series avoids cancellation between ln Gamma(a + b) and ln Gamma(a).
    """
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    series = (
        (a + b - 0.5) * np.log1p(b / a) + b * np.log(a) - b - b / (12 * a * (a + b))
    )
    return log_gamma(b) - np.where(a > 1000, series, log_gamma(a + b) - log_gamma(a))


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for term in range(1, MAX_TERMS):
        m = term // 2
        numerator = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        coefficient = numerator * x / ((a + term - 1) * (a + term))
        c = 1 + coefficient / c
        d = 1 / (1 + coefficient * d)
        value *= c * d
        if term % 2 and np.all(np.abs(c * d - 1) < 1e-13):
            break
    return 1 / value


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
