"""Scalar statistical functions for finished aggregates (a handful of numbers
on the driver, never rows)."""

from __future__ import annotations

import math

import numpy as np

# Where the integrand has fallen to exp(-FAINTEST) of its start, the rest no longer counts.
FAINTEST = 45.0
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(200)


def _tail(t: float, dof: float) -> tuple[float, float]:
    """The integral of cosh(u) ** -dof from asinh(t / sqrt(dof)) on, as
    (logarithm of the integrand at its start, integral relative to that)."""
    log_cosh = 0.5 * math.log1p(t * t / dof)
    start = math.asinh(t / math.sqrt(dof))
    # the u whose log(cosh(u)) is FAINTEST / dof more
    faint = log_cosh + FAINTEST / dof
    width = faint + math.log1p(math.sqrt(-math.expm1(-2 * faint))) - start
    u = start + width * (NODES + 1) / 2
    fall = np.log1p(np.sinh(np.minimum(u, 300)) ** 2) / 2 + np.maximum(u - 300, 0) - log_cosh
    return -dof * log_cosh, float(width / 2 * (NODE_WEIGHTS @ np.exp(-dof * fall)))


def student_t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom.

    With x = sqrt(dof) * sinh(u) the density becomes a multiple of
    cosh(u) ** -dof. The p-value is the share of its integral beyond ``t``, so
    no normalising constant is needed.
    """
    if math.isinf(t):
        return 0.0
    log_height, beyond = _tail(abs(t), dof)
    _, half = _tail(0.0, dof)
    return min(1.0, math.exp(log_height) * beyond / half)
