"""Quantiles of Student's t distribution."""

from __future__ import annotations

from math import atan, cos, pi, sin, sqrt, tan


def _within(angle: float, freedom: int) -> float:
    """Probability that |t| is at most ``sqrt(freedom) * tan(angle)``: a finite
    sum for whole degrees of freedom."""
    odd = freedom % 2
    term = total = (cos(angle) if odd else 1.0) if freedom > 1 else 0.0
    for k in range(2 + odd, freedom - 1, 2):
        term *= cos(angle) ** 2 * (k - 1) / k
        total += term
    return 2 / pi * (angle + sin(angle) * total) if odd else sin(angle) * total


def student_quantile(confidence: float, freedom: int) -> float:
    """The value that |t| stays below with probability ``confidence``."""
    low, high = 0.0, atan(float("inf"))
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _within(middle, freedom) < confidence else (low, middle)
    return sqrt(freedom) * tan(low)
