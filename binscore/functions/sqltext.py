"""Spark SQL expression text for generated expressions.

Fitted bins and lookup tables become expressions with many literals. Writing
them as SQL text sends each finished expression to the JVM in one call,
instead of one call per literal and operator, which keeps planning of
65-feature projections fast. Doubles are written with their shortest
round-trip text and a ``D`` suffix, so every literal is exact.
"""

from __future__ import annotations

import math


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """A quoted string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """An exact double literal."""
    x = float(value)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{x!r}D" if x >= 0 else f"(-{-x!r}D)"


def count_below(x: str, cuts: list[float], strict: bool = True) -> str:
    """Number of cuts strictly below ``x`` (or at or below it when not strict)."""
    op = ">" if strict else ">="
    if not cuts:
        return "0"
    return "(" + " + ".join(f"CAST({x} {op} {double(c)} AS INT)" for c in cuts) + ")"


def literal_map(mapping: dict[str, float]) -> str:
    items = sorted(mapping.items())
    return "map(" + ", ".join(f"{string(k)}, {double(v)}" for k, v in items) + ")"
