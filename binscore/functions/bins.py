"""Bin assignment and fitted-table lookups as native column expressions.

Fitted tables are small (features x bins), so applying a fit compiles them into
literal expressions: a sum of comparisons against the cuts and a literal map
lookup. Scoring and encoding therefore need no join and no shuffle.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.functions import sqltext as Q

# A map is searched from its start, so larger ones are split by a hash of the key.
ENTRIES_PER_MAP = 64

MISSING = Q.string(S.MISSING_LABEL)


def right_closed_bin_sql(name: str, cuts: Sequence[float]) -> str:
    x = f"CAST({Q.ident(name)} AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN -1 ELSE {Q.count_below(x, list(cuts))} END"


def right_closed_bin(name: str, cuts: Sequence[float]) -> Column:
    """Bin index for bins ``(lower, upper]``: the number of cuts strictly below
    the value; -1 when the value is NULL."""
    return F.expr(right_closed_bin_sql(name, cuts))


def left_closed_bin(name: str, cuts: Sequence[float]) -> Column:
    """Bin index for bins ``[lower, upper)``: the number of cuts at or below the
    value; NULL when the value is NULL."""
    x = f"CAST({Q.ident(name)} AS DOUBLE)"
    return F.expr(f"CASE WHEN {x} IS NOT NULL THEN {Q.count_below(x, list(cuts), strict=False)} END")


def label_sql(name: str, cuts: Sequence[float] | None) -> str:
    """Bin label text: the right-closed bin index in decimal for a numeric
    feature, the exact value text for a categorical one (``cuts`` None), and
    'Missing' for NULL."""
    if cuts is None:
        return f"COALESCE(CAST({Q.ident(name)} AS STRING), {MISSING})"
    x = f"CAST({Q.ident(name)} AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN {MISSING} ELSE CAST({Q.count_below(x, list(cuts))} AS STRING) END"


def category_label(name: str) -> Column:
    """The value as exact text (integers in decimal), or 'Missing' for NULL."""
    return F.expr(label_sql(name, None))


def bin_label(name: str, cuts: Sequence[float] | None) -> Column:
    """Numeric label when ``cuts`` is given, categorical label when it is None."""
    return F.expr(label_sql(name, cuts))


def lookup_sql(key_sql: str, mapping: Mapping[str, float], default: float = 0.0) -> str:
    """``mapping[key]``, or ``default`` when the key is absent (an unseen bin)."""
    if not mapping:
        return Q.double(default)
    if len(mapping) <= 4 * ENTRIES_PER_MAP:
        return f"COALESCE(try_element_at({Q.literal_map(dict(mapping))}, {key_sql}), {Q.double(default)})"
    parts: list[dict[str, float]] = [{} for _ in range(len(mapping) // ENTRIES_PER_MAP)]
    for key, value in mapping.items():
        parts[zlib.crc32(key.encode()) % len(parts)][key] = float(value)
    # One text literal, which Spark parses once while it plans.
    maps = f"from_json({Q.string(json.dumps(parts))}, 'array<map<string,double>>')"
    part = f"element_at({maps}, CAST(crc32(CAST({key_sql} AS BINARY)) % {len(parts)} AS INT) + 1)"
    return f"COALESCE(try_element_at({part}, {key_sql}), {Q.double(default)})"


def literal_lookup(name: str, cuts: Sequence[float] | None, mapping: Mapping[str, float]) -> Column:
    """Fitted value of the row's bin of feature ``name``; 0.0 when unseen."""
    return F.expr(lookup_sql(label_sql(name, cuts), mapping))
