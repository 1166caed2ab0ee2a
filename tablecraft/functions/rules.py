"""Rule-based derived columns: category rules, code decoding and invariants.

A chain of conditional overwrites, where each later rule replaces the value
set by an earlier one, is one ``CASE WHEN`` with the rules in reverse order:
the last matching rule wins.  Building the whole chain as a single
expression lets Catalyst fold it into one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Category from successive overwrites; the last matching rule wins.

    ``rules`` is a list of ``(predicate, value)`` applied in order, as in a
    sequence of conditional assignments.  A NULL predicate does not match.
    """
    expr = None
    for predicate, value in reversed(list(rules)):
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(predicate, value_col) if expr is None else expr.when(predicate, value_col)
    if expr is None:
        return F.lit(default)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def decode_values(col: Column, mapping: Mapping[object, object], default: object = None) -> Column:
    """Map codes to labels, like SQL ``decode``; unmapped codes get ``default``."""
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr if default is None else expr.otherwise(F.lit(default))


def check_invariant(lhs: Column, rhs: Column) -> Column:
    """TRUE where ``lhs = rhs`` holds; a missing side counts as a break."""
    return F.coalesce(lhs == rhs, F.lit(False))


# Day type of a reading from its (holiday, workingday) flags:
# 0 working day (0, 1), 1 weekend (0, 0), 2 holiday (1, 0).
DAY_TYPE_RULES = (((0, 1), 0), ((0, 0), 1), ((1, 0), 2))


def day_type(holiday: Column, workingday: Column, default: object = None) -> Column:
    """Day type from the flags; any other pair gets ``default``."""
    return classify(
        [((holiday == h) & (workingday == w), code) for (h, w), code in DAY_TYPE_RULES],
        default,
    )


# Labels of the weather codes 1..4.
WEATHER_LABELS = {1: "clear", 2: "mist", 3: "light rain or snow", 4: "heavy rain or snow"}
