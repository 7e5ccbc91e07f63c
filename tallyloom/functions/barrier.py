"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap `columns` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It does not push a filter below a generator whose output the filter depends on.
    """
    return inline(array(struct(*columns)))
