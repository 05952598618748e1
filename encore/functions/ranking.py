"""Picking the top item of a group inside one aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def best_of(count: str, item: str) -> Column:
    """Aggregate picking the ``(count, item)`` pair with the largest count.

    Ties go to the greatest ``item`` in code-point order (UTF-8 byte order), and a
    NULL item loses every tie, because struct ordering puts NULL fields first.
    Unlike a ranking window this is an ordinary aggregate: it runs a map-side
    partial step, so a group holding a large share of the rows never lands whole
    in one task, and it can share one pass with other aggregates of the group.
    Read the result with ``.getField(count)`` and ``.getField(item)``.
    """
    return F.max(F.struct(F.col(count), F.col(item)))
