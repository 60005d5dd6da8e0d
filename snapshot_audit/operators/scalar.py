"""Attach the values of a one-row aggregate to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (``df.agg(...)`` without grouping),
    which always has exactly one row. Each of its columns becomes a scalar
    subquery: Spark computes it once and uses the value as a constant, so no
    join and no broadcast is planned.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
