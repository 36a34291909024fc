"""Filters and projections.

Filters are plain ``where`` conditions on columns of a declared schema, so
Catalyst pushes them into the scan (``PushedFilters: [In(apMac, ...)]`` on
Parquet) and prunes the columns that later steps do not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter stage: a Column predicate, or (field, allowed values) for a membership test.
Stage = Column | tuple[str, Sequence[str]]


def in_list(field: str, values: Iterable[str]) -> Column:
    """Exact membership test: no case folding or trimming; null never matches."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(field).isin(values)


def filter_in(df: DataFrame, field: str, values: Iterable[str]) -> DataFrame:
    """Keep documents whose ``field`` equals one of ``values`` exactly.

    An empty list keeps nothing. On a file source with a declared schema the
    test is pushed into the scan.
    """
    return df.where(in_list(field, values))


def _stage_condition(stage: Stage) -> Column:
    if isinstance(stage, Column):
        return stage
    field, values = stage
    return in_list(field, values)


def filter_stages(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Narrow ``df`` with an ordered list of stages that every document must pass.

    Stages are conjunctive, so their order does not change the result, and
    Catalyst merges them into one pushed-down filter. No stages keeps every row.
    """
    for stage in stages:
        df = df.where(_stage_condition(stage))
    return df


def project_pair(df: DataFrame, key: str = "apMac", value: str = "clientMac") -> DataFrame:
    """Reduce each document to its (key, value) pair, keeping duplicates and nulls."""
    return df.select(key, value)


def field_string(df: DataFrame, field: str = "clientMac", id_field: str = "_id") -> DataFrame:
    """Fetch one field of every document as text, next to the document id."""
    return df.select(F.col(id_field), F.col(field).cast("string").alias(field))
