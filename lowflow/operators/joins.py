"""Joins whose keys match when equal or both null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _right_with_tagged_keys(right: DataFrame, keys: Sequence[str], tag: str):
    renamed = [F.col(k).alias(f"{tag}{k}") for k in keys]
    return right.select(*renamed, *[c for c in right.columns if c not in keys])


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[str], tag: str, filled: Sequence[str] = ()):
    plain = [left[k] == right[f"{tag}{k}"] for k in filled]
    return reduce(lambda a, b: a & b, [*plain, *[left[k].eqNullSafe(right[f"{tag}{k}"]) for k in keys]])


def natural_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", filled: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` with null matching null, keeping the left copy of each key.

    Duplicate keys on the right multiply rows, as in any relational join.  The
    null-safe equalities still plan as an equi-join (hash or sort-merge, or a
    broadcast when the right side is under the broadcast threshold).

    ``filled`` names further keys, never null.  They are compared first and as
    they are, so a sort-merge join leaves its rows sorted by them.
    """
    tag = "__right_"
    r = _right_with_tagged_keys(right, [*filled, *keys], tag)
    joined = left.join(r, _condition(left, r, keys, tag, filled), how)
    return joined.drop(*[f"{tag}{k}" for k in (*filled, *keys)])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str], anti: bool = False) -> DataFrame:
    """Rows of ``left`` with (or, with ``anti``, without) a null-safe key match in ``right``."""
    tag = "__right_"
    r = _right_with_tagged_keys(right.select(*keys), keys, tag)
    return left.join(r, _condition(left, r, keys, tag), "left_anti" if anti else "left_semi")
