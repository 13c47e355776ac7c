"""The two axes of the rating matrix. Item-based and user-based code differ only in the axis."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmate.operators.reshaping import union_with_label


@dataclass(frozen=True)
class Axis:
    """One axis of the matrix: its name, its id column, and the id column of the other axis."""

    name: str
    column: str
    other: str


ITEM = Axis("item", column="item_id", other="user_id")
USER = Axis("user", column="user_id", other="item_id")
AXES = {axis.name: axis for axis in (ITEM, USER)}

# The composite key that identifies one cell of the matrix.
CELL_KEYS = ["user_id", "item_id"]


def union_both_axes(build: Callable[[Axis], DataFrame]) -> DataFrame:
    """Union the results of ``build`` for the item and user axes, labelled by an ``axis`` column."""
    return union_with_label({name: build(axis) for name, axis in AXES.items()}, "axis")
