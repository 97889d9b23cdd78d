"""Ranking and exact row positions without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame

from carestrata.functions.sql import is_in
from carestrata.operators.relational import aggregate, project
from carestrata.session import checkpoint


def top_with_ties(
    df: DataFrame, max_rank: int, order_by: str, partition_by: str
) -> DataFrame:
    """Add a descending `rank` within each group and keep the rows up to `max_rank`, including ties.

    Spark applies the rank limit in each task before the shuffle, so no task has to receive an entire group.
    """
    ranked_df = project(
        df,
        "*",
        rank=f"rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by} DESC)",
    )
    return ranked_df.filter(f"rank <= {max_rank}")


def add_row_number(
    df: DataFrame, order_by: str, partition_by: str, limit: int | None = None
) -> DataFrame:
    """Add a one-based `position` within each group, and optionally keep only its first `limit` rows."""
    numbered_df = project(
        df,
        "*",
        position=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
    )
    return numbered_df if limit is None else numbered_df.filter(f"position <= {limit}")


def systematic_sample_positions(row_count: int, sample_size: int) -> list[int]:
    """Return the distinct zero-based positions of a systematic sample from `row_count` ordered rows."""
    if sample_size < 1:
        raise ValueError(f"The sample size must be at least 1, not {sample_size}")
    return (
        sorted({int(step * (row_count / sample_size)) for step in range(sample_size)})
        if row_count
        else []
    )


class GlobalOrdering:
    """Globally sorted rows, addressable by their exact zero-based position.

    The rows are range-partitioned, sorted and checkpointed with a monotonically increasing `slot` that is
    consecutive within a partition. Per-partition row counts are then enough to map any position to its slot.
    The sort columns must define a total order: this keeps numbering deterministic across task retries, and
    lets a skewed leading sort key be split over several partitions.
    """

    def __init__(self, rows: DataFrame, *order_by: str):
        slot_exprs = {
            "slot": "monotonically_increasing_id()",
            "_range": "spark_partition_id()",
        }
        sorted_df = checkpoint(project(rows.orderBy(*order_by), "*", **slot_exprs))
        partition_stats = aggregate(
            sorted_df, "_range", first_slot="min(slot)", size="count(*)"
        ).collect()
        partition_stats.sort(key=lambda partition: partition.first_slot)
        self._first_slots = [partition.first_slot for partition in partition_stats]
        self._first_positions = [
            0,
            *accumulate(partition.size for partition in partition_stats),
        ]
        self.count: int = self._first_positions.pop()
        self.rows: DataFrame = sorted_df.drop("_range")

    def is_at(self, positions: Iterable[int]) -> str:
        """Return a SQL predicate that selects the `rows` at the given positions."""
        return is_in(
            "slot",
            [
                self._slot(position)
                for position in positions
                if 0 <= position < self.count
            ],
        )

    def is_at_or_after(self, position: int) -> str:
        """Return a SQL predicate that selects the `rows` at or after the given position."""
        return f"slot >= {self._slot(position)}" if position < self.count else "false"

    def middle(self) -> DataFrame:
        """Return the median row, or the two middle rows if the row count is even."""
        return self.rows.filter(self.is_at([(self.count - 1) // 2, self.count // 2]))

    def _slot(self, position: int) -> int:
        partition_idx = bisect_right(self._first_positions, position) - 1
        return (
            self._first_slots[partition_idx]
            + position
            - self._first_positions[partition_idx]
        )
