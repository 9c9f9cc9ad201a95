"""Running totals and lag/lead values over groups that may be too large for one task.

A large group is split into consecutive slices, such as hours. One window runs within each slice, and a second
window, over one summary row per slice, carries values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.operators.skew import HotKeys


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a column through the current row, or the 1-based row number if no column is given."""

    source: str | None = None

    def over(self, window: WindowSpec) -> Column:
        return self.of_slice([]).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.sum(F.coalesce(self.source, F.lit(0))) if self.source else F.count("*")

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return RunningTotal(summary_col).over(window) - F.col(summary_col)

    def combined(self, local_value: Column, carry: Column) -> Column:
        return local_value + carry


@dataclass(frozen=True)
class _NeighbourScan:
    source: str

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        return type(self)(summary_col).over(window)

    def combined(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)

    def _place(self, order: Sequence[str]) -> Column:
        return F.when(F.col(self.source).isNotNull(), F.struct(*order))


class Previous(_NeighbourScan):
    """The last non-null value of a column before the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.source, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.max_by(self.source, self._place(order))


class Following(_NeighbourScan):
    """The first non-null value of a column after the current row."""

    def over(self, window: WindowSpec) -> Column:
        # An UNBOUNDED FOLLOWING frame is re-evaluated for every row; lead runs in linear time.
        return F.expr(f"lead(`{self.source}`) IGNORE NULLS").over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.min_by(self.source, self._place(order))


Scan = RunningTotal | Previous | Following


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, equivalent to a window partitioned by ``keys`` and sorted by ``order``.

    Intended for a few large groups. ``slice_by`` must be non-decreasing in ``order``. Keys and slices must not be
    null, and ``order`` must be unique within a group.
    """
    slice_keys = [*keys, "_slice"]
    rows = rows.withColumn("_slice", slice_by)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = rows.groupBy(slice_keys).agg(
        *[scan.of_slice(order).alias(name) for name, scan in scans.items()]
    )
    carries = summaries.withColumns(
        {name: scan.carried(name, summary_window) for name, scan in scans.items()}
    )
    results = {
        name: scan.combined(scan.over(slice_window), F.col(name))
        for name, scan in scans.items()
    }
    # The window already needs the rows shuffled and sorted by slice, so a sort-merge join adds no cost.
    return (
        rows.join(carries.hint("merge"), slice_keys).withColumns(results).drop("_slice")
    )


def scan_groups(
    rows: DataFrame,
    hot: HotKeys,
    order: Sequence[str],
    slice_by: Column,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    **scans: Scan,
) -> DataFrame:
    """Compute the same result as ``scan_in_slices`` on ``pre_aggregate(rows)``, for many mostly small groups.

    Rows are grouped by ``hot.keys``, and ``pre_aggregate`` runs within groups to make ``order`` unique. Only hot
    groups are sliced; all others are aggregated and windowed after a single shuffle.
    """
    keys = hot.keys
    group_window = Window.partitionBy(*keys).orderBy(*order)
    non_hot = pre_aggregate(rows.filter(~hot.is_hot()).repartition(*keys))
    scanned = non_hot.withColumns(
        {name: scan.over(group_window) for name, scan in scans.items()}
    )
    if not hot.pieces:
        return scanned
    return scanned.unionByName(
        scan_in_slices(
            pre_aggregate(rows.filter(hot.is_hot())), keys, order, slice_by, **scans
        )
    )
