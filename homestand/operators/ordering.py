"""Row numbers, running aggregates and lag/lead operations over groups of any size.

A window function processes each group in a single task. Here, oversized groups are split into range
partitions that are processed in parallel; only a summary of each partition is carried over to the next.
Ordering is always ascending with nulls last, and must have no ties within a group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc_nulls_first,
    flatten,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    reverse,
    size,
    spark_partition_id,
    struct,
)

from homestand.frames import create_small_dataframe
from homestand.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.homestand.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000

_PARTITION_ID = "_slice"
_CARRY = "_carry"
_GROUP = "_group"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which an ordered group is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def ascending(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for the named columns, with nulls last."""
    return [asc_nulls_last(name) for name in names]


def descending(names: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls first, the exact reverse of :func:`ascending`."""
    return [desc_nulls_first(name) for name in names]


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows of a few very large groups, such as seasons or labels, with one range shuffle.

    Adds ``group_position`` (1-based within the group), ``group_size`` and ``position`` (the global row number, with
    groups in key order). At most one row per partition plus one per group is collected and broadcast.
    """
    sort_cols = ascending([*keys, *order_by])
    helper_cols = {
        _GROUP: struct(*keys),
        _PARTITION_ID: spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(helper_cols)
    )
    partition_stats = sorted_df.groupBy(_GROUP, _PARTITION_ID).agg(
        F.min("_serial").alias("first_serial"), F.count("*").alias("size")
    )

    offsets, rows_before = [], 0
    sorted_stats = sorted(partition_stats.collect(), key=itemgetter("first_serial"))
    for group, parts in groupby(sorted_stats, key=itemgetter(_GROUP)):
        parts = list(parts)
        group_stats = {
            _GROUP: group.asDict(),
            "_before_group": rows_before,
            "group_size": sum(part.size for part in parts),
        }
        for part in parts:
            offsets.append(
                {
                    **group_stats,
                    _PARTITION_ID: part[_PARTITION_ID],
                    "_shift": rows_before + 1 - part.first_serial,
                }
            )
            rows_before += part.size

    schema = (
        partition_stats.select(_GROUP, _PARTITION_ID).schema.toDDL()
        + ", _shift bigint, _before_group bigint, group_size bigint"
    )
    return (
        sorted_df.join(
            broadcast(create_small_dataframe(df.sparkSession, offsets, schema)),
            [_GROUP, _PARTITION_ID],
        )
        .withColumn("position", col("_serial") + col("_shift"))
        .withColumn("group_position", col("position") - col("_before_group"))
        .drop(*helper_cols, "_shift", "_before_group")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups that are usually small, such as a team's games, but may be skewed.

    Group sizes are computed once. If every group fits in a task, the operations are plain windows sharing one shuffle.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distinct: bool = False,
    ) -> "OrderedGroups":
        """Create ordered groups, range partitioning the rows if any group exceeds the size limit.

        ``distinct`` drops duplicate rows, which needs no extra shuffle unless the rows are range partitioned.
        """
        max_rows = get_max_group_rows(df.sparkSession)
        largest_group_size, total_rows = (
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        if (largest_group_size or 0) <= max_rows:
            return cls(
                df.repartition(*keys).distinct() if distinct else df, keys, order_by
            )
        source_df = df.distinct() if distinct else df
        partitioned_df = source_df.repartitionByRange(
            math.ceil(total_rows / max_rows), *ascending([*keys, *order_by])
        )
        return cls(
            partitioned_df.withColumn(_PARTITION_ID, spark_partition_id()),
            keys,
            order_by,
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; later operations see only those matching ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        df, offset = self._carry_aggregate(F.sum, lit(1))
        row_number = F.row_number().over(self._window()) + coalesce(
            offset, lit(0)
        ).cast("bigint")
        return self._with_column(df, name, row_number)

    def with_earlier_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum ``value`` over the group's preceding rows."""
        df, carried_max = self._carry_aggregate(F.max, value)
        local_max = F.max(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with_column(df, name, greatest(local_max, carried_max))

    def with_previous(
        self, name: str, columns: Sequence[str], count: int = 1
    ) -> "OrderedGroups":
        """Add an array of structs with ``columns`` from up to ``count`` preceding rows, nearest first."""
        return self._with_neighbours(name, columns, count, ascending)

    def with_following(
        self, name: str, columns: Sequence[str], count: int = 1
    ) -> "OrderedGroups":
        """Add an array of structs with ``columns`` from up to ``count`` following rows, nearest first."""
        return self._with_neighbours(name, columns, count, descending)

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_PARTITION_ID)

    @property
    def _sliced(self) -> bool:
        return _PARTITION_ID in self.rows.columns

    def _window(self, direction: Callable = ascending) -> WindowSpec:
        keys = [*self.keys, _PARTITION_ID] if self._sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*direction(self.order))

    def _with_column(self, df: DataFrame, name: str, value: Column) -> "OrderedGroups":
        return replace(self, rows=df.withColumn(name, value).drop(_CARRY))

    def _carry_aggregate(
        self, agg_func: Callable, value: Column
    ) -> tuple[DataFrame, Column]:
        """Return the DataFrame and a column that aggregates ``value`` over the group's preceding partitions."""
        if not self._sliced:
            return self.rows, lit(None)
        df = materialize(self.rows)
        prior_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_PARTITION_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partition_aggs = df.groupBy(*self.keys, _PARTITION_ID).agg(
            agg_func(value).alias(_CARRY)
        )
        return self._attach(
            df, partition_aggs.withColumn(_CARRY, agg_func(_CARRY).over(prior_window))
        ), col(_CARRY)

    def _with_neighbours(
        self, name: str, columns: Sequence[str], count: int, direction: Callable
    ) -> "OrderedGroups":
        window = self._window(direction)
        struct_list = collect_list(struct(*columns))
        local_neighbours = struct_list.over(window.rowsBetween(-count, -1))
        if not self._sliced:
            return self._with_column(self.rows, name, reverse(local_neighbours))
        df = materialize(self.rows)
        last_rows = df.withColumns(
            {
                _CARRY: struct_list.over(window.rowsBetween(1 - count, 0)),
                "_next": lead(_PARTITION_ID).over(window),
            }
        ).where(col("_next").isNull())
        prior_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*direction([_PARTITION_ID]))
            .rowsBetween(-count, -1)
        )
        carry_df = last_rows.withColumn(
            _CARRY, flatten(collect_list(_CARRY).over(prior_window))
        ).where(size(_CARRY) > 0)
        neighbours = reverse(concat(coalesce(_CARRY, array()), local_neighbours))
        return self._with_column(
            self._attach(df, carry_df), name, F.slice(neighbours, 1, count)
        )

    def _attach(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast join the carry-over values to ``df``.

        Only a partition's first group can continue from an earlier partition, so at most one row per partition is broadcast.
        """
        join_key = struct(*self.keys, _PARTITION_ID).alias(_GROUP)
        carry_lookup = carry_df.where(col(_CARRY).isNotNull()).select(join_key, _CARRY)
        return (
            df.select("*", join_key)
            .join(broadcast(carry_lookup), _GROUP, "left")
            .drop(_GROUP)
        )
