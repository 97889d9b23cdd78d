"""Projections, aggregates and joins over SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

# Sort key for record versions. The latest version has the highest value.
LOAD_ORDER = ("loaded_at", "file_name", "entry_index")


def project(rows: DataFrame, /, *kept: str, **named: str) -> DataFrame:
    """Select the `kept` expressions, followed by the `named` expressions aliased to their keywords."""
    return rows.selectExpr(
        *kept, *(f"{expression} AS `{name}`" for name, expression in named.items())
    )


def extend(rows: DataFrame, /, **named: str) -> DataFrame:
    """Add the `named` expressions as columns, replacing columns of the same name."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in named.items()}
    )


def aggregate(rows: DataFrame, /, *keys: str, **named: str) -> DataFrame:
    """Group by `keys` and compute the `named` aggregates. With no keys, return exactly one row."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{expression} AS `{name}`") for name, expression in named.items())
    )


def explode_with_index(
    rows: DataFrame,
    array_expr: str,
    index_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode `array_expr` into one row per element, adding `index_col` and `element_col`.

    With a plain explode, Spark evaluates the array two extra times just to check whether it is empty. An outer
    explode followed by a filter returns the same rows without that overhead.
    """
    exploded_df = rows.selectExpr(
        "*", f"posexplode_outer({array_expr}) AS ({index_col}, {element_col})"
    )
    return exploded_df if keep_empty else exploded_df.filter(f"{index_col} IS NOT NULL")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = union_all(dfs)
    return aggregate(
        unioned_df, **{name: f"max(`{name}`)" for name in unioned_df.columns}
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be read without a Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row for each non-null key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    keyed_df = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    latest_expr = f"max_by(struct({value_cols}), struct({', '.join(LOAD_ORDER)}))"
    return aggregate(keyed_df, *keys, _latest=latest_expr).select(*keys, "_latest.*")


def lookup(
    rows: DataFrame, table: DataFrame, how: str = "left", /, **on: str
) -> DataFrame:
    """Join `table` to `rows`, where each `on` entry has the form ``table column=expression over rows``.

    The result has the columns of `rows` and the non-key columns of `table`. Null keys never match.

    No join hints are used: Spark broadcasts `table` only if it is below the broadcast threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions, but only when both sides read directly from their
    own shuffle, which is not true of a side just aggregated by the join key. Joining on a one-to-one function
    of the keys changes the partitioning expression and forces that shuffle on each side.
    """
    return _lookup_join(rows, table, how, on, may_be_hot=True)


def lookup_unskewed(
    rows: DataFrame, table: DataFrame, how: str = "left", /, **on: str
) -> DataFrame:
    """Run a `lookup` for rows with mostly unique join keys. Without skew handling, earlier shuffles can be reused."""
    return _lookup_join(rows, table, how, on, may_be_hot=False)


def _lookup_join(
    rows: DataFrame, table: DataFrame, how: str, on: Mapping[str, str], may_be_hot: bool
) -> DataFrame:
    join_conditions, temp_cols = [], []
    for position, (column, left_key) in enumerate(on.items()):
        right_key = f"_key_{position}"
        computed_col = f"_sought_{position}"
        table = table.withColumnRenamed(column, right_key)
        if not left_key.isidentifier():
            rows = project(rows, "*", **{computed_col: left_key})
            left_key = computed_col
        if not may_be_hot:
            join_conditions.append(f"{left_key} = {right_key}")
        elif (right_key, "bigint") in table.dtypes and (
            left_key,
            "bigint",
        ) in rows.dtypes:
            join_conditions.append(f"~{left_key} = ~{right_key}")
        else:
            join_conditions.append(
                f"binary(string({left_key})) = binary(string({right_key}))"
            )
        temp_cols += [right_key, computed_col]
    return rows.join(table, expr(" AND ".join(join_conditions)), how).drop(*temp_cols)


def repartition_small_scan(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores. Larger scans are returned without a shuffle.

    JSON compresses so well that a table which takes minutes to parse can fit in a couple of splits.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *partition_cols)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )
