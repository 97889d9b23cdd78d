"""Co-occurrence counts: the number of owners shared by each pair of items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.operators.relational import aggregate, lookup, project

# Approximate number of one owner's items on each side of a tile.
TILE_SIZE = 256


def count_cooccurrences(
    owner_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row (item_a < item_b, owners) per co-occurring pair, given distinct (owner, item) rows.

    This is a tiled sparse matrix product. Each owner's items are hashed into buckets of roughly `tile_size`
    items, and each pair of buckets forms a tile. Nearly every owner fits in a single tile; a skewed owner
    is split into many tiles distributed across the cluster. Identical tiles are deduplicated into one
    weighted tile, and each feeds directly into the task's partial aggregation, so pairs are never
    materialized or shuffled per owner.
    """
    bucket_counts = aggregate(
        owner_items, "owner", slices=f"int(ceil(count(*) / {tile_size}))"
    )
    bucketed_df = project(
        lookup(owner_items, bucket_counts, "inner", owner="owner"),
        "*",
        slice="pmod(hash(item), slices)",
    )
    buckets = aggregate(
        bucketed_df, "owner", "slice", "slices", items="array_sort(collect_list(item))"
    )
    right_bucket_expr = "explode(sequence(slice, slices - 1))"
    left = project(
        buckets,
        "owner",
        left_slice="slice",
        right_slice=right_bucket_expr,
        left_items="items",
    )
    right = project(buckets, "owner", right_slice="slice", right_items="items")
    tiles = project(
        left.join(right, ["owner", "right_slice"]),
        "left_items",
        right_items="if(left_slice = right_slice, NULL, right_items)",
    )
    # Tiles are cheap to shuffle but expensive to count, so AQE must not coalesce their partitions by byte size.
    spark = owner_items.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    weighted_tiles = aggregate(
        tiles, "left_items", "right_items", owners="count(*)"
    ).repartition(num_partitions)
    exploded_df = project(
        weighted_tiles, "*", "posexplode(left_items) AS (position, item)"
    )
    later_items = "slice(left_items, position + 2, array_size(left_items))"
    pairs = project(
        exploded_df,
        "owners",
        "item",
        other=f"explode(coalesce(right_items, {later_items}))",
    )
    ordered_pairs = project(
        pairs, "owners", item_a="least(item, other)", item_b="greatest(item, other)"
    )
    return aggregate(ordered_pairs, "item_a", "item_b", owners="sum(owners)")
