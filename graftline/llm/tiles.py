"""Tiled pairwise comparison within groups of any size, using tasks of bounded size.

Members are rows with a ``group``, a ``node`` id, a ``weight`` and a ``label``. A group whose total weight exceeds one
task's capacity is split into blocks, and a tile is a pair of blocks. Members with the same label need not be compared.
Those with the group's major (highest total weight) label get dedicated blocks, which are paired only with the
remaining *open* blocks. The cost of a very large group is therefore linear in its size once most members share a label.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from graftline.operators.joins import lookup_join

TILE_KEYS = ("group", "low", "high")


def plan_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Return the ``major`` label, open block count and total block count of each group exceeding ``capacity``."""
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    major = F.max(when(col("label").isNotNull(), struct("weight", "label")))
    groups = label_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), major.alias("heaviest")
    )
    major_weight = coalesce("heaviest.weight", lit(0))
    n_open = ceil((col("total") - major_weight) / capacity)
    return groups.filter(col("total") > capacity).select(
        "group",
        col("heaviest.label").alias("major"),
        n_open.alias("n_open"),
        (n_open + ceil(major_weight / capacity)).alias("n_blocks"),
    )


def assign_all_pairs_tiles(members: DataFrame, plan: DataFrame) -> DataFrame:
    """Assign tiles so that each pair in a group is compared in exactly one tile, unless both have the major label."""
    n_partners = when(col("block") < col("n_open"), col("n_blocks")).otherwise(
        col("n_open")
    )
    return _replicate_to_tiles(
        members,
        plan,
        when(n_partners > 0, sequence(lit(0).cast("long"), n_partners - 1)),
    )


def assign_tree_tiles(members: DataFrame, plan: DataFrame) -> DataFrame:
    """Assign tiles for a cheap first pass, pairing each block only with itself and its neighbours in a binary tree."""
    block = col("block")
    neighbours = array(block, shiftright(block - 1, 1), 2 * block + 1, 2 * block + 2)
    return _replicate_to_tiles(
        members,
        plan,
        F.filter(neighbours, lambda other: other.between(0, col("n_blocks") - 1)),
    )


def candidate_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the row pairs ``i < j`` to compare in this tile."""
    blocks = tile["block"].to_numpy()
    has_label = np.asarray(tile["label"].is_valid())
    labels = tile["label"].fill_null(0).to_numpy()
    is_tile_pair = (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
    return np.triu(
        is_tile_pair & ~((labels[:, None] == labels) & has_label[:, None] & has_label),
        1,
    )


def _replicate_to_tiles(
    members: DataFrame, plan: DataFrame, partners: Column
) -> DataFrame:
    """Replicate each member once per partner block, keeping each tile's rows contiguous in one partition."""
    joined = lookup_join(members, plan, "group", "left").fillna(
        1, ["n_open", "n_blocks"]
    )
    node_hash = xxhash64("node")
    n_open = col("n_open")
    major_block = n_open + pmod(node_hash, col("n_blocks") - n_open)
    block = when(col("label") == col("major"), major_block).otherwise(
        pmod(node_hash, n_open)
    )
    exploded = joined.withColumn("block", block).select(
        *members.columns, "block", explode(partners).alias("partner")
    )
    tiles = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        tiles.drop("partner", "weight")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )
