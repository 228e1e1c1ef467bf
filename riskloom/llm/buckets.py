"""Pairwise comparison within arbitrarily large hash buckets, using tiles of bounded size.

A large bucket is split into blocks, and each pair of blocks forms a tile that can be processed
independently. Candidate pairs are generated in slices inside a task and never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

TILE_KEYS = ("bucket", "low_block", "high_block")
MEMBERS_PER_BLOCK = 512
PAIRS_PER_SLICE = 16_384


def explode_into_tiles(
    members: DataFrame,
    is_active: Column,
    active_blocks: Column,
    inactive_blocks: Column,
) -> DataFrame:
    """Replicate each ``(id, bucket)`` row for every tile it belongs to, adding ``block`` and the tile keys.

    Active members are paired with all others in their bucket. Inactive members are paired only with active ones.
    """
    id_hash = F.xxhash64("id")
    block = F.when(is_active, F.pmod(id_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(id_hash, inactive_blocks)
    )
    num_partners = active_blocks + F.when(is_active, inactive_blocks).otherwise(0)
    exploded_df = members.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return exploded_df.withColumns(tile_cols).drop("partner")


def iter_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs in slices, emitting each pair once."""
    tile_ids = parent_indices(offsets)
    is_high = batch["block"].to_numpy() == batch["high_block"].to_numpy()
    order = np.lexsort((is_high, tile_ids))
    ends = offsets[1:][tile_ids]
    high_starts = (
        ends - np.bincount(tile_ids[is_high], minlength=len(offsets))[tile_ids]
    )
    on_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    starts = np.where(
        on_diagonal,
        np.arange(len(tile_ids)) + 1,
        np.where(is_high[order], ends, high_starts),
    )
    pair_counts = ends - starts
    slice_offsets = run_offsets(
        run_start_mask(lengths_to_offsets(pair_counts)[:-1] // PAIRS_PER_SLICE)
    )
    for rows in map(slice, slice_offsets[:-1], slice_offsets[1:]):
        yield np.repeat(order[rows], pair_counts[rows]), order[
            concat_ranges(starts[rows], pair_counts[rows])
        ]
