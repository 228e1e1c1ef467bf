"""Deduplicate embeddings with random-hyperplane LSH, exact cosine similarity and connected components.

Exact duplicates are collapsed first. Each distinct vector gets one sign-bit hash code per table, and
only vectors that collide with another are shuffled to tiles. A pair is compared only in the first
table where it collides. Tiles return link counts and a spanning forest, so the output stays linear
even when a cluster of near-duplicates has quadratically many links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import list_offsets, to_list_array, matrix
from riskloom.llm.buckets import (
    MEMBERS_PER_BLOCK,
    TILE_KEYS,
    explode_into_tiles,
    iter_candidate_pairs,
)
from riskloom.llm.components import connected_components, union_components
from riskloom.llm.groups import map_groups
from riskloom.llm.texts import limit_arrow_batch_size
from riskloom.storage.scratch import materialize

# Hash bits added beyond those needed to index all vectors, to keep random collisions rare.
SPARE_BITS = 4

_ELEMENTS_PER_MATMUL = 1 << 20


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with ``tables`` independent hash codes of ``bits`` sign bits each."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough tables that the false negative rate at the threshold is at most ``miss_rate``."""
        bits = num_vectors.bit_length() + SPARE_BITS
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), seed
        )

    def codes(self, embedding: Column | str) -> Column:
        def hash_vectors(column: pa.Array) -> pa.Array:
            vectors = _to_scaled_matrix(column)
            planes = np.random.default_rng(self.seed).standard_normal(
                (vectors.shape[1], self.tables, self.bits)
            )
            codes = [
                (vectors @ planes[:, table] > 0) @ (1 << np.arange(self.bits))
                for table in range(self.tables)
            ]
            return to_list_array(
                np.arange(len(vectors) + 1) * self.tables,
                np.column_stack(codes).ravel(),
            )

        return F.arrow_udf(hash_vectors, "array<long>")(embedding)


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    seed: int = 42,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and cosine similarity >= ``threshold``.

    Returns, per input row, ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest reachable id) and ``kept``. Similarities are exact, in double precision, so there are
    no false positives; a true link is missed with probability at most ``miss_rate``.

    A row is never linked if its id or label is null or its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths are not compared. Duplicate rows link
    to each other, and links of different vectors sharing an id are combined. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    limit_arrow_batch_size(embeddings.sparkSession)
    vector, label = F.col("embedding"), F.col("label")
    is_valid = (
        F.col("vec_id").isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    )
    digest = F.struct(
        F.xxhash64(label, vector).alias("high"),
        F.xxhash64(F.size(vector), vector, label).alias("low"),
    )
    keyed = embeddings.select(
        "vec_id", vector, label, F.when(is_valid, digest).alias("content")
    )

    distinct = (
        keyed.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min("vec_id").cast("long").alias("id"),
            F.count("*").alias("copies"),
            F.first(label).alias("label"),
            F.first(vector).alias("embedding"),
        )
    )
    planes = Hyperplanes.sized_for(embeddings.count(), threshold, miss_rate, seed)
    distinct = materialize(distinct.withColumn("codes", planes.codes("embedding")))

    compare = partial(_compare_tile_vectors, threshold)
    matches = materialize(
        map_groups(
            _assign_tiles(distinct, block_members),
            TILE_KEYS,
            compare,
            "id long, links long, root long",
        )
    )
    components = connected_components(
        matches.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    linked = distinct.join(
        matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    linked = linked.join(components, "id", "left").select(
        "content",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    # Exclude invalid rows from the join to avoid skew on the null join key.
    joined = keyed.filter(F.col("content").isNotNull()).join(
        materialize(linked.filter("n_links > 0")), "content", "left"
    )
    return joined.unionByName(
        keyed.filter(F.col("content").isNull()), allowMissingColumns=True
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _assign_tiles(vectors: DataFrame, block_members: int) -> DataFrame:
    """Assign vectors that share an LSH bucket to tiles. Bucket sizes are counted without the embeddings."""
    bucket = F.xxhash64("label", F.size("embedding"), "table", "code").alias("bucket")
    members = vectors.select("*", F.posexplode("codes").alias("table", "code")).select(
        "id", "table", bucket
    )
    candidate_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1")
    )
    members = members.join(candidate_buckets, "bucket").join(
        vectors.drop("content"), "id"
    )
    return explode_into_tiles(
        members, F.lit(True), F.ceil(F.col("count") / block_members), F.lit(0)
    )


def _compare_tile_vectors(
    threshold: float, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list]:
    """Yield the id, linked row count and local component root of each row with a match in its tile."""
    vectors = _to_scaled_matrix(rows["embedding"])
    codes = matrix(rows["codes"])
    ids, copies, table = (rows[name].to_numpy() for name in ("id", "copies", "table"))
    label = rows["label"].dictionary_encode().indices.to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(_ELEMENTS_PER_MATMUL // vectors.shape[1], 1)
    link_counts, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for left, right in iter_candidate_pairs(rows, offsets):
        is_first_collision = (codes[left] == codes[right]).argmax(axis=1) == table[left]
        candidates = np.flatnonzero(is_first_collision & (label[left] == label[right]))
        for start in range(0, len(candidates), batch_size):
            a = left[candidates[start : start + batch_size]]
            b = right[candidates[start : start + batch_size]]
            is_similar = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= threshold
            )
            a, b = a[is_similar], b[is_similar]
            np.add.at(link_counts, np.append(a, b), copies[np.append(b, a)])
            roots = union_components(roots, a, b)
    yield [column[link_counts > 0] for column in (ids, link_counts, ids[roots])]


def _to_scaled_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    lengths = np.diff(list_offsets(column))
    vectors = np.zeros((len(lengths), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = column.flatten().to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
