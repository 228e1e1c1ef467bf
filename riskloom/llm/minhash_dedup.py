"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

1. Compute each document's signature without a shuffle, and merge exact duplicates.
2. Bucket documents that share a signature band. Verify each against the smallest id in its bucket,
   which connects a near-duplicate cluster of any size in linear time.
3. Search buckets that still span several components in tiles, skipping pairs that are already
   connected. Signatures filter the candidates, so only their texts are fetched.

No bucket is capped or skipped, and every edge is verified on the full texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.buckets import (
    MEMBERS_PER_BLOCK,
    TILE_KEYS,
    explode_into_tiles,
    iter_candidate_pairs,
)
from riskloom.llm.components import connected_components
from riskloom.llm.groups import map_groups
from riskloom.llm.prob_minhash import Shingles, probability_jaccard
from riskloom.llm.texts import BATCH_BYTES, TextBlock, with_block_columns
from riskloom.storage.scratch import materialize, materialize_and_release

# Skip verification if a pair's estimated similarity is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 4


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 10,000 for a pair at the threshold, and
    less than one in a billion for a pair at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5
    block_members: int = MEMBERS_PER_BLOCK

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def sketch(self, block: TextBlock) -> list:
        """Return each text's signature and whether the text contains any words."""
        shingles = Shingles.of(block, self.shingle_words)
        signature_bytes = shingles.signatures(self.slots).view(np.uint8)
        signatures = TextBlock(
            signature_bytes.ravel(),
            np.arange(len(block) + 1) * signature_bytes.shape[1],
        )
        return [signatures.to_arrow(), np.diff(shingles.offsets) > 0]

    def are_near(self, block: TextBlock, other_texts: pa.Array) -> list:
        """Return whether the two texts in each row meet the similarity threshold."""
        left, right = (
            Shingles.of(texts, self.shingle_words)
            for texts in (block, TextBlock.of(other_texts))
        )
        similarities = [
            probability_jaccard(left.of_text(row), right.of_text(row))
            for row in range(len(block))
        ]
        return [np.array(similarities) >= self.threshold]

    def likely_pairs(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-component candidate pairs that share no earlier band, highest estimated similarity first."""
        signatures = (
            TextBlock.of(batch["signature"]).data.view("<u2").reshape(-1, self.slots)
        )
        component = batch["component"].to_numpy()
        band = batch["band"].to_numpy()
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.slots)
        for a, b in iter_candidate_pairs(batch, offsets):
            is_cross_component = component[a] != component[b]
            a = a[is_cross_component]
            b = b[is_cross_component]
            slot_matches = signatures[a] == signatures[b]
            estimate = np.count_nonzero(slot_matches, axis=1) / self.slots
            candidates = np.flatnonzero(
                estimate >= self.threshold - ESTIMATE_MARGIN * std_error
            )
            first_band = (
                slot_matches[candidates]
                .reshape(-1, self.bands, self.band_slots)
                .all(axis=2)
                .argmax(axis=1)
            )
            selected = candidates[first_band == band[a[candidates]]]
            selected = selected[np.argsort(-estimate[selected])]
            yield a[selected], b[selected]

    def likely_members(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[list]:
        """Yield the rows that appear in at least one candidate pair."""
        is_candidate = np.zeros(len(batch), bool)
        for a, b in self.likely_pairs(batch, offsets):
            is_candidate[a] = is_candidate[b] = True
        yield batch.filter(is_candidate).columns

    def uniting_links(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[list]:
        """Verify candidate pairs and yield edges between components, skipping pairs already connected."""
        shingles = Shingles.of(TextBlock.of(batch["text"]), self.shingle_words)
        component = batch["component"].to_numpy()
        row_shingles = [shingles.of_text(row) for row in range(len(batch))]
        labels = component.copy()
        edges = []
        for left, right in self.likely_pairs(batch, offsets):
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                if (
                    labels[a] != labels[b]
                    and probability_jaccard(row_shingles[a], row_shingles[b])
                    >= self.threshold
                ):
                    labels[labels == labels[a]] = labels[b]
                    edges.append((component[a], component[b]))
        yield list(np.array(edges, np.int64).reshape(-1, 2).T)


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Cluster documents into connected components of pairs whose ``text`` similarity meets the threshold.

    Similarity is the probability Jaccard of word shingles weighted by their counts. Returns one row
    per ``doc_id`` with ``class_id``, the smallest id in its cluster, and ``kept``, true for that id.

    Texts without words, including null and empty ones, form singleton clusters. Rows with a null id
    are omitted. Duplicate rows are reported once, and an id with several texts can match on any of
    them. Other columns are ignored.
    """
    class_id = F.coalesce("component", "id")
    ids = docs.select(F.col("doc_id").cast("long").alias("id")).dropna().distinct()
    return ids.join(_find_duplicates(docs, minhash or MinHash()), "id", "left").select(
        F.col("id").alias("doc_id"),
        class_id.alias("class_id"),
        (class_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows that share an id are deduplicated. All rows with a null id are kept.
    """
    duplicates = _find_duplicates(docs, minhash or MinHash()).select(
        F.col("id").alias("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    deduplicated = (
        docs.filter(has_id)
        .join(duplicates, "doc_id", "anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _find_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``component`` of every ``id`` except the smallest in each cluster.

    Digests, buckets and first ids can all be hot keys. They are aggregated map-side before a shuffle,
    and joined only to materialized tables so that Spark can split skewed partitions.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        F.col("id").isNotNull()
    )
    distinct_sketches, exact_duplicates = _sketch_distinct_texts(texts, minhash)
    members = _drop_singleton_buckets(_assign_lsh_buckets(distinct_sketches, minhash))
    candidates = materialize(members.select("id").distinct())
    texts = materialize_and_release(texts.join(candidates, "id", "semi").distinct())

    pairs = members.filter("id > first").select("id", "first").distinct()
    pairs = pairs.join(texts, "id").join(texts.toDF("first", "first_text"), "first")
    verified = with_block_columns(
        pairs, minhash.are_near, "is_near boolean", ["text", "first_text"]
    ).filter("is_near")
    components = connected_components(
        verified.select("id", "first").union(exact_duplicates).toDF("a", "b")
    )

    sketches = distinct_sketches.join(candidates, "id", "semi")
    cross_edges = materialize_and_release(
        _find_cross_group_edges(
            members.filter("size > 2"), components, sketches, texts, minhash
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


def _sketch_distinct_texts(
    texts: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return one signature per distinct text that contains words, and the ``first`` id of each exact duplicate."""
    sketches = with_block_columns(
        texts, minhash.sketch, "signature binary, has_words boolean", ["text"]
    ).filter("has_words")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    size = F.octet_length("text").alias("bytes")
    sketches = materialize(sketches.select("id", "signature", digest, size))
    agg_exprs = (
        "min(id) AS id",
        "count(*) AS copies",
        "first(signature) AS signature",
        "first(bytes) AS bytes",
    )
    distinct_sketches = materialize_and_release(
        sketches.groupBy("digest").agg(*map(F.expr, agg_exprs))
    )
    duplicate_digests = materialize(
        distinct_sketches.filter("copies > 1").selectExpr("digest", "id AS first")
    )
    return distinct_sketches, sketches.join(duplicate_digests, "digest").select(
        "id", "first"
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets, and add the bucket's ``size`` and ``first`` id to the remaining rows."""
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("id").alias("first"))
        .filter("size > 1")
    )
    return materialize_and_release(
        members.join(materialize_and_release(bucket_stats), "bucket")
    )


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    band_bytes = 2 * minhash.band_slots
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    slots = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    return banded.select(
        "id", "band", F.xxhash64("band", slots).alias("bucket"), "bytes"
    )


def _find_cross_group_edges(
    members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Find edges in buckets that span several components. Each bucket's largest component needs no self-join."""
    members = members.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    load = F.greatest(
        F.lit(1 / minhash.block_members),
        F.least(F.col("bytes") / BATCH_BYTES, F.lit(1.0)),
    )
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(load).alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load")).alias("closed_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("open_blocks"),
    )
    members = members.join(
        materialize(bucket_stats.filter("open_blocks > 0")), "bucket"
    )
    members = members.join(sketches.select("id", "signature"), "id")
    tiles = explode_into_tiles(
        members,
        F.col("component") != F.col("largest"),
        F.col("open_blocks"),
        F.col("closed_blocks"),
    )
    tiles = tiles.select(*TILE_KEYS, "block", "id", "band", "component", "signature")
    candidates = map_groups(
        tiles, TILE_KEYS, minhash.likely_members, tiles.schema.toDDL()
    )
    return map_groups(
        candidates.join(texts, "id"), TILE_KEYS, minhash.uniting_links, "a long, b long"
    )
