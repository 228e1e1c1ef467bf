"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are counted over all labelled documents. The weights are trained on executors,
on shards of a bounded sample, and then calibrated. Prediction is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal
from riskloom.llm.arrays import (
    run_start_mask,
    list_offsets,
    to_list_array,
    matrix,
    parent_indices,
    run_offsets,
)
from riskloom.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from riskloom.llm.groups import map_groups
from riskloom.llm.texts import TextBlock, limit_arrow_batch_size, with_block_columns
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# N-grams are hashed to this many bits, which bounds the model size regardless of corpus size.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

SAMPLE_ROWS = 6000
SHARD_ROWS = 750
CALIBRATION_STRIDE = 5

_BLOCK_BYTES = 128 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per language; ``slots`` maps features to its columns."""

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        return SparseRows(rows.offsets, self.slots[rows.features], rows.values).times(
            self.weights
        )

    def predict(self, block: TextBlock) -> list:
        """Return the most likely language of each text and its probability, or ``und`` and 0 if empty."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(block)), np.zeros(len(block))]
        probs = softmax(
            self.logits(tf_idf(ngram_counts(block), self.idf)) / self.temperature
        )
        is_nonempty = np.diff(block.offsets) > 0
        labels = pa.array([UNDETERMINED, *self.languages])
        return [
            labels.take((probs.argmax(axis=1) + 1) * is_nonempty),
            probs.max(axis=1) * is_nonempty,
        ]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, optimizer: Ftrl | None = None
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. Rows with a null ``lang`` or no letters are ignored.

    At most ``sample_rows`` distinct full texts are sampled by hash, balanced across languages where
    there is enough data. A fifth of them is held out for temperature calibration. The model does
    not depend on row order. If there are no valid rows, the model has no languages.
    """
    rows = labelled.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    rows = rows.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    # Hash each text to a value between 0 and 1 for deterministic sampling.
    rows = rows.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    agg_exprs = (
        "count(*) AS rows",
        "approx_count_distinct(draw) AS texts",
        "min(draw) AS lowest_draw",
    )
    lang_stats, doc_freqs = run_concurrently(
        labelled.sparkSession,
        rows.groupBy("lang").agg(*map(F.expr, agg_exprs)).collect,
        lambda: _document_frequencies(rows),
    )
    idf = (
        np.log((1 + sum(stats.rows for stats in lang_stats)) / (1 + doc_freqs)) + 1
    ).astype(np.float32)
    slots = np.zeros(NUM_FEATURES, np.int32)
    if not lang_stats:
        return LanguageModel([], idf, slots, np.zeros((0, 1), np.float32))

    languages = sorted(stats.lang for stats in lang_stats)
    sample = materialize(
        _with_features(
            _stratified_sample(rows, lang_stats, sample_rows), idf, languages
        )
    )
    is_holdout = F.col("number") % CALIBRATION_STRIDE == 0
    num_shards = math.ceil(
        min(sample_rows, sum(stats.texts for stats in lang_stats)) / SHARD_ROWS
    )
    features, weights = _fit_weights(
        sample.filter(~is_holdout), len(languages), num_shards, optimizer or Ftrl()
    )
    slots[features] = np.arange(1, len(features) + 1)
    model = LanguageModel(languages, idf, slots, weights)
    return replace(
        model, temperature=_calibrate_temperature(sample.filter(is_holdout), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. Duplicate rows are preserved.
    """
    text = F.make_valid_utf8("text")
    inputs = [F.when(has_letter(text), text)]
    return with_block_columns(
        docs, model.predict, "lang_pred string, score double", inputs, _BLOCK_BYTES
    )


def ngram_counts(block: TextBlock) -> SparseRows:
    """Count the hashed character n-grams in each lower-cased text."""
    lowered = pc.utf8_lower(block.to_arrow().view(pa.large_string()))
    code_points = np.frombuffer(
        TextBlock.of(lowered).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    row_keys = np.arange(len(block) + 1, dtype=np.uint32) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], pc.utf8_length(lowered).to_numpy())

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        key = char_row_keys[offset:] | hashes >> (32 - FEATURE_BITS)
        key[char_row_keys[offset:] != char_row_keys[: len(key)]] = _NO_NGRAM
        keys.append(key)
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(run_start_mask(keys[: np.searchsorted(keys, _NO_NGRAM)]))
    entries = keys[runs[:-1]]
    return SparseRows(
        np.searchsorted(entries, row_keys),
        (entries & (NUM_FEATURES - 1)).astype(np.int32),
        np.diff(runs),
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency and L2-normalized rows."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values * values)).astype(np.float32)
    return SparseRows(
        counts.offsets, counts.features, values / norms[parent_indices(counts.offsets)]
    )


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for _, block in TextBlock.of(batch["text"]).split(_BLOCK_BYTES):
                np.add.at(doc_freqs, ngram_counts(block).features, 1)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    limit_arrow_batch_size(rows.sparkSession)
    partial_counts = rows.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), NUM_FEATURES
    )


def _stratified_sample(rows: DataFrame, lang_stats: list[Row], limit: int) -> DataFrame:
    """Sample distinct texts by language, adding ``number``, a 1-based row number within each language."""
    stats_by_lang = {
        stats.lang: [stats.lowest_draw, stats.texts] for stats in lang_stats
    }
    stats_col = nested_literal(stats_by_lang, "map<string, array<double>>")[
        F.col("lang")
    ]
    # Estimate each text's 0-based rank by hash among the distinct texts of its language.
    ranked = rows.select(
        "text", "lang", ((F.col("draw") - stats_col[0]) * stats_col[1]).alias("place")
    )
    ranked = ranked.filter(
        F.col("place")
        <= _compute_language_quota([stats.texts for stats in lang_stats], limit)
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return (
        ranked.distinct()
        .orderBy("place", "lang")
        .limit(limit)
        .withColumn("number", row_number)
    )


def _with_features(
    sample: DataFrame, idf: np.ndarray, languages: list[str]
) -> DataFrame:
    def vectorize(block: TextBlock) -> list[pa.Array]:
        tfidf = tf_idf(ngram_counts(block), idf)
        return [
            to_list_array(tfidf.offsets, tfidf.features),
            to_list_array(tfidf.offsets, tfidf.values),
        ]

    label = (
        F.array_position(nested_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    vectors = with_block_columns(
        sample,
        vectorize,
        "features array<int>, values array<float>",
        ["text"],
        _BLOCK_BYTES,
    )
    return vectors.select("number", label.alias("label"), "features", "values")


def _to_sparse_rows(features: pa.ListArray, values: pa.ListArray) -> SparseRows:
    return SparseRows(
        list_offsets(features),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def _fit_weights(
    sample: DataFrame, num_classes: int, num_shards: int, optimizer: Ftrl
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with nonzero fitted weights, and the weight matrix with a leading zero column."""

    def fit_shards(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[list]:
        for shard_slice in map(slice, offsets[:-1], offsets[1:]):
            shard = rows[shard_slice].sort_by(
                [("number", "ascending"), ("label", "ascending")]
            )
            vectors = _to_sparse_rows(shard["features"], shard["values"])
            features, z, sqrt_n = optimizer.run(
                vectors, shard["label"].to_numpy(), num_classes
            )
            yield [
                np.tile(features, num_classes),
                np.arange(num_classes).repeat(len(features)),
                z.ravel(),
                sqrt_n.ravel(),
            ]

    # Assign runs of consecutive row numbers round-robin so each shard gets a similar language mix.
    sharded = sample.withColumn(
        "shard", F.expr(f"number div {CALIBRATION_STRIDE} % {num_shards}")
    )
    shard_states = map_groups(
        sharded,
        ["shard"],
        fit_shards,
        "feature int, label int, z double, root_n double",
    )
    totals = shard_states.groupBy("feature", "label").agg(
        F.sum("z").alias("z"), F.sum("root_n").alias("root_n")
    )
    feature, label, z, sqrt_n = (
        column.to_numpy()
        for column in totals.filter(F.abs("z") > optimizer.l1).toArrow()
    )
    features, slot = np.unique(feature, return_inverse=True)
    weights = np.zeros((num_classes, len(features) + 1), np.float32)
    weights[label, slot + 1] = optimizer.weights(z, sqrt_n)
    return features, weights


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    def compute_logits(features: pa.Array, values: pa.Array) -> pa.Array:
        logits = model.logits(_to_sparse_rows(features, values))
        return to_list_array(
            np.arange(len(logits) + 1) * logits.shape[1], logits.ravel()
        )

    table = holdout.select(
        "label", F.arrow_udf(compute_logits, "array<double>")("features", "values")
    ).toArrow()
    return (
        fit_temperature(matrix(table[1].combine_chunks()), table[0].to_numpy())
        if len(table)
        else 1.0
    )


def _compute_language_quota(sizes: list[int], limit: int) -> float:
    """Return the per-language row cap that totals ``limit`` when smaller languages are included in full."""
    for num_allocated, size in enumerate(sorted(sizes)):
        quota = limit / (len(sizes) - num_allocated)
        if size > quota:
            break
        limit -= size
    return quota
