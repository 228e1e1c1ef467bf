"""Deterministic holdout and cross-validation splits of customers, independent of partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.operators.quantiles import compute_order_statistics
from riskloom.operators.ranking import with_group_positions
from riskloom.schema import CUSTOMER_KEY, TARGET

# Default holdout fraction, holdout seed and number of cross-validation folds.
TEST_FRACTION = 0.2
SEED = 42
NUM_FOLDS = 3

_MAX_DRAWS = 8


def holdout_split(
    customers: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``in_test``, true for exactly ``test_share`` of the customers, rounded up.

    Each customer id is hashed with the seed, and the lowest hashes form the test set. Finding the
    cutoff needs no sort. ``randomSplit`` would give neither the exact size nor the same customers
    after a repartition.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def get_cutoff_positions(count: int) -> range:
        test_size = math.ceil(Fraction(repr(test_share)) * count)
        return range(test_size - 1, min(test_size + 1, count))

    for attempt in range(_MAX_DRAWS):
        digest = F.xxhash64(F.lit(seed), F.lit(attempt), CUSTOMER_KEY)
        hash_value = F.shiftrightunsigned(digest, 11).cast("double")
        stats = compute_order_statistics(
            customers.select(hash_value.alias("draw")), ["draw"], get_cutoff_positions
        ).get("draw")
        cutoff_values = sorted(stats.at.values()) if stats else [0.0]
        # A hash collision at the cutoff would change the test size, so retry with a new salt.
        if len(set(cutoff_values)) == len(cutoff_values):
            return customers.withColumn("in_test", hash_value <= cutoff_values[0])
    raise InvalidInputError("a holdout split needs one row per customer")


def assign_stratified_folds(
    customers: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a zero-based ``fold`` by splitting each class, ordered by customer id, into equal chunks."""
    positions_df = with_group_positions(customers, [TARGET], [CUSTOMER_KEY])
    return positions_df.select(
        *customers.columns, F.expr(f"int({num_folds} * place div group_size) AS fold")
    )
