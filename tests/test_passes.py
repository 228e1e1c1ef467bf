"""Test how many times the expensive jobs scan and shuffle the transactions."""

import pytest

from riskloom.jobs.feature_store import FeatureStore
from riskloom.operators.labels import build_training_table
from riskloom.operators.ranking import with_average_ranks
from riskloom.plans import encoding, exploration, features
from riskloom.sources.tables import read_table
from riskloom.storage import filesystem


@pytest.mark.parametrize(
    ("query", "most"),
    [(exploration.profile_transactions, 7), (encoding.encode_transactions, 5)],
    ids=["profile", "encode"],
)
def test_scan_count_is_within_limit(spark, medium_dir, executed_plans, query, most):
    query(spark, medium_dir).collect()
    assert (
        0
        < sum(plan.count("raw_transactions.parquet") for plan in executed_plans())
        <= most
    )


@pytest.mark.usefixtures("as_if_large")
def test_prepare_transactions_joins_customers_once(spark, sample_dir, executed_plans):
    features.prepare_transactions(spark, sample_dir)
    plans = executed_plans()
    assert sum(plan.count("raw_transactions.parquet") for plan in plans) == 2
    assert sum(plan.count("Left keys [2]: [customer_id#") for plan in plans) == 1


def test_build_training_table_runs_two_actions(spark, sample_dir, executed_plans):
    assert (
        build_training_table(
            read_table(spark, sample_dir, "labeled_transactions")
        ).label_source
        == "given"
    )
    assert len(executed_plans()) == 2


def test_ranking_multiple_columns_runs_no_extra_actions(spark, executed_plans):
    with_average_ranks(
        spark.range(9).selectExpr("id AS a", "id % 2 AS b", "id % 3 AS c"),
        ["a", "b", "c"],
    )
    assert len(executed_plans()) == 3


def test_deduplication_skips_previous_loads_for_new_ids(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "transaction_feed")
    store.build(feed_df.filter("false"))
    for load_filter in ("message_id BETWEEN 10 AND 19", "message_id < 10"):
        store.merge(feed_df.filter(load_filter))
    manifest_reads = []
    read_bytes = filesystem.read_bytes
    monkeypatch.setattr(
        filesystem,
        "read_bytes",
        lambda *args: manifest_reads.append(args[1]) or read_bytes(*args),
    )
    assert (
        store._unseen(feed_df.filter("message_id BETWEEN 20 AND 29")).count() == 10
        and len(manifest_reads) == 1
    )
    assert store._unseen(feed_df.filter("message_id BETWEEN 19 AND 29")).count() == 10
