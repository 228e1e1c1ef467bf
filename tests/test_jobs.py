"""End-to-end tests for the batch jobs, from input paths to published outputs."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import (
    InvalidInputError,
    MissingInputError,
    ModelNotFoundError,
    OneClassError,
)
from riskloom.functions.columns import create_local_df
from riskloom.jobs import release, score
from riskloom.jobs.encode import apply_preprocessor, encode_with_woe
from riskloom.jobs.feature_store import FeatureStore
from riskloom.jobs.prepare import prepare
from riskloom.jobs.profile import profile
from riskloom.jobs.retrain import retrain
from riskloom.jobs.train import train
from riskloom.operators import evidence
from riskloom.operators.customers import attach_customer_stats, rfm_measures
from riskloom.operators.importance import compute_feature_importance
from riskloom.operators.metrics import METRICS
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.segments import Segmentation
from riskloom.operators.timeline import with_time_features
from riskloom.operators.tuning import C_VALUES
from riskloom.plans import (
    encoding,
    encoding_sql,
    exploration_sql,
    features,
    features_sql,
    files,
    files_sql,
    labeling,
    labeling_sql,
    training,
)
from riskloom.plans.shared_sql import (
    PILOT,
    RAW,
    TRAINING_CUSTOMERS,
    VALIDATED_REQUESTS,
    aggregate_by_customer,
    with_risk_scores,
    with_customer_stats,
    with_rank_label,
)
from riskloom.schema import AMOUNT_STATS, EXPORT_HEADER, FEATURES, TARGET
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.requests import REQUEST_FIELDS
from riskloom.sources.tables import (
    ReadOptions,
    read_table,
    read_transactions,
    table_path,
)
from riskloom.storage import filesystem
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import VersionedFolder
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows_equal, query_to_pandas


def stop(*_, **__):
    raise InterruptedError


def assert_test_set_held_out(customers_pdf: pd.DataFrame) -> None:
    """Assert that C was tuned and the scoring model was fitted on exactly the customers outside the test set."""
    train_pdf = customers_pdf[~customers_pdf.in_test]
    assert customers_pdf.in_test.sum() == -(-len(customers_pdf) // 5)
    mean_aucs = [
        np.mean([auc for auc in brute_force.fold_aucs(train_pdf, c) if auc is not None])
        for c in C_VALUES
    ]
    best_c = C_VALUES[np.argmax(np.round(mean_aucs, 12))]
    assert set(customers_pdf.best_c) == {best_c}
    expected = brute_force.sigmoid(
        brute_force.fit_and_predict_margins(train_pdf, customers_pdf, best_c)
    )
    np.testing.assert_allclose(customers_pdf.risk_score, expected, atol=1e-7)


def test_profile_publishes_every_report(spark, awkward_dir, tmp_path):
    version = profile(spark, table_path(awkward_dir, "raw_transactions"), str(tmp_path))
    report_queries = {
        "summary": exploration_sql.COLUMN_SUMMARY_SQL,
        "correlations": exploration_sql.CORRELATION_MATRIX_SQL,
        "histograms": exploration_sql.AMOUNT_HISTOGRAMS_SQL,
        "densities": exploration_sql.AMOUNT_DENSITY_SQL,
        "value_counts": exploration_sql.CATEGORY_COUNTS_SQL,
        "box_statistics": exploration_sql.AMOUNT_BOX_STATS_SQL,
        "outliers": exploration_sql.AMOUNT_OUTLIERS_SQL,
    }
    assert set(version.notes["reports"]) == {*report_queries, "preview"}
    for name, sql in report_queries.items():
        assert_matches_sql(spark.read.parquet(version.path(name)), sql, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(version.path("preview")),
        "FROM raw_transactions LIMIT 5",
        awkward_dir,
    )


def test_profile_infers_schema_for_arbitrary_csv(spark, tmp_path):
    (tmp_path / "data.csv").write_text("name,unit.price,value\na,1,x\nb,NA,y\n,3,z\n")
    version = profile(
        spark, f"{tmp_path}/data.csv", f"{tmp_path}/out", ReadOptions(schema=None)
    )
    assert version.notes["reports"] == ["summary", "correlations", "preview"]
    assert_rows_equal(
        spark.read.parquet(version.path("summary")).select(
            "column_name", "kind", "missing_count", "q2"
        ),
        [
            ("name", "text", 1, None),
            ("unit.price", "number", 1, 2.0),
            ("value", "text", 0, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_prepare_publishes_rows_ranking_matrix_and_counts(spark, awkward_dir, tmp_path):
    version = prepare(spark, table_path(awkward_dir, "raw_transactions"), str(tmp_path))
    df = read_transactions(spark, str(tmp_path))
    assert_matches_sql(
        df.select(
            "transaction_id",
            "amount",
            "transaction_start_time",
            "transaction_hour",
            *AMOUNT_STATS,
        ),
        f"""SELECT transaction_id, amount, started_at AS transaction_start_time,
            hour(started_at)::INT AS transaction_hour, {", ".join(AMOUNT_STATS)} FROM {with_customer_stats(RAW)}""",
        awkward_dir,
    )

    labels_df = labeling.kmeans_segments(spark, awkward_dir).select(
        "customer_id", TARGET
    )
    enriched_df = with_time_features(
        attach_customer_stats(read_table(spark, awkward_dir, "raw_transactions"))
    )
    labeled_df = materialize(enriched_df.join(labels_df, "customer_id", "left"))
    assert_rows_equal(
        df.select("transaction_id", TARGET),
        labeled_df.select("transaction_id", TARGET).collect(),
    )
    segmentation = Segmentation.from_table(
        spark.read.parquet(version.path("segment_centers"))
    )
    assert_rows_equal(
        segmentation.label(rfm_measures(labeled_df))
        .select("customer_id", TARGET)
        .dropna(),
        labels_df.collect(),
    )
    assert_rows_equal(
        spark.read.parquet(version.path("feature_ranking")),
        compute_feature_importance(labeled_df).collect(),
    )

    matrix_df = spark.read.parquet(version.path("matrix")).drop(TARGET)
    matrix_df = matrix_df.toDF(
        *matrix_df.columns[:-2], "category_flags", "channel_flags"
    )
    assert_matches_sql(matrix_df, encoding_sql.ENCODED_TRANSACTIONS_SQL, awkward_dir)
    layout_df = Preprocessor.load(spark, version.path("preprocessor")).layout()
    assert_matches_sql(layout_df, encoding_sql.MATRIX_LAYOUT_SQL, awkward_dir)

    encoded_version = apply_preprocessor(
        spark,
        table_path(awkward_dir, "raw_transactions"),
        str(tmp_path),
        f"{tmp_path}/again",
    )
    encoded_df = spark.read.parquet(encoded_version.path("matrix"))
    assert_rows_equal(
        encoded_df.select(encoded_df.columns[: len(matrix_df.columns)]),
        matrix_df.collect(),
    )

    counts = [
        version.notes[name]
        for name in ("rows", "columns", "high_risk_rows", "low_risk_rows")
    ]
    assert counts == [
        df.count(),
        21,
        df.where("is_high_risk = 1").count(),
        df.where("is_high_risk = 0").count(),
    ]


def test_prepare_preserves_string_values_including_empty_strings(spark, awkward_dir):
    string_columns = ["transaction_id", "customer_id", "product_category", "channel_id"]
    df = features.prepare_transactions(spark, awkward_dir).select(string_columns)
    assert_matches_sql(
        df, f"SELECT {', '.join(string_columns)} FROM raw_transactions", awkward_dir
    )


def test_job_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        prepare(spark, f"{tmp_path}/absent.csv", f"{tmp_path}/out")
    (tmp_path / "data.csv").write_text("CustomerId,Amount\na,1\n")
    with pytest.raises(InvalidInputError, match="transaction_id"):
        prepare(spark, f"{tmp_path}/data.csv", f"{tmp_path}/out")
    with pytest.raises(
        InvalidInputError, match="transaction_start_time or transaction_time"
    ):
        train(spark, f"{tmp_path}/data.csv", f"{tmp_path}/models")
    with pytest.raises(MissingInputError, match="no preprocessor"):
        apply_preprocessor(
            spark, f"{tmp_path}/data.csv", f"{tmp_path}/absent", f"{tmp_path}/out"
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["data.csv"]


@pytest.mark.parametrize("job", ["profile", "prepare", "train", "predict"])
def test_unclosed_quote_rejects_only_the_malformed_line(
    spark, awkward_dir, tmp_path, job
):
    # Synthetic transactions for 60 customers. The first, a middle and the last line have an unclosed quote.
    lines = [
        f"t{n},b,a,c{n},XTS,1,{chr(34) * (n in (0, 30, 59))}airtime,web,{n * n},1,2024-01-{n % 28 + 1:02} 00:00:00,2"
        for n in range(60)
    ]
    input_path = f"{tmp_path}/data.csv"
    output_path = f"{tmp_path}/out"
    (tmp_path / "data.csv").write_text("\n".join([",".join(EXPORT_HEADER), *lines]))

    def run_job_and_count_rows(options: ReadOptions) -> int:
        if job == "profile":
            return (
                spark.read.parquet(
                    profile(spark, input_path, output_path, options).path("summary")
                )
                .first()
                .row_count
            )
        if job == "prepare":
            return prepare(spark, input_path, output_path, options).notes["rows"]
        if job == "train":
            return train(spark, input_path, output_path, options=options).record[
                "customers"
            ]
        version = score.predict(
            spark,
            input_path,
            table_path(awkward_dir, "risk_models"),
            output_path,
            options,
        )
        return spark.read.parquet(version.path("predictions")).count()

    with pytest.raises(
        InvalidInputError, match="data.csv, line 2: a quote is unclosed"
    ):
        run_job_and_count_rows(ReadOptions())
    assert run_job_and_count_rows(ReadOptions(bad_lines=f"{tmp_path}/bad")) == 57
    rejected_df = spark.read.parquet(
        VersionedFolder(spark, f"{tmp_path}/bad").current().path("rejected")
    )
    assert_rows_equal(
        rejected_df.select("line_no", "problem"),
        [(2, "quoting"), (32, "quoting"), (61, "quoting")],
    )


def test_predict_with_time_format_reports_unparseable_timestamps(
    spark, awkward_dir, tmp_path
):
    rows = [
        "a,1,30/12/2025",
        "b,NA,28/12/2025",
        "c,1,31/02/2025",
        "c,1,1/12/2025",
        "d,1,",
        ",1,soon",
    ]
    (tmp_path / "data.csv").write_text(
        "\n".join(["CustomerId,Amount,TransactionStartTime", *rows])
    )
    paths = (
        f"{tmp_path}/data.csv",
        table_path(awkward_dir, "risk_models"),
        f"{tmp_path}/out",
    )
    versions = [
        score.predict(spark, *paths, ReadOptions(time_format=fmt))
        for fmt in (None, "DD/MM/YYYY")
    ]
    assert [
        (v.notes["unreadable_times"], v.notes["unscored_customers"]) for v in versions
    ] == [(5, 4), (3, 3)]
    assert_rows_equal(
        spark.read.parquet(versions[1].path("predictions")).select(
            "customer_id", "recency_days", "unscored_reason"
        ),
        [
            ("a", 1, None),
            ("b", 3, "no_amount"),
            ("c", None, "no_time"),
            ("d", None, "no_time"),
        ],
    )


def test_saved_woe_reproduces_encoding_and_information_values_are_ranked(
    spark, awkward_dir, tmp_path, monkeypatch
):
    version = encode_with_woe(
        spark, table_path(awkward_dir, "labeled_transactions"), str(tmp_path)
    )
    woe_pdf = query_to_pandas(encoding_sql.EVIDENCE_WEIGHTS_SQL, awkward_dir)
    expected_iv = (
        ((woe_pdf.p - woe_pdf.q) * woe_pdf.weight).groupby(woe_pdf.feature).sum()
    )
    actual_iv = version.notes["information_values"]
    assert actual_iv == pytest.approx(expected_iv.to_dict())
    assert list(actual_iv.values()) == pytest.approx(
        sorted(actual_iv.values(), reverse=True)
    )
    assert [
        row.feature for row in encoding.information_values(spark, awkward_dir).collect()
    ] == list(actual_iv)

    monkeypatch.setattr(evidence, "INLINE_BINS", 6)
    enriched_df = attach_customer_stats(
        with_time_features(read_table(spark, awkward_dir, "labeled_transactions"))
    )
    published_df = spark.read.parquet(version.path("encoded"))
    encoder = evidence.EvidenceWeights.load(spark, version.path("evidence"))
    assert_rows_equal(
        encoder.encode(enriched_df).select(published_df.columns), published_df.collect()
    )


def test_retraining_promotes_challenger_only_if_auc_improves(spark, medium_dir):
    champion_pdf = query_to_pandas(
        f"SELECT * EXCLUDE ({TARGET}) FROM {with_risk_scores(TRAINING_CUSTOMERS)}",
        medium_dir,
    )
    customers_pdf = (
        training.retrain_and_promote(spark, medium_dir)
        .toPandas()
        .merge(champion_pdf, how="outer")
    )
    np.testing.assert_allclose(customers_pdf.old_score, customers_pdf.risk_score)
    assert_test_set_held_out(customers_pdf.assign(risk_score=customers_pdf.new_score))
    test_pdf = customers_pdf[customers_pdf.in_test]
    run = customers_pdf.iloc[0]
    assert run.old_auc == pytest.approx(
        brute_force.auc(test_pdf.margin, test_pdf[TARGET])
    )
    assert run.new_auc == pytest.approx(
        brute_force.auc(test_pdf.new_score, test_pdf[TARGET])
    )
    assert (
        run.latest_version
        == query_to_pandas("FROM risk_models", medium_dir).model_version.max() + 1
    )
    assert run.old_version == run.model_version
    assert run.serving_version == (
        run.latest_version if run.new_auc > run.old_auc else run.old_version
    )


def test_challenger_with_equal_auc_is_registered_but_not_promoted(
    spark, awkward_dir, tmp_path
):
    input_path = table_path(awkward_dir, "labeled_transactions")
    registry = ModelRegistry(spark, str(tmp_path))
    train(spark, input_path, registry.path)
    comparison = retrain(spark, input_path, registry.path)
    assert comparison.new_auc == comparison.old_auc
    assert (registry.serving().version, registry.latest().version) == (1, 2)


def test_training_on_provided_labels(spark, medium_dir):
    labeled_pdf = query_to_pandas(labeling_sql.TRAINING_TABLE_SQL, medium_dir)
    customers_pdf = (
        training.train_risk_model(spark, medium_dir)
        .toPandas()
        .merge(labeled_pdf, how="outer")
    )
    assert len(customers_pdf) == len(labeled_pdf)
    assert_test_set_held_out(customers_pdf)
    test_pdf = customers_pdf[customers_pdf.in_test]
    assert list(customers_pdf.test_auc.unique()) == [
        pytest.approx(brute_force.auc(test_pdf.risk_score, test_pdf[TARGET]))
    ]
    assert list(customers_pdf.predicted) == list(customers_pdf.risk_score > 0.5)

    record = training.train_and_evaluate(spark, medium_dir).first()
    confusion_matrix = test_pdf.groupby(["predicted", TARGET]).size()
    assert {
        (1, 1): record.tp,
        (1, 0): record.fp,
        (0, 1): record.fn,
        (0, 0): record.tn,
    } == confusion_matrix.to_dict()
    assert (record.label_source, record.customers, record.positives) == (
        "given",
        len(labeled_pdf),
        labeled_pdf[TARGET].sum(),
    )


def test_training_recovers_rank_proxy_labels_on_test_set(spark, medium_dir, caplog):
    record = training.train_with_proxy_target(spark, medium_dir).first()
    assert (
        record.label_source == "rank"
        and 0.08 < record.positives / record.customers < 0.12
    )
    assert (
        record.tp + record.fp + record.fn + record.tn
        == record.test_customers
        == -(-record.customers // 5)
    )
    pilot_pdf = query_to_pandas(
        f"SELECT *, rank_label AS {TARGET} FROM {with_rank_label(aggregate_by_customer(PILOT))}",
        medium_dir,
    )
    pilot_pdf = pilot_pdf.dropna(subset=list(FEATURES))
    assert (
        record.roc_auc
        >= brute_force.auc(
            brute_force.fit_and_predict_margins(pilot_pdf, pilot_pdf, 1.0),
            pilot_pdf[TARGET],
        )
        - 0.07
    )
    assert record.roc_auc > 0.9
    assert f"the rank proxy gave {record.positives} instead" in caplog.text


def test_each_training_run_registers_new_version_with_metrics(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    previous_model = registry.register(
        ModelRegistry(spark, table_path(awkward_dir, "risk_models")).latest()
    )
    run = train(
        spark,
        table_path(awkward_dir, "labeled_transactions"),
        str(tmp_path),
        alias="production",
    )
    assert (
        registry.all_models() == [previous_model, run.model]
        and registry.serving().version == 2
    )
    registry_row = registry.table().where("model_version = 2").first()
    assert all(registry_row[name] == run.record[name] for name in ("best_c", *METRICS))
    assert json.loads(registry_row.run_record) == run.record


def test_training_on_single_class_raises_and_registers_no_model(spark, tmp_path):
    rows = [(f"c{n}", n, "2024-01-01 00:00:00", 1) for n in range(10)]
    df = create_local_df(
        spark,
        rows,
        "customer_id string, amount double, transaction_time string, is_high_risk int",
    )
    df.write.parquet(f"{tmp_path}/table")
    with pytest.raises(OneClassError):
        train(spark, f"{tmp_path}/table", f"{tmp_path}/models")
    assert not (tmp_path / "models").exists()


def test_exports_to_published_model_end_to_end(spark, medium_dir):
    customers_pdf = files.exports_to_published_model(spark, medium_dir).toPandas()
    assert_test_set_held_out(customers_pdf)
    lines_pdf = query_to_pandas(files_sql.INGESTED_LINES_SQL, medium_dir)
    np.testing.assert_allclose(
        customers_pdf.total_amount,
        lines_pdf.groupby("customer_id").amount.sum()[customers_pdf.customer_id],
    )
    mean_spend = customers_pdf.groupby("cluster_label").total_amount.mean()
    assert mean_spend[1] < mean_spend[0] and list(customers_pdf[TARGET]) == list(
        customers_pdf.cluster_label
    )


def test_interrupted_release_resumes_at_training_unless_exports_changed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    exports_path, registry_path, output_path = (
        f"{tmp_path}/{name}" for name in ("exports", "models", "out")
    )
    lines_df = read_table(spark, awkward_dir, "export_lines")
    lines_df.write.parquet(exports_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "train", stop)
        release.release_model(spark, exports_path, registry_path, output_path)

    monkeypatch.setattr(release, "prepare", stop)
    assert (
        release.release_model(spark, exports_path, registry_path, output_path).notes[
            "model_version"
        ]
        == 1
    )
    assert len(list(VersionedFolder(spark, f"{output_path}/ingested").history())) == 1

    lines_df.limit(1).withColumn("line_id", F.lit(-1).cast("long")).write.mode(
        "append"
    ).parquet(exports_path)
    with pytest.raises(InterruptedError):
        release.release_model(spark, exports_path, registry_path, output_path)


def test_scoring_uses_model_alias_and_preserves_rejected_payloads(
    spark, sample_dir, tmp_path
):
    requests_path = table_path(sample_dir, "score_requests")
    registry_path = f"{tmp_path}/models"
    with pytest.raises(ModelNotFoundError):
        score.score_requests(spark, requests_path, registry_path, f"{tmp_path}/out")
    with pytest.raises(ModelNotFoundError):
        score.predict(
            spark,
            table_path(sample_dir, "raw_transactions"),
            registry_path,
            f"{tmp_path}/out",
        )

    model = ModelRegistry(spark, table_path(sample_dir, "risk_models")).latest()
    for alias in ("trial", "production"):
        ModelRegistry(spark, registry_path).register(model, alias)
    version = score.score_requests(
        spark, requests_path, registry_path, f"{tmp_path}/out", alias="trial"
    )
    assert_rows_equal(
        spark.read.parquet(version.path("answers/accepted=true"))
        .select("model_version")
        .distinct(),
        [(1,)],
    )
    assert_matches_sql(
        spark.read.parquet(version.path("answers/accepted=false")).select(
            "request_id", "errors", "payload"
        ),
        f"SELECT request_id, errors, payload FROM {VALIDATED_REQUESTS} NATURAL JOIN score_requests WHERE NOT accepted",
        sample_dir,
    )


def test_scores_requests_from_json_lines_file(spark, sample_dir, tmp_path):
    registry_path = table_path(sample_dir, "risk_models")
    model = ModelRegistry(spark, registry_path).serving()
    # A synthetic request with every feature at the model's mean, followed by a malformed payload.
    payload = {
        "CustomerId": "c",
        **{
            field.name: term.scaling.mean
            for field, term in zip(REQUEST_FIELDS[1:], model.terms)
        },
    }
    (tmp_path / "requests.jsonl").write_text(f"{json.dumps(payload)}\n[]\n")
    version = score.score_requests(
        spark, f"{tmp_path}/requests.jsonl", registry_path, f"{tmp_path}/out"
    )
    assert_rows_equal(
        score.read_scoring_results(spark, version.path("answers")).select(
            "request_id", "risk_score", "errors"
        ),
        [
            (1, brute_force.sigmoid(model.intercept), []),
            (2, None, ["payload:malformed"]),
        ],
    )
    assert (version.notes["accepted"], version.notes["rejected"]) == (1, 1)


def test_feature_store_merge_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def assert_store_matches(sql: str) -> None:
        assert_matches_sql(
            FeatureStore(spark, str(tmp_path)).features().drop("last_transaction"),
            sql,
            awkward_dir,
        )

    store = FeatureStore(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "transaction_feed")
    with pytest.raises(MissingInputError):
        store.merge(feed_df)
    store.build(read_table(spark, awkward_dir, "raw_transactions"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", stop)
        store.merge(feed_df)
    assert_store_matches(features_sql.CUSTOMER_FEATURES_SQL)

    batch_filters = ["message_id >= 150", "false", "message_id < 60", "true", "true"]
    assert [store.merge(feed_df.where(condition)) for condition in batch_filters] == [
        50,
        0,
        60,
        90,
        0,
    ]
    assert_store_matches(features_sql.REFRESHED_FEATURES_SQL)
