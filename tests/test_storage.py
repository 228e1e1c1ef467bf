"""Test versioned outputs, keyed table upserts, scratch storage and the model registry."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    InvalidInputError,
    MissingInputError,
    ModelNotFoundError,
)
from riskloom.functions.columns import create_local_df
from riskloom.operators.moments import Scaling
from riskloom.operators.scoring import RiskModel, FeatureTerm
from riskloom.schema import FEATURES
from riskloom.sources.registry import ModelRegistry
from riskloom.storage import filesystem
from riskloom.storage.keyed_table import KeyedTable
from riskloom.storage.scratch import clear_scratch, materialize, new_scratch_path
from riskloom.storage.versions import VersionedFolder
from tests.comparing import assert_rows_equal


def model(intercept: float) -> RiskModel:
    return RiskModel(
        intercept,
        tuple(
            FeatureTerm(name, Scaling(0.1 * i, i + 1.0), 1 / 3)
            for i, name in enumerate(FEATURES)
        ),
    )


def test_only_successful_publish_updates_current_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        folder.current()
    with folder.publish() as version:
        version.notes["run"] = 1
    with pytest.raises(InterruptedError), folder.publish():
        raise InterruptedError
    assert folder.current().notes == {"run": 1}
    with folder.publish() as version:
        version.notes["run"] = 3
    assert [version.notes["run"] for version in folder.history()] == [3, 1]


def test_publish_fails_when_concurrent_writer_commits_first(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.publish():
        with folder.publish() as concurrent_version:
            concurrent_version.notes["run"] = "faster"
    assert [version.notes for version in folder.history()] == [{"run": "faster"}]


def test_upserts_are_preserved_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", max_changes=2)
    expected = {}
    for step, keys in enumerate(
        [["a", "b", None], ["b"], ["b", None, "c"], ["a"], [], ["c", "d"]]
    ):
        table.upsert(
            create_local_df(
                spark, [(key, step) for key in keys], "key string, step int"
            )
        )
        expected |= dict.fromkeys(keys, step)
        assert_rows_equal(table.read(), expected.items())
    assert [version.notes["full_copy"] for version in table.versions.history()] == [
        False,
        False,
        True,
    ] * 2


def test_writer_deletes_only_obsolete_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "key", max_changes=1)
    for step in range(1, 8):
        if step == 2:
            # Simulate the start of a new run.
            monkeypatch.setattr(filesystem, "_made_in_this_run", set())
        table.upsert(create_local_df(spark, [[step]], "key int"))
    assert sorted(int(version_dir.name[1:]) for version_dir in tmp_path.iterdir()) == [
        1,
        5,
        6,
        7,
    ]
    assert_rows_equal(table.read(), zip(range(1, 8)))


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone-elses").write_text("keep")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(checkpoint_dir) in path for path in files)
    clear_scratch(spark)
    assert (
        not list(checkpoint_dir.glob("riskloom-*"))
        and (checkpoint_dir / "someone-elses").exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_empty_registry_raises_model_not_found(spark, tmp_path):
    for registry in (
        ModelRegistry(spark, str(tmp_path)),
        ModelRegistry(spark, str(tmp_path / "absent")),
    ):
        for lookup in (registry.latest, registry.serving, registry.all_models):
            with pytest.raises(ModelNotFoundError, match="no model is registered"):
                lookup()


def test_registry_versioning_aliases_and_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    first = registry.register(model(1.0), record={"best_c": 10.0, "roc_auc": None})
    assert first.version == 1 and registry.serving() == first
    second = registry.register(model(2.0), "production")
    third = registry.register(model(3.0), "staging")
    assert (registry.serving(), registry.serving("staging"), registry.latest()) == (
        second,
        third,
        third,
    )

    assert registry.promote(1) == first
    assert (registry.serving(), registry.latest(), registry.all_models()) == (
        first,
        third,
        [first, second, third],
    )
    assert_rows_equal(
        registry.table().select("model_version", "best_c"),
        [(1, 10.0), (2, None), (3, None)],
    )
    assert registry.register(model(4.0), "production") == registry.serving()
    with pytest.raises(ModelNotFoundError, match="version 9"):
        registry.promote(9)
    with pytest.raises(ModelNotFoundError, match="alias prodution"):
        registry.serving("prodution")


def test_single_file_registry_is_read_only_but_can_seed_new_registry(
    spark, awkward_dir, tmp_path
):
    source = ModelRegistry(spark, f"{awkward_dir}/risk_models.parquet")
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(InvalidInputError, match="single file"):
        source.register(model(1.0))
    registry.start_from(source.path)
    assert registry.register(model(1.0)).version == 8
    assert (registry.all_models()[:-1], registry.serving()) == (
        source.all_models(),
        source.serving(),
    )
    with pytest.raises(InvalidInputError, match="already has models"):
        registry.start_from(source.path)
