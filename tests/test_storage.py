"""Tests for input directories, output workspaces and keyed tables."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from basketcast.sources import files, schemas
from basketcast.sources.inputs import TABLE_SETTING, Inputs
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.schemas import SchemaError
from basketcast.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from basketcast.sources.workspace import Workspace
from tests.tables import make_dataframe


def make_failing_dataframe(spark):
    return spark.range(0, 8, numPartitions=8).select(
        "id", F.expr("int(8 / (7 - id)) AS value")
    )


def test_csv_round_trip_preserves_rows_and_schema(spark, output):
    rows = [
        (2**62, ' a "b", c\\ ', 0.1 + 0.2, 1),
        (2, None, None, None),
        (3, "None", 1e-300, -1),
    ]
    df = make_dataframe(spark, rows, "id long, name string, value double, count int")
    assert sorted(output.save_csv("table", df).collect()) == sorted(rows)
    assert output.load("table").schema == df.schema


def test_failed_write_leaves_no_partial_output(spark, output):
    with pytest.raises(PySparkException):
        output.save("table", make_failing_dataframe(spark))
    assert files.list_names(spark, output.root) == []
    assert output.stage("table", lambda: spark.range(3)).count() == 3


def test_committed_tables_are_reused_and_never_overwritten(spark, output):
    output.save("table", spark.range(3))
    assert output.stage("table", lambda: pytest.fail("built again")).count() == 3
    with pytest.raises(FileExistsError):
        output.save("table", spark.range(5))


def test_resume_rejects_different_arguments(output):
    output.resume("run", input_dir="monday")
    output.resume("run", input_dir="monday")
    with pytest.raises(ValueError, match="monday"):
        output.resume("run", input_dir="tuesday")


def test_scratch_and_default_output_use_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert Workspace(spark).root.startswith(shared_folder)


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == materialize(spark.range(3)).count() == 3


def test_shared_folder_setting_is_optional_only_in_local_mode(
    spark, tmp_path, monkeypatch
):
    checkpoint_dirs = []
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert (
        [get_shared_folder(spark)]
        == checkpoint_dirs
        == [str(folder) for folder in tmp_path.iterdir()]
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_reads_csv_inputs_with_columns_in_any_order(spark, tmp_path):
    csv_text = (
        'aisle_id,note,product_name,product_id,department_id\n3,x,"a ""b"", c",30,\n'
    )
    (tmp_path / "products.csv").write_text(csv_text)
    products_df = Inputs(spark, tmp_path).products
    assert products_df.schema == schemas.PRODUCTS
    assert products_df.collect() == [(30, 'a "b", c', 3, None)]


def test_table_path_override_reads_upstream_job_output(
    spark, hand_dir, output, configure
):
    output.save(
        "few_lines", Inputs(spark, hand_dir).prior_lines.filter("order_id = 101")
    )
    configure({f"{TABLE_SETTING}.prior_lines": output.path("few_lines")})
    inputs = Inputs(spark, hand_dir)
    assert (inputs.prior_lines.count(), inputs.orders.count()) == (3, 10)
    assert inputs.check("prior_lines")["prior_lines"] == output.path("few_lines")


def test_input_validation_rejects_schema_mismatch_and_missing_table(spark, tmp_path):
    make_dataframe(spark, [("1",)], "aisle_id string").write.parquet(
        str(tmp_path / "aisles.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="aisle_id should be bigint but is string; aisle .* is missing",
    ):
        Inputs(spark, tmp_path).check("aisles")
    with pytest.raises(FileNotFoundError):
        Inputs(spark, tmp_path).check("orders")


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every)
    batches = {
        "a": [(1, 1), (2, 1), (3, 1)],
        "b": [(2, 2), (4, 2)],
        "c-d": [(2, None), (3, 3)],
        "e": [],
        "f": [(3, 5)],
    }
    expected = {}
    for batch_name, rows in batches.items():
        table.upsert(make_dataframe(spark, rows, "id long, value int"), batch_name)
        expected.update(rows)
        assert sorted(table.read().collect()) == sorted(expected.items())
    table.upsert(make_dataframe(spark, batches["b"], "id long, value int"), "b")
    assert table.batches() == list(batches)
    assert table.lookup(spark.range(2, 3)).collect() == [(2, None)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(make_dataframe(spark, [(1, 0)], "id long, value int"), "first")
    with pytest.raises(PySparkException):
        table.upsert(make_failing_dataframe(spark), "second")
    assert (table.batches(), table.read().collect()) == (["first"], [(1, 0)])
