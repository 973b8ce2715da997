"""Repeated copies, copies of typed files, renamed columns and contracts on views and incremental runs."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.conftest import rows
from strata.plans.incremental import run_incremental
from strata.plans.materialize import view_under_contract
from strata.plans.schema import ContractError
from strata.sources.files import copy_files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
CONTRACT = [("id", "bigint", True), ("name", "string")]


def test_typed_files_fill_one_table(spark, store, tmp_path):
    spark.createDataFrame([(1, "")], SCHEMA).write.parquet(f"{tmp_path}/p")
    (tmp_path / "j.json").write_text('{"name": "y", "id": 2, "more": 1}\n{"id": 3}\n')
    copy_files(store, "typed", f"{tmp_path}/p", "parquet")
    copy_files(store, "typed", f"{tmp_path}/j.json", "json")
    assert rows(store.read("typed")) == [(1, ""), (2, "y"), (3, None)]
    (tmp_path / "bad.json").write_text('{"id": 4}\n{"id": "five"}\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        copy_files(store, "typed", f"{tmp_path}/bad.json", "json")
    assert store.read("typed").count() == 3


def test_view_that_breaks_its_contract_leaves_the_old_one(store):
    view_under_contract(store, "feed", "SELECT 'x' AS name, 1L AS id", CONTRACT)
    assert store.read("feed").columns == ["id", "name"]
    with pytest.raises(ContractError, match="id"):
        view_under_contract(store, "feed", "SELECT 'x' AS name, '1' AS id", CONTRACT)
    assert rows(store.read("feed")) == [(1, "x")]


@pytest.mark.parametrize("batch", ["SELECT '2' AS id, 'y' AS name", "SELECT CAST(NULL AS BIGINT) AS id, 'y' AS name", "SELECT 2L AS id"])
def test_batch_that_breaks_the_contract_leaves_the_table(spark, store, batch):
    run_incremental(store, "kept", spark.sql("SELECT 1L AS id, 'x' AS name"), contract=CONTRACT)
    with pytest.raises(Exception, match="id|name"):
        run_incremental(store, "kept", spark.sql(batch), contract=CONTRACT)
    run_incremental(store, "kept", spark.sql("SELECT 'z' AS name, 3L AS id"), contract=CONTRACT)
    assert rows(store.read("kept")) == [(1, "x"), (3, "z")]
