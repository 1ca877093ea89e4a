"""The command line runs a pipeline from a catalog config table and reports each step."""

import os
import uuid

import pytest

from stepline.__main__ import main
from stepline.plans.config import CONFIG_SCHEMA


def test_cli_runs_one_pipeline(spark, capsys, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    step = {
        "sources": [{"fully_qualified_name": "main.landing.source_left", "alias": None}],
        "transformation": {"transformation_id": "donothing_transformation", "kwargs": ""},
        "target": {"target_type": "table", "fully_qualified_name": "main.cli.left_copy", "comment": None, "schema": None,
                   "expectations": [{"expectation_type": "expect_or_drop", "name": "col2 present", "condition": "col2 IS NOT NULL"}]},
    }
    table = f"cli_config_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("cli_p", None, None, [step])], CONFIG_SCHEMA).createOrReplaceTempView(table)
    rc = main(["--config-table", table, "--pipeline-id", "cli_p", "--root", str(tmp_path),
               "--base-table", f"main.landing.source_left={data}/source_left.parquet"])
    out = capsys.readouterr().out
    expected = spark.read.parquet(f"{data}/source_left.parquet").where("col2 IS NOT NULL").count()
    assert rc == 0
    assert f"published\trows={expected}" in out and "col2 present" in out


def test_cli_reads_a_table_that_only_the_catalog_has(spark, capsys, tmp_path):
    tag = uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE cli_{tag}")
    spark.range(7).write.saveAsTable(f"cli_{tag}.kept")
    step = {
        "sources": [{"fully_qualified_name": f"main.cli_{tag}.kept", "alias": None}],
        "transformation": {"transformation_id": "donothing_transformation", "kwargs": ""},
        "target": {"target_type": "table", "fully_qualified_name": f"main.cli_{tag}.copied", "comment": None,
                   "schema": None, "expectations": []},
    }
    spark.createDataFrame([("cli_c", None, None, [step])], CONFIG_SCHEMA).createOrReplaceTempView(f"config_{tag}")
    run = ["--config-table", f"config_{tag}", "--pipeline-id", "cli_c", "--root", str(tmp_path), "--base-table"]
    assert main([*run, f"main.cli_{tag}.kept"]) == 0
    assert "published\trows=7" in capsys.readouterr().out
    assert spark.read.table(f"cli_{tag}.kept").count() == 7
    with pytest.raises(SystemExit, match="no table"):
        main([*run, "main.landing.absent"])
