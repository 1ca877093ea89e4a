"""Static step checks: schemas, rule validity and declared-schema fit, from analysis alone."""

import os

import pytest
from pyspark.sql import functions as F

from stepline.jobs.common import open_workspace
from stepline.plans import inspect
from tests.test_config_plans import make_config


@pytest.fixture(scope="module")
def ws(spark):
    return open_workspace(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def cfg(spark):
    # Made-up config for the test: a union view, a copy with rules of every kind of validity,
    # and a stored step whose declared schema does not fit.
    return make_config(spark, [
        ("p", [
            ([("main.landing.source_left", "df1"), ("main.landing.source_right", "df2")],
             ("dummy_transformation", '{"foo": "a", "bar": "b"}'), ("temporary_view", "u", [("expect", "ok", "col1 > 0")])),
            ([("U", "df")], ("donothing_transformation", None),
             ("table", "main.s.copy", [("expect", "missing column", "nope > 1"), ("expect", "not boolean", "col1 + 1"),
                                       ("expect", "bad sql", "col1 >"), ("expect_or_drop", "fine", "flag OR col2 > 0")])),
            ([("main.landing.source_right", "df")], ("with_primary_key_counts", '{"primary_key_column": "col1"}'),
             ("materialized_view", "main.s.counts", [])),
            ([("main.landing.source_right", "df")], ("donothing_transformation", None),
             ("table", "main.s.typed", [])),
        ]),
    ])


def with_schema(spark, cfg, ddl):
    steps = F.transform("steps", lambda s, i: F.when(i == 3, s.withField("target.schema", F.lit(ddl))).otherwise(s))
    return cfg.withColumn("steps", steps)


def test_output_schemas_follow_the_functions(ws, cfg):
    rows = inspect.step_output_schemas(ws, cfg).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r.step_index, []).append((r.column_name, r.data_type))
    assert by_step[0] == [("col1", "bigint"), ("col2", "bigint"), ("tag", "string"), ("note", "string"),
                          ("loaded_at", "timestamp"), ("foo_column", "string"), ("flag", "boolean"), ("bar_column", "string")]
    assert by_step[1] == by_step[0]
    assert by_step[2] == [("col1", "bigint"), ("count", "bigint")]


def test_rule_validity(ws, cfg):
    got = {r.rule_name: r.valid for r in inspect.rule_condition_validity(ws, cfg).collect()}
    assert got == {"ok": True, "missing column": False, "not boolean": False, "bad sql": False, "fine": True}


def test_declared_schema_conformance(spark, ws, cfg):
    bad = with_schema(spark, cfg, "col1 INT, col2 BIGINT, note STRING, extra STRING")
    got = {(r.column_name, r.problem) for r in inspect.declared_schema_conformance(ws, bad).collect()}
    assert got == {("col1", "incompatible_type"), ("extra", "missing"), ("flag", "extra")}
    good = with_schema(spark, cfg, "note STRING, col1 BIGINT, col2 BIGINT, flag BOOLEAN")
    assert inspect.declared_schema_conformance(ws, good).count() == 0
    schemas = [r for r in inspect.step_output_schemas(ws, good).collect() if r.step_index == 3]
    assert [(r.column_name, r.data_type, r.declared) for r in schemas] == [
        ("note", "string", True), ("col1", "bigint", True), ("col2", "bigint", True), ("flag", "boolean", True)]


def test_aggregates_are_no_rule_conditions(spark, ws):
    cfg = make_config(spark, [("p", [
        ([("main.landing.source_left", "df")], ("donothing_transformation", None),
         ("table", "main.s.a", [("expect", "aggregate", "max(col2) > 0"), ("expect", "row", "col2 > 0")])),
    ])])
    got = {r.rule_name: r.valid for r in inspect.rule_condition_validity(ws, cfg).collect()}
    assert got == {"aggregate": False, "row": True}


def test_rows_with_repeated_or_null_ids_are_covered_by_one_shape(spark, ws):
    def copy_to(target):
        return [([("main.landing.source_left", "df")], ("donothing_transformation", None),
                 ("table", target, [("expect", f"rule of {target}", "col1 > 0")])),
                ([(target, "df")], ("donothing_transformation", None), ("temporary_view", "seen", []))]

    cfg = make_config(spark, [("same", copy_to("main.s.a")), ("same", copy_to("main.s.b")), (None, copy_to("main.s.c"))])
    assert inspect.with_shape(ws, cfg).select("shape").distinct().count() == 1
    rules = {(r.pipeline_id, r.rule_name, r.valid) for r in inspect.rule_condition_validity(ws, cfg).collect()}
    assert rules == {("same", "rule of main.s.a", True), ("same", "rule of main.s.b", True), (None, "rule of main.s.c", True)}
    columns = inspect.step_output_schemas(ws, cfg)
    assert columns.where("error IS NOT NULL").count() == 0
    assert {r.target_name for r in columns.collect()} == {"main.s.a", "main.s.b", "main.s.c", "seen"}


def test_later_steps_see_the_declared_types(spark, ws):
    cfg = make_config(spark, [("p", [
        ([("main.landing.source_left", "df")], ("with_primary_key_counts", '{"primary_key_column": "col1"}'),
         ("table", "main.s.n", [])),
        ([("main.s.n", "df")], ("donothing_transformation", None), ("table", "main.s.m", [])),
    ])])
    steps = F.transform(
        "steps", lambda s, i: F.when(i == 0, s.withField("target.schema", F.lit("count DECIMAL(20,0), col1 BIGINT"))).otherwise(s)
    )
    rows = inspect.step_output_schemas(ws, cfg.withColumn("steps", steps)).where("step_index = 1").collect()
    assert {r.column_name: r.data_type for r in rows} == {"count": "decimal(20,0)", "col1": "bigint"}


def labelled(label, rule="label = 'a'"):
    return [([("main.landing.source_left", "df")], ("add_constant", f'{{"column_name": "label", "value": {label}}}'),
             ("table", "main.s.labelled", [("expect", "r", rule)]))]


def test_texts_that_fill_a_column_make_no_shape_of_their_own(spark, ws):
    cfg = make_config(spark, [("a", labelled('"a"')), ("b", labelled('"b, \'c\': d"')), ("n", labelled("1")), ("bad", labelled('{"value": "x"}'))])
    assert inspect.with_shape(ws, cfg).select("shape").distinct().count() == 3
    types = {r.pipeline_id: r.data_type for r in inspect.step_output_schemas(ws, cfg).where("column_name = 'label' OR error IS NOT NULL").collect()}
    assert types == {"a": "string", "b": "string", "n": "int", "bad": None}


def test_steps_that_pipelines_begin_with_are_built_once(spark, ws):
    from stepline.functions.registry import FunctionRegistry

    registry, calls = FunctionRegistry(), []

    @registry.register(sources=("df",))
    def copied(source_dfs, columns):
        calls.append(columns)
        return source_dfs["df"].select(*columns)

    def flow(columns, rule):
        return [([("main.landing.source_left", "df")], ("copied", '{"columns": ["col1", "col2"]}'), ("temporary_view", "v", [("expect", "r", rule)])),
                ([("v", "df")], ("copied", f'{{"columns": ["{columns}"]}}'), ("table", "main.s.t", [("expect", "r", "col1 > 0")]))]

    cfg = make_config(spark, [("a", flow("col1", "col1 > 0")), ("b", flow("col1", "note > 0")), ("c", flow("col2", "col2 > 0"))])
    got = {(r.pipeline_id, r.step_index): r.valid for r in inspect.rule_condition_validity(ws, cfg, registry).collect()}
    assert got == {("a", 0): True, ("a", 1): True, ("b", 0): False, ("b", 1): True, ("c", 0): True, ("c", 1): False}
    assert sorted(calls) == [["col1"], ["col1", "col2"], ["col2"]]
