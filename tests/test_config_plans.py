"""Config queries against plain-Python versions, on the generated config and on the odd copy."""

import os

import pytest

from pyspark.sql import functions as F

from stepline.plans import config, graph
from tests import brute

DATASETS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


def load(spark, dataset):
    d = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    return spark.read.parquet(f"{d}/pipeline_config.parquet"), spark.read.parquet(f"{d}/registered_functions.parquet")


@pytest.mark.parametrize("dataset", DATASETS)
def test_step_order_matches_greedy_topological_sort(spark, dataset):
    cfg, _ = load(spark, dataset)
    got = {tuple(r) for r in graph.config_step_order(cfg).collect()}
    assert got == brute.step_order(brute.rows_of(cfg))


@pytest.mark.parametrize("dataset", DATASETS)
def test_build_stages_match_longest_paths(spark, dataset):
    cfg, _ = load(spark, dataset)
    got = {tuple(r) for r in graph.config_build_stages(cfg).collect()}
    assert got == brute.build_stages(brute.rows_of(cfg))


@pytest.mark.parametrize("dataset", DATASETS)
def test_kwargs_keep_json_types(spark, dataset):
    cfg, _ = load(spark, dataset)
    got = {tuple(r) for r in config.config_kwargs(cfg).collect()}
    assert got == brute.config_kwargs(brute.rows_of(cfg))


CONFIG_ROWS = [
    # Made-up config rows for the test, covering dirty spellings of kinds, actions and arguments.
    ("p1", [
        ([("main.landing.a", None), ("main.landing.b", None)], ("f", "{bad"), ("TABLE", "main..x", [("warn", "r", "x > 0")])),
        ([("x", "df")], ("f", "[1]"), ("temporary_view", "a.b", None)),
    ]),
    ("p2", [
        ([("t2", "df")], ("f", " "), ("temporary_view", "t1", [("expect", "ok", "true")])),
        ([("T1", "df")], ("f", "null"), ("temporary_view", "t2", [])),
    ]),
    ("p3", None),
    ("p4", []),
]


def make_config(spark, rows):
    data = []
    for pid, steps in rows:
        if steps is None:
            data.append({"pipeline_id": pid, "pipeline_name": None, "pipeline_description": None, "steps": None})
            continue
        out = []
        for sources, (fid, kw), (kind, name, rules) in steps:
            out.append({
                "sources": [{"fully_qualified_name": n, "alias": a} for n, a in sources],
                "transformation": {"transformation_id": fid, "kwargs": kw},
                "target": {
                    "target_type": kind, "fully_qualified_name": name, "comment": None, "schema": None,
                    "expectations": None if rules is None else [
                        {"expectation_type": a, "name": n, "condition": c} for a, n, c in rules
                    ],
                },
            })
        data.append({"pipeline_id": pid, "pipeline_name": None, "pipeline_description": None, "steps": out})
    return spark.createDataFrame(data, config.CONFIG_SCHEMA)


def test_config_steps_fill_defaults(spark):
    cfg = make_config(spark, CONFIG_ROWS)
    steps = {(r.pipeline_id, r.step_index): r for r in config.config_steps(cfg).collect()}
    assert len(steps) == 4
    assert steps[("p1", 0)].comment == "" and steps[("p1", 0)].schema is None
    assert steps[("p1", 1)].rule_count == 0 and steps[("p1", 0)].source_count == 2


def test_reversed_list_keeps_dependency_order(spark):
    cfg = make_config(spark, [
        ("fwd", [([("main.landing.a", "df")], ("f", None), ("temporary_view", "v", [])),
                 ([("v", "df")], ("f", None), ("table", "m.s.t", []))]),
        ("rev", [([("v", "df")], ("f", None), ("table", "m.s.t", [])),
                 ([("main.landing.a", "df")], ("f", None), ("temporary_view", "v", []))]),
    ])
    got = {(r.pipeline_id, r.step_index): r.run_rank for r in graph.config_step_order(cfg).collect()}
    assert got == {("fwd", 0): 1, ("fwd", 1): 2, ("rev", 0): 2, ("rev", 1): 1}


def test_lookup_names_a_missing_id(spark):
    cfg = make_config(spark, CONFIG_ROWS)
    assert config.config_lookup(cfg, "p2").count() == 1
    with pytest.raises(ValueError, match="unknown"):
        config.config_lookup(cfg, "unknown")


@pytest.mark.parametrize("dataset", DATASETS)
def test_kwargs_mismatch_matches_plain_checks(spark, dataset):
    cfg, reg = load(spark, dataset)
    got = {(r.pipeline_id, r.step_index, r.transformation_id, tuple(r.missing_args), tuple(r.extra_args))
           for r in config.config_kwargs_mismatch(cfg, reg).collect()}
    assert got == brute.kwargs_mismatch(brute.rows_of(cfg), [r.asDict() for r in reg.collect()])


def test_kwargs_mismatch_on_dirty_arguments(spark):
    cfg = make_config(spark, [
        ("m", [([("main.landing.a", "df1"), ("main.landing.b", "df2")], ("dummy_transformation", '{"foo": 1, "zed": 2, "Bar": 3}'),
                ("temporary_view", "v", [])),
               ([("v", "df")], ("donothing_transformation", "null"), ("temporary_view", "w", [])),
               ([("v", "df")], ("donothing_transformation", '{"x": 1}'), ("temporary_view", "x", []))]),
    ])
    reg = spark.createDataFrame(
        [("dummy_transformation", ["df1", "df2"], ["foo", "bar"], ""), ("donothing_transformation", ["df"], [], "")],
        "transformation_id string, source_aliases array<string>, arg_names array<string>, description string")
    got = {(r.step_index, tuple(r.missing_args), tuple(r.extra_args)) for r in config.config_kwargs_mismatch(cfg, reg).collect()}
    assert got == {(0, ("bar",), ("Bar", "zed")), (2, (), ("x",))}


def test_missing_sources_ignore_case_but_not_spaces(spark):
    cfg = make_config(spark, [
        ("ms", [
            ([("MAIN.Landing.Source_Left", "df")], ("f", None), ("temporary_view", "v", [])),
            ([("main.landing.source_left ", "df")], ("f", None), ("temporary_view", "w", [])),
            ([("V", "df"), (None, "x")], ("f", None), ("table", "main.s.t", [])),
        ]),
    ])
    got = {(r.step_index, r.fully_qualified_name) for r in
           config.config_missing_sources(cfg, ["main.landing.source_left"]).collect()}
    assert got == {(1, "main.landing.source_left "), (2, None)}


def test_target_conflicts_count_pipelines_and_steps(spark):
    cfg = make_config(spark, [
        ("a", [([("s", "df")], ("f", None), ("table", "main.s.Shared", [])),
               ([("s", "df")], ("f", None), ("table", "main.s.shared", []))]),
        ("b", [([("s", "df")], ("f", None), ("table", "MAIN.S.SHARED", []))]),
        ("c", [([("s", "df")], ("f", None), ("table", "main.s.alone", []))]),
    ])
    got = {(r.target_name, r.pipeline_count, r.step_count) for r in config.config_target_conflicts(cfg).collect()}
    assert got == {("main.s.shared", 2, 3)}


def test_kwargs_keep_every_json_type(spark):
    kw = '{"s": "a b", "n": 2, "f": 0.5, "t": true, "z": null, "l": [1, "x"], "o": {"k": [false]}}'
    cfg = make_config(spark, [
        ("k", [([("s", "df")], ("f", kw), ("temporary_view", "v", [])),
               ([("s", "df")], ("f", "{bad"), ("temporary_view", "w", [])),
               ([("s", "df")], ("f", "[1]"), ("temporary_view", "x", [])),
               ([("s", "df")], ("f", " "), ("temporary_view", "y", []))]),
    ])
    got = {(r.step_index, r.arg_name, r.arg_type, r.arg_value) for r in config.config_kwargs(cfg).collect()}
    assert got == {
        (0, "s", "string", '"a b"'), (0, "n", "number", "2"), (0, "f", "number", "0.5"), (0, "t", "boolean", "true"),
        (0, "z", "null", "null"), (0, "l", "array", '[1,"x"]'), (0, "o", "object", '{"k":[false]}'),
    }


def test_kwargs_with_repeated_members_and_long_numbers(spark):
    digits = "1234567890" * 5
    kw = ['{"a": 1, "b": %s, "a": "2"}' % digits, '{"o": {"x": 1, "x": 2}, "s": "t", "z": null}']
    cfg = make_config(spark, [("k", [([("s", "df")], ("f", k), ("temporary_view", f"v{i}", [])) for i, k in enumerate(kw)])])
    got = {(r.step_index, r.arg_name, r.arg_type, r.arg_value) for r in config.config_kwargs(cfg).collect()}
    assert got == {
        (0, "a", "string", '"2"'), (0, "b", "number", digits),
        (1, "o", "object", '{"x":1,"x":2}'), (1, "s", "string", '"t"'), (1, "z", "null", "null"),
    }
    steps = config.exploded_steps(cfg).select(config.kwargs_is_valid(F.col("step")["transformation"]["kwargs"]).alias("ok"))
    assert all(r.ok for r in steps.collect())


# Made-up argument texts, the first ones deliberately not JSON.
ARGUMENT_TEXTS = [
    '{"a":1} junk', "{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}', '{"a":1.}', '{"a" 1}', '{"a":1 2}', '{"a":tru}', '{a:1}',
    '{"a":"x\ny"}', '{"a":"\\x"}', '{"a":[1,]}', '{"a":[1}', '{"a":1}}', "{", "null x", "[1]", '"a"', "3", " ", '{"a":\x01}', '{"a":-}',
    None, "", "null", " null\n", "{}", " { } ", '{"a":-0.5e+7}', '{"a":[[],{},[{"b":[1,"]"]}]]}', '{"a":"\\u00e9\\/ \\"{1,2}\\""}',
    '{"":1,"é":"é","n":"null","t":"true"}', '{"a":{"b":"x: 1, [2]"},"c":"\\\\"}', '{"a":"' + 'long \\" text ' * 3000 + '"}',
]


def test_only_valid_json_counts_as_arguments(spark):
    rows = [("k", [([("s", "df")], ("f", k), ("temporary_view", f"v{i}", [])) for i, k in enumerate(ARGUMENT_TEXTS)])]
    cfg = make_config(spark, rows)
    ok = config.exploded_steps(cfg).select("step_index", config.kwargs_is_valid(F.col("step")["transformation"]["kwargs"]))
    assert dict(map(tuple, ok.collect())) == {i: brute.kwargs_kind(k)[0] != "bad" for i, k in enumerate(ARGUMENT_TEXTS)}
    got = {tuple(r) for r in config.config_kwargs(cfg).where("arg_value <> '-0.5e+7'").collect()}
    assert got == {r for r in brute.config_kwargs(brute.rows_of(cfg)) if r[4] != "-5000000.0"}


def test_arguments_keep_the_written_text_of_numbers(spark):
    kw = '{"a": 1.50, "b": [1.50, 1e3, {"x" : -0.0, "y": "2.50"}], "c": 1E400, "a ": "1.50"}'
    cfg = make_config(spark, [("k", [([("s", "df")], ("f", kw), ("temporary_view", "v", []))])])
    assert {(r.arg_name, r.arg_type, r.arg_value) for r in config.config_kwargs(cfg).collect()} == {
        ("a", "number", "1.50"), ("b", "array", '[1.50,1e3,{"x":-0.0,"y":"2.50"}]'), ("c", "number", "1E400"), ("a ", "string", '"1.50"'),
    }


def test_stages_and_lineage_around_a_loop(spark):
    cfg = make_config(spark, [
        ("g", [
            ([("main.landing.a", "df")], ("f", None), ("temporary_view", "base", [])),
            ([("base", "df"), ("loop_b", "x")], ("f", None), ("temporary_view", "loop_a", [])),
            ([("loop_a", "df")], ("f", None), ("temporary_view", "loop_b", [])),
            ([("loop_b", "df"), ("main.landing.c", "y")], ("f", None), ("temporary_view", "after", [])),
            ([("base", "df")], ("f", None), ("temporary_view", "side", [])),
        ]),
    ])
    stages = {r.step_index: r.stage for r in graph.config_build_stages(cfg).collect()}
    assert stages == {0: 0, 1: None, 2: None, 3: None, 4: 1}
    cycles = {r.step_index for r in graph.config_cycles(cfg).collect()}
    assert cycles == {1, 2}
    lineage = {(r.target_name, r.base_name) for r in graph.config_target_lineage(cfg).collect()}
    assert ("after", "main.landing.a") in lineage and ("after", "main.landing.c") in lineage
    assert ("loop_a", "main.landing.a") in lineage and ("side", "main.landing.c") not in lineage
    ranks = {r.step_index: r.run_rank for r in graph.config_step_order(cfg).collect()}
    assert ranks == {0: 1, 1: None, 2: None, 3: None, 4: 2}


def test_a_long_chain_of_steps_has_all_its_ancestors(spark):
    from stepline.plans.config import CONFIG_SCHEMA
    from stepline.plans.graph import with_step_graph

    steps = [
        ([(f"main.s.t{i - 1}" if i else "main.s.base", "df")], ("donothing_transformation", "{}"), ("table", f"main.s.t{i}", None, None, []))
        for i in range(120)
    ]
    row = with_step_graph(spark.createDataFrame([("long", "long", None, steps)], CONFIG_SCHEMA)).first()
    assert [len(a) for a in row["anc"]] == list(range(120))
    assert not any(row["on_cycle"])
