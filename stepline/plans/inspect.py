"""Static checks of configured steps, answered by Spark's analyzer without running anything.

Every step's DataFrame is built lazily, in run order, from the base tables and
the (lazy) results of earlier steps; Catalyst analysis then yields its output
schema, whether each rule condition is a valid boolean expression over it,
and how a declared schema fits.

Pipelines that differ only in names, comments and texts that fill a column have one *shape*.
Spark reduces the config table to its distinct shapes, and the answers for each are joined
back to the config rows.  Shapes that begin with the same steps share the analysis of these,
and a condition is checked once for each output it is put to.  So the driver's work follows
the variety of the steps and conditions, not the number of pipelines.

Every config row with steps is covered, also where its pipeline_id is NULL or repeated;
rows that share an id each give their own answers.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline.functions.registry import REGISTRY, FunctionRegistry, StepContext, step_context
from stepline.naming import TEMPORARY_VIEW
from stepline.operators import schema as schema_ops
from stepline.plans.config import without_texts
from stepline.plans.graph import with_step_graph
from stepline.plans.runner import decode_kwargs, step_order
from stepline.sources import bind_sources
from stepline.workspace import Workspace

SCHEMA_ROWS = (
    "shape string, step_index int, column_index int, column_name string, "
    "data_type string, nullable boolean, declared boolean, error string"
)
RULE_ROWS = "shape string, step_index int, rule_index int, valid boolean, result_type string, reason string"
CONFORMANCE_ROWS = (
    "shape string, step_index int, column_name string, problem string, declared_type string, actual_type string"
)


class StepPlan:
    """The lazily built output of one step, or why it could not be built.

    Plans with the same ``built`` number share their output.
    """

    def __init__(self, index: int, step: dict, df: DataFrame | None, error: str | None, built: int = 0):
        self.index, self.step, self.df, self.error, self.built = index, step, df, error, built

    @property
    def target(self) -> dict:
        return (self.step or {}).get("target") or {}


class BuiltSteps:
    """The outputs of steps, found by the steps that ran up to them.

    Config rows that begin with the same steps share them, whatever their rules and later steps.
    Past ``limit`` outputs all are let go, so memory stays bounded.
    """

    def __init__(self, limit: int = 2000):
        self.limit = limit
        self.numbers = itertools.count(1)
        self.found: dict[tuple[int, str], tuple] = {}

    def after(self, built: int, step: dict, build: Callable[[dict], tuple]) -> tuple:
        """``build(step)`` after its number, where ``built`` is the number of the step before (0: none)."""
        target = step.get("target") or {}
        seen = [target.get(k) for k in ("fully_qualified_name", "target_type", "schema")]
        key = (built, repr((step.get("sources"), step.get("transformation"), seen)))
        if key not in self.found:
            if len(self.found) >= self.limit:
                self.found.clear()
            self.found[key] = (next(self.numbers), *build(step))
        return self.found[key]


def plan_steps(
    ws: Workspace, row: dict, ranks, registry: FunctionRegistry = REGISTRY, known: BuiltSteps | None = None
) -> Iterator[StepPlan]:
    """Build every step's DataFrame of one config row, in run order, without running it.

    Rows planned with the same ``known`` share the outputs of the steps they begin with.
    """
    spark = ws.spark
    known = known or BuiltSteps()
    steps = row.get("steps") or []
    datasets: dict[str, DataFrame] = {}

    def resolve(name: str) -> DataFrame:
        key = name.lower()
        if key in datasets:
            return datasets[key]
        base = ws.base_table(key)
        if base is not None:
            return spark.read.table(base)
        raise LookupError(f"source {name!r} is neither a base table nor a target of this pipeline")

    def resolve_stream(name: str) -> DataFrame:
        key = name.lower()
        base = ws.base_table(key)
        if base is None:
            raise LookupError(f"stream source {name!r} is not a base table")
        return spark.readStream.table(base)

    def build(step: dict) -> tuple[DataFrame | None, DataFrame | None, str | None]:
        """The step's output, the same as later steps read it, and what went wrong."""
        try:
            tr = step.get("transformation") or {}
            sources = bind_sources(step.get("sources"), resolve)
            with step_context(StepContext(spark, resolve, resolve_stream)):
                df = registry.call(tr.get("transformation_id"), sources, decode_kwargs(tr.get("kwargs")))
            df.schema  # forces analysis
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {str(exc).splitlines()[0]}"
        declared, _ = _declared(StepPlan(0, step, df, None))
        fits = declared is not None and not schema_ops.schema_mismatches(df.schema, declared)
        return df, schema_ops.apply_declared_schema(df, declared) if fits else df, None

    order = step_order(row, ranks)
    for i in range(len(steps)):
        if i not in order:
            yield StepPlan(i, steps[i], None, "step lies on or after a dependency loop")
    built = 0
    for i in order:
        step = steps[i] or {}
        built, df, published, error = known.after(built, step, build)
        name = (step.get("target") or {}).get("fully_qualified_name")
        if published is not None and name is not None:
            datasets[name.lower()] = published
        yield StepPlan(i, step, df, error, built)


def with_shape(ws: Workspace, config: DataFrame, registry: FunctionRegistry = REGISTRY) -> DataFrame:
    """Config rows that have steps, with ``shape_steps`` (steps without their own names) and its hash ``shape``.

    A target's name becomes the position of the first step that publishes it; names of
    base tables and of unknown sources stay.  Texts that only fill a column become empty.
    """
    targets = F.transform("steps", lambda s: F.lower(s["target"]["fully_qualified_name"]))

    def renamed(name: Column) -> Column:
        place = F.array_position(targets, F.lower(name))
        return F.when((place > 0) & ~F.lower(name).isin(ws.base_table_names()), F.concat(F.lit("step "), place)).otherwise(name)

    def typed(transformation: Column) -> Column:
        kwargs = out = transformation["kwargs"]
        for function in map(registry.get, registry.ids()):
            if function.constants:
                called = transformation["transformation_id"] == function.transformation_id
                out = F.when(called, without_texts(kwargs, function.constants)).otherwise(out)
        return transformation.withField("kwargs", out)

    def bare(step: Column) -> Column:
        target = step["target"]
        sources = F.transform(
            step["sources"], lambda x: x.withField("fully_qualified_name", renamed(x["fully_qualified_name"]))
        )
        return step.withField("sources", sources).withField("transformation", typed(step["transformation"])).withField(
            "target",
            target.withField("fully_qualified_name", renamed(target["fully_qualified_name"]))
            .withField("comment", F.lit(None).cast("string"))
            .withField("expectations", F.transform(target["expectations"], lambda e: e["condition"])),
        )

    rows = config.where(F.size("steps") > 0).withColumn("shape_steps", F.transform("steps", bare))
    return rows.withColumn("shape", F.sha2(F.to_json("shape_steps"), 256))


def _plans(ws: Workspace, shaped: DataFrame, registry: FunctionRegistry) -> Iterator[tuple[str, StepPlan]]:
    shapes = shaped.groupBy("shape").agg(F.first("shape_steps").alias("steps"))
    known = BuiltSteps()
    for r in with_step_graph(shapes).select("shape", "steps", "run_rank").toLocalIterator():
        row = r.asDict(recursive=True)
        for p in plan_steps(ws, row, row["run_rank"], registry, known):
            yield row["shape"], p


def _joined_back(ws: Workspace, shaped: DataFrame, found: list[tuple], columns: str) -> DataFrame:
    """The answers for each shape on every config row of that shape; ``step`` is the row's own step."""
    answers = ws.spark.createDataFrame(found, columns)
    return shaped.select("pipeline_id", "steps", "shape").join(answers, "shape").withColumn(
        "step", F.col("steps")[F.col("step_index")]
    )


def _declared(plan: StepPlan) -> tuple[T.StructType | None, str | None]:
    ddl = plan.target.get("schema")
    if plan.target.get("target_type") == TEMPORARY_VIEW:
        return None, None
    try:
        return schema_ops.parse_declared_schema(ddl), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {str(exc).splitlines()[0]}"


def step_output_schemas(ws: Workspace, config: DataFrame, registry: FunctionRegistry = REGISTRY) -> DataFrame:
    """One row per column each step would publish (declared schema applied where it fits)."""
    out = []
    shaped = with_shape(ws, config, registry)
    for shape, p in _plans(ws, shaped, registry):
        if p.df is None:
            out.append((shape, p.index, None, None, None, None, None, p.error))
            continue
        schema, declared_used = p.df.schema, False
        declared, err = _declared(p)
        if declared is not None and not schema_ops.schema_mismatches(schema, declared):
            schema, declared_used = declared, True
        for j, f in enumerate(schema.fields):
            out.append((shape, p.index, j, f.name, f.dataType.simpleString(), f.nullable, declared_used, err))
    return _joined_back(ws, shaped, out, SCHEMA_ROWS).select(
        "pipeline_id",
        "step_index",
        F.col("step.target.fully_qualified_name").alias("target_name"),
        "column_index",
        "column_name",
        "data_type",
        "nullable",
        "declared",
        "error",
    )


def condition_check(df: DataFrame, condition: str | None) -> tuple[bool, str | None, str | None]:
    """Whether ``condition`` can filter the rows of ``df``, its type, and what is wrong with it."""
    if condition is None or not condition.strip():
        return False, None, "empty condition"
    try:
        kind = df.select(F.expr(condition).alias("c")).schema["c"].dataType
        if not isinstance(kind, T.BooleanType):
            return False, kind.simpleString(), "not a boolean expression"
        # Aggregates pass as a column but cannot judge single rows.
        df.where(F.expr(condition)).schema
    except Exception as exc:
        return False, None, f"{type(exc).__name__}: {str(exc).splitlines()[0]}"
    return True, kind.simpleString(), None


def rule_condition_validity(ws: Workspace, config: DataFrame, registry: FunctionRegistry = REGISTRY) -> DataFrame:
    """For every rule: whether its condition can filter its step's output."""
    out = []
    checked: dict[tuple[int, str | None], tuple] = {}
    shaped = with_shape(ws, config, registry)
    for shape, p in _plans(ws, shaped, registry):
        for j, condition in enumerate(p.target.get("expectations") or []):
            if p.df is None:
                out.append((shape, p.index, j, None, None, f"step output unknown: {p.error}"))
            else:
                if (p.built, condition) not in checked:
                    checked[p.built, condition] = condition_check(p.df, condition)
                out.append((shape, p.index, j, *checked[p.built, condition]))
    rule = F.col("step.target.expectations")[F.col("rule_index")]
    return _joined_back(ws, shaped, out, RULE_ROWS).select(
        "pipeline_id",
        "step_index",
        "rule_index",
        rule["name"].alias("rule_name"),
        rule["condition"].alias("condition"),
        "valid",
        "result_type",
        "reason",
    )


def declared_schema_conformance(ws: Workspace, config: DataFrame, registry: FunctionRegistry = REGISTRY) -> DataFrame:
    """For stored steps with a declared schema: declared columns missing, extra or of a clashing type."""
    out = []
    shaped = with_shape(ws, config, registry)
    for shape, p in _plans(ws, shaped, registry):
        ddl = p.target.get("schema")
        if p.target.get("target_type") == TEMPORARY_VIEW or ddl is None or not ddl.strip():
            continue
        declared, err = _declared(p)
        if err is not None:
            out.append((shape, p.index, None, "unparseable_schema", ddl, None))
            continue
        if p.df is None:
            out.append((shape, p.index, None, "step_output_unknown", None, None))
            continue
        for m in schema_ops.schema_mismatches(p.df.schema, declared):
            out.append((shape, p.index, m.column, m.problem, m.declared_type, m.actual_type))
    return _joined_back(ws, shaped, out, CONFORMANCE_ROWS).select(
        "pipeline_id",
        "step_index",
        F.col("step.target.fully_qualified_name").alias("target_name"),
        "column_name",
        "problem",
        "declared_type",
        "actual_type",
    )
