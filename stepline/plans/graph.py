"""Step dependencies inside each pipeline, worked out row by row.

Step ``to`` depends on step ``from`` when one of ``to``'s source names equals
``from``'s target name, ignoring letter case.  A pipeline's whole dependency
graph lives inside one config row, so everything here -- edges, transitive
ancestors, loops, run order, build stages and lineage -- is computed with
Spark's higher-order array functions (``transform``, ``filter``,
``aggregate``) on each row independently.  That is a narrow, codegen'd
projection: no shuffle, no driver round trip, and it parallelizes across
config rows like any map.  Cost per row grows with the cube of its step
count, which is small for a configured pipeline.

Per-row arrays added by :func:`with_step_graph` (index = step position):

* ``deps[i]``      steps whose targets step i reads;
* ``anc[i]``       every step step i depends on, directly or not;
* ``on_cycle[i]``  whether step i can reach itself;
* ``run_rank[i]``  1-based run order, NULL if it can never run;
* ``stage[i]``     build stage, NULL on or after a loop;
* ``bases[i]``     lower-cased source names that are not targets of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Per-row graph columns as Spark SQL expressions, in the order they are added.
# Each may use the columns before it; lambda variable names are unique per expression.
GRAPH_COLUMNS = [
    ("_n", "CAST(coalesce(size(steps), 0) AS INT)"),
    ("_idx", "IF(_n > 0, sequence(0, _n - 1), CAST(array() AS ARRAY<INT>))"),
    ("_tnames", "transform(steps, s -> lower(s.target.fully_qualified_name))"),
    (
        # Steps whose target a step reads.
        "deps",
        "transform(steps, s -> filter(_idx, j -> coalesce(_tnames[j] IS NOT NULL AND "
        "exists(s.sources, src -> lower(src.fully_qualified_name) = _tnames[j]), false)))",
    ),
    (
        # Ancestors by path doubling: each round adds the ancestors of ancestors, so log2(n) rounds reach all.
        "anc",
        "aggregate(IF(_n > 0, sequence(0, CAST(ceil(log2(_n)) AS INT)), CAST(array() AS ARRAY<INT>)), deps, (acc, rnd) -> transform(acc, (a, i) -> "
        "array_distinct(concat(a, flatten(transform(a, j -> acc[j]))))))",
    ),
    ("on_cycle", "transform(_idx, i -> array_contains(anc[i], i))"),
    (
        # Run order: each round ranks the lowest-positioned step whose dependencies are all ranked;
        # the one-element aggregate binds that step to `pick`.
        "run_rank",
        "aggregate(IF(_n > 0, sequence(1, _n), CAST(array() AS ARRAY<INT>)), "
        "transform(_idx, i -> CAST(NULL AS INT)), "
        "(ranks, k) -> aggregate(array(array_min(filter(_idx, c -> ranks[c] IS NULL AND "
        "forall(deps[c], d -> ranks[d] IS NOT NULL)))), ranks, "
        "(r, pick) -> transform(r, (x, p) -> IF(p = pick, k, x))))",
    ),
    ("_blocked", "transform(_idx, i -> on_cycle[i] OR exists(anc[i], j -> on_cycle[j]))"),
    (
        # Build stages: 0 without dependencies, else one more than the latest dependency.
        "stage",
        "aggregate(_idx, transform(_idx, i -> IF(NOT _blocked[i] AND size(deps[i]) = 0, 0, CAST(NULL AS INT))), "
        "(st, rnd) -> transform(st, (x, i) -> CASE WHEN x IS NOT NULL THEN x "
        "WHEN _blocked[i] THEN CAST(NULL AS INT) "
        "WHEN forall(deps[i], j -> st[j] IS NOT NULL) THEN array_max(transform(deps[i], j -> st[j])) + 1 END))",
    ),
    ("_targets", "filter(_tnames, t -> t IS NOT NULL)"),
    (
        # Base tables each step reads: source names that are no target of this row.
        "bases",
        "transform(steps, s -> coalesce(filter(transform(s.sources, src -> lower(src.fully_qualified_name)), "
        "x -> x IS NOT NULL AND NOT array_contains(_targets, x)), CAST(array() AS ARRAY<STRING>)))",
    ),
]


def with_step_graph(rows: DataFrame) -> DataFrame:
    """Add the dependency arrays to every config row (NULL steps give empty arrays)."""
    g = rows
    for name, expression in GRAPH_COLUMNS:
        g = g.withColumn(name, F.expr(expression))
    return g.drop("_n", "_tnames", "_blocked")


def unique_rows(config: DataFrame) -> DataFrame:
    """Config rows whose non-NULL pipeline_id occurs in no other row, with non-NULL steps."""
    single = (
        config.where(F.col("pipeline_id").isNotNull())
        .groupBy("pipeline_id")
        .count()
        .where(F.col("count") == 1)
        .select("pipeline_id")
    )
    return config.where(F.col("steps").isNotNull()).join(single, on="pipeline_id", how="left_semi")


def _per_step(g: DataFrame, *cols: str) -> DataFrame:
    """One row per step position with the chosen per-step arrays unzipped."""
    return g.select(
        "pipeline_id",
        F.posexplode(F.arrays_zip(*[F.col(c).alias(c) for c in cols])).alias("step_index", "s"),
    ).select("pipeline_id", F.col("step_index").cast("int").alias("step_index"), *[F.col("s")[c].alias(c) for c in cols])


def config_dependency_edges(config: DataFrame) -> DataFrame:
    """(pipeline_id, from_step, to_step): step to_step reads the target of from_step."""
    g = with_step_graph(unique_rows(config))
    per = _per_step(g, "deps")
    return per.select(
        "pipeline_id", F.explode("deps").alias("from_step"), F.col("step_index").alias("to_step")
    ).select("pipeline_id", F.col("from_step").cast("int"), "to_step").distinct()


def config_step_order(config: DataFrame) -> DataFrame:
    """The 1-based run rank of every step: list order, waiting for the steps it reads."""
    g = with_step_graph(unique_rows(config))
    return _per_step(g, "run_rank").select("pipeline_id", "step_index", F.col("run_rank").cast("int"))


def config_cycles(config: DataFrame) -> DataFrame:
    """Steps that can reach themselves over one or more dependency edges."""
    g = with_step_graph(unique_rows(config))
    return _per_step(g, "on_cycle").where("on_cycle").select("pipeline_id", "step_index")


def config_build_stages(config: DataFrame) -> DataFrame:
    """Stage of every step: 0 without dependencies, else one more than the latest it reads."""
    g = with_step_graph(unique_rows(config))
    return _per_step(g, "stage").select("pipeline_id", "step_index", F.col("stage").cast("int"))


def config_target_lineage(config: DataFrame) -> DataFrame:
    """For every published target, every base table it is built from, directly or not."""
    g = with_step_graph(unique_rows(config))
    g = g.withColumn(
        "lineage",
        F.expr("transform(_idx, i -> array_distinct(concat(bases[i], flatten(transform(anc[i], j -> bases[j])))))"),
    )
    g = g.withColumn("_target", F.expr("transform(steps, s -> lower(s.target.fully_qualified_name))"))
    per = _per_step(g, "_target", "lineage").where(F.col("_target").isNotNull())
    return per.select(
        "pipeline_id", F.col("_target").alias("target_name"), F.explode("lineage").alias("base_name")
    ).distinct()
