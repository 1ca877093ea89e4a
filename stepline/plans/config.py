"""Queries over the config table: every pipeline's steps, sources, rules and arguments.

The config table holds one row per pipeline with an ordered ``steps`` array
(see :data:`CONFIG_SCHEMA`).  These are DataFrame queries over the *whole*
table, so a team can list and audit every pipeline in one job; they unnest the
nested arrays with ``posexplode`` and never pull config rows to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The config layout. Every field, nested ones included, is nullable.
CONFIG_SCHEMA = (
    "pipeline_id STRING, pipeline_name STRING, pipeline_description STRING, "
    "steps ARRAY<STRUCT<"
    "sources: ARRAY<STRUCT<fully_qualified_name: STRING, alias: STRING>>, "
    "transformation: STRUCT<transformation_id: STRING, kwargs: STRING>, "
    "target: STRUCT<target_type: STRING, fully_qualified_name: STRING, comment: STRING, schema: STRING, "
    "expectations: ARRAY<STRUCT<expectation_type: STRING, name: STRING, condition: STRING>>>>>"
)


def size_or_zero(col: Column) -> Column:
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col)).cast("int")


def exploded_steps(config: DataFrame) -> DataFrame:
    """pipeline_id, step_index and the step struct, one row per step of every config row."""
    return config.select(
        "pipeline_id",
        F.posexplode("steps").alias("step_index", "step"),
    ).withColumn("step_index", F.col("step_index").cast("int"))


def config_lookup(config: DataFrame, pipeline_id: str) -> DataFrame:
    """The config rows of ``pipeline_id``; raises ``ValueError`` naming the id if there are none.

    The id filter is pushed into the config table's scan; only the existence
    check (at most one row) comes back to the driver.
    """
    rows = config.where(F.col("pipeline_id") == pipeline_id)
    if not rows.take(1):
        raise ValueError(f"the config table holds no pipeline with id {pipeline_id!r}")
    return rows


def config_steps(config: DataFrame) -> DataFrame:
    """One row per step, in list order, with the config defaults filled in.

    A NULL comment reads as ''; a NULL or '' schema as NULL (inferred); NULL
    source and rule lists count as empty.  Text is kept as written.
    """
    s = F.col("step")
    return exploded_steps(config).select(
        "pipeline_id",
        "step_index",
        s["transformation"]["transformation_id"].alias("transformation_id"),
        s["transformation"]["kwargs"].alias("kwargs"),
        s["target"]["target_type"].alias("target_type"),
        s["target"]["fully_qualified_name"].alias("target_name"),
        F.coalesce(s["target"]["comment"], F.lit("")).alias("comment"),
        F.when(s["target"]["schema"] == "", F.lit(None).cast("string")).otherwise(s["target"]["schema"]).alias("schema"),
        size_or_zero(s["sources"]).alias("source_count"),
        size_or_zero(s["target"]["expectations"]).alias("rule_count"),
    )


def config_sources(config: DataFrame) -> DataFrame:
    """One row per source entry of every step, with its effective alias (NULL means 'df')."""
    src = exploded_steps(config).select(
        "pipeline_id", "step_index", F.posexplode(F.col("step")["sources"]).alias("source_index", "source")
    )
    return src.where(F.col("source").isNotNull()).select(
        "pipeline_id",
        "step_index",
        F.col("source_index").cast("int").alias("source_index"),
        F.col("source")["fully_qualified_name"].alias("fully_qualified_name"),
        F.coalesce(F.col("source")["alias"], F.lit("df")).alias("alias"),
    )


def config_rules(config: DataFrame) -> DataFrame:
    """One row per rule entry of every step, flattened with the step's target name."""
    rules = exploded_steps(config).select(
        "pipeline_id",
        "step_index",
        F.col("step")["target"]["fully_qualified_name"].alias("target_name"),
        F.posexplode(F.col("step")["target"]["expectations"]).alias("rule_index", "rule"),
    )
    return rules.select(
        "pipeline_id",
        "step_index",
        F.col("rule_index").cast("int").alias("rule_index"),
        "target_name",
        F.col("rule")["expectation_type"].alias("expectation_type"),
        F.col("rule")["name"].alias("rule_name"),
        F.col("rule")["condition"].alias("condition"),
    )


# -- JSON arguments ---------------------------------------------------------


# JSON's own grammar of the inside of a string, and of a number.
STRING = r'(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.  Repeated names are allowed.

    Strings and other plain values become two control characters, which JSON text cannot
    hold.  Then the innermost lists and objects collapse to a plain value, once for every
    opening bracket.  A valid text leaves that one value.
    """
    tokens = F.regexp_replace(text, f'"{STRING}"', "\x01")
    tokens = F.regexp_replace(tokens, f"true|false|null|{NUMBER}", "\x02")
    tokens = F.regexp_replace(tokens, r"[ \t\r\n]++", "")
    value, member = r"[\x01\x02]", r"\x01:[\x01\x02]"
    innermost = rf"\[(?:{value}(?:,{value})*+)?+\]|\{{(?:{member}(?:,{member})*+)?+\}}"
    rounds = F.sequence(F.lit(0), F.length(F.regexp_replace(tokens, r"[^\[{]++", "")))
    left = F.reduce(rounds, tokens, lambda rest, _: F.regexp_replace(rest, innermost, "\x02"))
    return ~text.rlike(r"[\x00-\x08\x0b\x0c\x0e-\x1f]") & tokens.startswith("{") & (left == "\x02")


def marked_arguments(kwargs: Column) -> Column:
    """The arguments as a map from name to text; NULL unless a JSON object.

    Spark rewrites numbers as it parses.  So numbers are parsed as strings that begin with
    U+0001 and n, and strings (names too) begin with U+0001 and s.  A name that is repeated
    is repeated in the map.
    """
    split = F.regexp_replace(kwargs, f'"({STRING})"|({NUMBER})', "\x01$1\x02$2\x03")
    marked = F.regexp_replace(split, r"\x01\x02([^\x03]++)\x03", r'"\\u0001n$1"')
    marked = F.replace(F.replace(marked, F.lit("\x01"), F.lit(r'"\u0001s')), F.lit("\x02\x03"), F.lit('"'))
    return F.when(is_json_object(kwargs), F.from_json(marked, "map<string,string>"))


def without_texts(kwargs: Column, names: Iterable[str]) -> Column:
    """The arguments with an empty text for every plain text given to one of ``names``.

    Arguments that are no JSON object, or hold further objects, stay as they are.
    """
    names = "|".join(map(re.escape, names))
    emptied = F.regexp_replace(kwargs, rf'"({names})"([ \t\r\n]*+:[ \t\r\n]*+)"[^"\\]*+"', '"$1"$2""')
    nested = F.regexp_replace(kwargs, f'"{STRING}"', "").rlike(r"\{[^{]*+\{")
    return F.when(is_json_object(kwargs) & ~nested, emptied).otherwise(kwargs)


def argument_names(kwargs: Column) -> Column:
    """The names of the arguments, repeated ones too; NULL unless a JSON object."""
    return F.transform(F.map_keys(marked_arguments(kwargs)), lambda name: F.substring(name, 3, 1 << 30))


def kwargs_means_none(kwargs: Column) -> Column:
    """NULL text, '' or the JSON null: the step takes no arguments."""
    return kwargs.isNull() | kwargs.rlike(r"\A(?:[ \t\r\n]*+null[ \t\r\n]*+)?\z")


def kwargs_is_valid(kwargs: Column) -> Column:
    """Whether the arguments text means no arguments or holds a JSON object."""
    return kwargs_means_none(kwargs) | is_json_object(kwargs)


def config_kwargs(config: DataFrame) -> DataFrame:
    """One row per top-level argument of every step whose arguments are a JSON object.

    Values keep their JSON type (``arg_type``) and are re-written as compact JSON
    (``arg_value``) in which numbers keep their written text.  Of a repeated name the last
    value counts.  Repeated config rows add nothing.
    """
    arguments = marked_arguments(F.col("step")["transformation"]["kwargs"])
    steps = exploded_steps(config).select("pipeline_id", "step_index", arguments.alias("arguments"))
    names = F.map_keys("arguments")
    members = F.filter(
        F.arrays_zip(names.alias("name"), F.map_values("arguments").alias("value")),
        lambda member, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), member["name"]),
    )
    args = steps.select("pipeline_id", "step_index", F.inline(members).alias("name", "value"))
    value = F.col("value")
    content = F.substring(value, 3, 1 << 30)
    nested = F.regexp_replace(value, r'(?<=[\[,:])"\\u0001n([^"]++)"', "$1")
    arg_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("\x01n"), "number")
        .when(value.startswith("\x01s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )
    arg_value = (
        F.when(value.isNull(), "null")
        .when(value.startswith("\x01n"), content)
        .when(value.startswith("\x01s"), F.to_json(content.cast("variant")))
        .otherwise(F.regexp_replace(nested, r'(?<=[\[{,:])"\\u0001s', '"'))
    )
    return args.select(
        "pipeline_id",
        "step_index",
        F.substring("name", 3, 1 << 30).alias("arg_name"),
        arg_type.alias("arg_type"),
        arg_value.alias("arg_value"),
    ).distinct()


# -- checks against other tables -----------------------------------------


def config_repeated_ids(config: DataFrame) -> DataFrame:
    """Pipeline ids held by several config rows, with how many of those rows differ."""
    whole_row = F.struct("pipeline_id", "pipeline_name", "pipeline_description", "steps")
    return (
        config.where(F.col("pipeline_id").isNotNull())
        .groupBy("pipeline_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def config_unknown_functions(config: DataFrame, registry: DataFrame) -> DataFrame:
    """Steps whose function id is NULL or not exactly a registered id."""
    steps = exploded_steps(config).select(
        "pipeline_id", "step_index", F.col("step")["transformation"]["transformation_id"].alias("transformation_id")
    )
    known = registry.select("transformation_id").where(F.col("transformation_id").isNotNull()).distinct()
    return steps.join(known, on="transformation_id", how="left_anti").select(
        "pipeline_id", "step_index", "transformation_id"
    ).distinct()


def config_kwargs_mismatch(config: DataFrame, registry: DataFrame) -> DataFrame:
    """Steps whose argument names differ from those their registered function takes.

    missing_args keeps registry order; extra_args is sorted by code point.
    Steps with arguments that are neither absent nor a JSON object are left
    to the audit.
    """
    kw = F.col("step")["transformation"]["kwargs"]
    steps = exploded_steps(config).select(
        "pipeline_id",
        "step_index",
        F.col("step")["transformation"]["transformation_id"].alias("transformation_id"),
        F.when(kwargs_means_none(kw), F.array().cast("array<string>"))
        .otherwise(F.array_distinct(argument_names(kw)))
        .alias("given"),
    ).where(F.col("given").isNotNull())
    reg = registry.select("transformation_id", "arg_names")
    joined = steps.join(reg, on="transformation_id", how="inner")
    out = joined.select(
        "pipeline_id",
        "step_index",
        "transformation_id",
        F.array_except(F.coalesce("arg_names", F.array().cast("array<string>")), "given").alias("missing_args"),
        F.array_sort(F.array_except("given", F.coalesce("arg_names", F.array().cast("array<string>")))).alias("extra_args"),
    )
    return out.where((F.size("missing_args") > 0) | (F.size("extra_args") > 0)).distinct()


def row_target_names(steps: Column) -> Column:
    """Lower-cased, non-NULL target names of every step of a config row."""
    names = F.transform(steps, lambda s: F.lower(s["target"]["fully_qualified_name"]))
    return F.filter(names, lambda n: n.isNotNull())


def config_missing_sources(config: DataFrame, existing_tables: Iterable[str]) -> DataFrame:
    """Source names that are neither an existing table nor a target of the same config row.

    Names compare ignoring letter case but not white space; a NULL name is
    missing.
    """
    existing = [t.lower() for t in existing_tables]
    rows = config.select("pipeline_id", "steps", row_target_names(F.col("steps")).alias("targets"))
    steps = rows.select("pipeline_id", "targets", F.posexplode("steps").alias("step_index", "step"))
    src = steps.select(
        "pipeline_id",
        F.col("step_index").cast("int").alias("step_index"),
        "targets",
        F.explode(F.col("step")["sources"]).alias("source"),
    )
    name = F.col("source")["fully_qualified_name"]
    found = F.lower(name).isin(existing) | F.array_contains(F.col("targets"), F.lower(name))
    return src.where(name.isNull() | ~F.coalesce(found, F.lit(False))).select(
        "pipeline_id", "step_index", name.alias("fully_qualified_name")
    ).distinct()


def config_target_conflicts(config: DataFrame) -> DataFrame:
    """Target names (lower-cased) that steps of two or more pipelines publish."""
    steps = exploded_steps(config).select(
        "pipeline_id", "step_index", F.lower(F.col("step")["target"]["fully_qualified_name"]).alias("target_name")
    ).where(F.col("target_name").isNotNull())
    return (
        steps.groupBy("target_name")
        .agg(
            F.count_distinct("pipeline_id").alias("pipeline_count"),
            F.count_distinct("pipeline_id", "step_index").alias("step_count"),
        )
        .where(F.col("pipeline_count") >= 2)
    )
