"""Jobs over the config table: listing, checking and auditing every pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepline.jobs.common import FEEDS, config_table, open_workspace, registry_table
from stepline.plans import audit, config, graph, inspect


def config_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps of the pipeline named by session setting pipeline_id (by default the first id)."""
    cfg = config_table(spark, data_dir)
    pipeline_id = spark.conf.get("pipeline_id", None) or cfg.agg({"pipeline_id": "min"}).first()[0]
    return config.config_steps(config.config_lookup(cfg, pipeline_id))


def config_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of every pipeline, in order, with the config defaults filled in."""
    return config.config_steps(config_table(spark, data_dir))


def config_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source entry of every step, with its effective alias."""
    return config.config_sources(config_table(spark, data_dir))


def config_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality rule of every step, with its target name."""
    return config.config_rules(config_table(spark, data_dir))


def config_kwargs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level JSON argument of every step, with its JSON type."""
    return config.config_kwargs(config_table(spark, data_dir))


def config_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline ids held by several config rows."""
    return config.config_repeated_ids(config_table(spark, data_dir))


def config_unknown_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps calling a function id the registry does not hold."""
    return config.config_unknown_functions(config_table(spark, data_dir), registry_table(spark, data_dir))


def config_kwargs_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps whose arguments differ from those their registered function takes."""
    return config.config_kwargs_mismatch(config_table(spark, data_dir), registry_table(spark, data_dir))


def config_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names that are neither a landing feed nor a target of the same pipeline."""
    return config.config_missing_sources(config_table(spark, data_dir), list(FEEDS))


def config_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target names published by more than one pipeline."""
    return config.config_target_conflicts(config_table(spark, data_dir))


def config_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which step reads which other step's target, within each pipeline."""
    return graph.config_dependency_edges(config_table(spark, data_dir))


def config_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which each pipeline's steps run."""
    return graph.config_step_order(config_table(spark, data_dir))


def config_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps on a dependency loop."""
    return graph.config_cycles(config_table(spark, data_dir))


def config_target_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All base tables each published target is built from."""
    return graph.config_target_lineage(config_table(spark, data_dir))


def config_build_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build stage of every step."""
    return graph.config_build_stages(config_table(spark, data_dir))


def config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every config problem that must stop a pipeline before anything is written."""
    return audit.config_audit(config_table(spark, data_dir), registry_table(spark, data_dir))


def step_output_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns each configured step would publish, from analysis alone."""
    return inspect.step_output_schemas(open_workspace(spark, data_dir), config_table(spark, data_dir))


def rule_condition_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured rule is a valid boolean condition over its step's output."""
    return inspect.rule_condition_validity(open_workspace(spark, data_dir), config_table(spark, data_dir))


def declared_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns that are missing, extra or of a clashing type in each stored step's result."""
    return inspect.declared_schema_conformance(open_workspace(spark, data_dir), config_table(spark, data_dir))
