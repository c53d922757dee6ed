"""Queries over the rules that constrain feature values and the resulting dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lotmend.plans import rules
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def rules_with_unknown_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that can never fire because their source feature or value is not in the catalog."""
    tables = FolderTables(spark, data_dir)
    return rules.find_unknown_triggers(
        tables["feature_rules"], tables["feature_catalog"]
    )


def rule_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule values outside the bounds of their Number feature."""
    tables = FolderTables(spark, data_dir)
    return rules.find_range_violations(
        tables["feature_rules"], tables["feature_catalog"]
    )


def conflicting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of rules that share a condition and target but have no allowed value in common."""
    return rules.find_conflicting_rules(FolderTables(spark, data_dir)["feature_rules"])


def dependency_chain_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each feature's chain of first dependencies to its end, or report a cycle."""
    return rules.resolve_first_dependency_chains(
        FolderTables(spark, data_dir)["feature_rules"]
    )


def dependency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features that directly or transitively depend on each feature."""
    return rules.compute_dependency_impact(
        FolderTables(spark, data_dir)["feature_rules"]
    )


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature a topological level, unless it is blocked by a cycle."""
    return rules.compute_dependency_levels(
        FolderTables(spark, data_dir)["feature_rules"]
    )
