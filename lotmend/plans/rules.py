"""Validate the rules that restrict feature values against the catalogue and against each other.

A rule's condition is either a company certificate or a value of a source feature. Rules of the
second kind make one feature depend on another, and together form the dependency graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    explode_outer,
    lit,
    min_by,
    size,
    when,
)

from lotmend.functions.arrays import distinct_values, array_not_contains, values_not_in
from lotmend.operators import graph
from lotmend.operators.joins import lookup_unique

# Values of feature_type.
SELECT = 0
NUMBER_FEATURE_TYPE = 1

UNKNOWN_FEATURE = "UNKNOWN_FEATURE"
INVALID_VALUE = "INVALID_VALUE"


def _filter_rules_with_target(rules: DataFrame) -> DataFrame:
    return rules.filter(col("target_feature_id") != 0)


def get_certificate_rules(rules: DataFrame) -> DataFrame:
    """Return rules whose only condition is a certificate, with the target as ``feature_id``."""
    has_no_source = col("source_feature_id").isNull() & col("source_values_id").isNull()
    return (
        _filter_rules_with_target(rules)
        .filter((col("company_cert_id") != 0) & has_no_source)
        .select(
            "rule_id",
            "company_cert_id",
            col("target_feature_id").alias("feature_id"),
            "target_values",
        )
    )


def find_certificate_violations(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find unknown target features (deduplicated) and invalid Select values in certificate rules.

    Raises:
        DuplicateKey: If the catalogue contains a duplicate ``feature_id``.
    """
    known_features = catalog.withColumn("known", lit(True))
    is_known = col("known")
    value = col("value_id")
    invalid_values = when(
        col("feature_type") == SELECT, values_not_in("target_values", "allowed_values")
    )
    return (
        lookup_unique(get_certificate_rules(rules), known_features, ["feature_id"])
        .withColumn("value_id", explode_outer(invalid_values))
        .filter(is_known.isNull() | value.isNotNull())
        .select(
            when(is_known, INVALID_VALUE).otherwise(UNKNOWN_FEATURE).alias("violation"),
            "feature_id",
            when(is_known, col("rule_id")).alias("rule_id"),
            value,
        )
        .distinct()
    )


def find_unknown_triggers(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find rules that can never fire because their source feature or value does not exist."""
    feature_type = col("feature_type")
    is_unknown_value = (feature_type == SELECT) & array_not_contains(
        "allowed_values", col("source_values_id")
    )
    problem = when(feature_type.isNull(), "UNKNOWN_SOURCE").when(
        is_unknown_value, "UNKNOWN_VALUE"
    )
    source_features = catalog.withColumnRenamed("feature_id", "source_feature_id")
    return (
        rules.filter("source_feature_id IS NOT NULL AND source_values_id IS NOT NULL")
        .join(source_features, "source_feature_id", "left")
        .select(
            "rule_id", "source_feature_id", "source_values_id", problem.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def find_range_violations(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find rule target values that fall outside a Number feature's bounds."""
    value = col("target_value")
    side = when(value < col("min_value"), "BELOW").when(
        value > col("max_value"), "ABOVE"
    )
    return (
        rules.withColumnRenamed("target_feature_id", "feature_id")
        .join(catalog.filter(col("feature_type") == NUMBER_FEATURE_TYPE), "feature_id")
        .select(
            "rule_id",
            "feature_id",
            explode(distinct_values("target_values")).alias("target_value"),
            "min_value",
            "max_value",
        )
        .withColumn("side", side)
        .filter(col("side").isNotNull())
    )


def find_conflicting_rules(rules: DataFrame) -> DataFrame:
    """Find groups of rules with the same condition and target but no allowed value in common.

    A value is in the intersection if every rule in the group lists it, so counting replaces array
    intersection. A null sentinel is appended to each rule's values; its count is the group size.
    """
    group_keys = [
        "company_cert_id",
        "source_feature_id",
        "source_values_id",
        "target_feature_id",
    ]
    value_counts = (
        _filter_rules_with_target(rules)
        .withColumn("values", distinct_values("target_values"))
        .filter(size("values") > 0)
        .select(
            *group_keys,
            "rule_id",
            explode(array_append("values", lit(None).cast("int"))),
        )
        .groupBy(*group_keys, col("col").alias("value"))
        .agg(count("*").alias("rules"), F.min("rule_id").alias("rule_id"))
    )
    rule_groups = value_counts.groupBy(*group_keys).agg(
        F.min("rule_id").alias("first_rule_id"),
        F.max("rules").alias("rule_count"),
        F.max(when(col("value").isNotNull(), col("rules"))).alias("best_support"),
    )
    return rule_groups.filter("best_support < rule_count").select(
        "first_rule_id", *group_keys, "rule_count"
    )


def build_dependency_edges(rules: DataFrame) -> DataFrame:
    """Return an edge from ``source`` to ``target`` for each rule that specifies both."""
    return (
        _filter_rules_with_target(rules)
        .filter(col("source_feature_id").isNotNull())
        .select(
            "rule_id",
            col("source_feature_id").alias("source"),
            col("target_feature_id").alias("target"),
        )
    )


def resolve_first_dependency_chains(rules: DataFrame) -> DataFrame:
    """Follow each feature's first rule transitively to a terminal feature or a cycle."""
    edges = build_dependency_edges(rules)
    first_edges = edges.groupBy(col("source").alias("node")).agg(
        min_by("target", "rule_id").alias("next_node")
    )
    target_nodes = edges.select(col("target").alias("node"))
    successors = first_edges.unionByName(target_nodes, allowMissingColumns=True)
    return graph.resolve_chains(successors).toDF(
        "feature_id", "next_feature_id", "endless", "end_feature_id", "hops"
    )


def compute_dependency_impact(rules: DataFrame) -> DataFrame:
    """Compute how many other features are reachable from each source feature, and at what depth."""
    return graph.summarize_reachability(
        build_dependency_edges(rules)
    ).withColumnRenamed("node", "feature_id")


def compute_dependency_levels(rules: DataFrame) -> DataFrame:
    """Compute each feature's longest-path depth; it is ``blocked`` if it depends on a cycle."""
    return graph.longest_path_depths(build_dependency_edges(rules)).select(
        col("node").alias("feature_id"), "depth", col("depth").isNull().alias("blocked")
    )
