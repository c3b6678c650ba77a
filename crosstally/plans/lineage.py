"""Model lineage, change impact and root cause analysis. Each build is treated as a separate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from crosstally.operators import graphs
from crosstally.operators.keyed import skew_aware_join, union_all
from crosstally.plans.catalog import SERVED_PREFIX, changed_models
from crosstally.policy import Policies
from crosstally.session import materialize
from crosstally.sources import artifacts

_MODEL_KEY = ["build_id", "model"]
_UPSTREAM_EDGE_COLUMNS = {"children": "tails", "parents": "heads"}
_DOWNSTREAM_EDGE_COLUMNS = {"parents": "tails", "children": "heads"}


def edges(builds: DataFrame) -> DataFrame:
    """Return the direct parents of every model: its source tables and the models it references."""
    parents_expr = """
        inline(concat(
            transform(sources, (name, i) -> struct('source' AS parent_kind, name AS parent, i + 1 AS ordinal,
                                                   false AS parent_is_model)),
            transform(refs, (name, i) -> struct('ref' AS parent_kind, name AS parent, i + 1 AS ordinal,
                                                NOT array_contains(dangling, name) AS parent_is_model))))"""
    return (
        artifacts.read_builds(builds, artifacts.PARENTS)
        .selectExpr("*", "array_except(flatten(models.refs), models.model) AS dangling")
        .selectExpr("build_id", "dangling", "inline(models)")
        .selectExpr("build_id", "model", parents_expr)
    )


def transitive_closure(builds: DataFrame) -> DataFrame:
    """Return all ancestors of each model, including source tables, with the shortest distance to each."""
    # A source and a model may share a name, so node IDs have a type prefix: 's' for source, 'r' for ref.
    upstream_graphs = artifacts.read_builds(builds, artifacts.PARENTS).selectExpr(
        "build_id",
        "transform(models, it -> 'r' || it.model) AS starts",
        "flatten(transform(models, it -> array_repeat('r' || it.model, size(it.refs) + size(it.sources)))) AS tails",
        """flatten(transform(models, it -> concat(transform(it.refs, name -> 'r' || name),
                                                  transform(it.sources, name -> 's' || name)))) AS heads""",
    )
    return graphs.find_reachable_nodes(upstream_graphs, ["build_id"]).selectExpr(
        "build_id",
        "substr(start, 2) AS model",
        "IF(startswith(node, 's'), 'source', 'ref') AS ancestor_kind",
        "substr(node, 2) AS ancestor",
        "distance",
    )


def build_order(builds: DataFrame) -> DataFrame:
    """Return each model's topological level as ``wave``. A wave's models can be built in parallel after earlier waves."""
    downstream_graphs = _ref_graphs(builds).withColumnsRenamed(
        {**_DOWNSTREAM_EDGE_COLUMNS, "names": "starts"}
    )
    return graphs.compute_topological_levels(
        downstream_graphs, ["build_id"]
    ).withColumnsRenamed({"node": "model", "loose_edges": "dangling_refs"})


def blast_radius(changes: DataFrame, builds: DataFrame) -> DataFrame:
    """Return every model that each change can affect, along with the nearest changed model."""
    ref_graphs = materialize(_ref_graphs(builds), "graphs")
    changed = _known(changed_models(changes), ref_graphs)
    return (
        changed.join(_reach(changed, ref_graphs, _DOWNSTREAM_EDGE_COLUMNS), _MODEL_KEY)
        .groupBy("run_id", "node")
        .agg(expr("min(struct(distance, model AS nearest_changed)) AS nearest"))
        .selectExpr(
            "run_id",
            "node AS model",
            "nearest.*",
            f"startswith(node, '{SERVED_PREFIX}') AS is_served",
        )
    )


def root_causes(history: DataFrame, changes: DataFrame, builds: DataFrame) -> DataFrame:
    """For each flagged model in a run, find the farthest flagged model upstream and whether the change can affect it."""
    ref_graphs = materialize(_ref_graphs(builds), "graphs")
    flagged_targets = (
        history.filter("diff_pct > threshold")
        .selectExpr(
            "run_id",
            "substring_index(table_pair, ' -> ', -1) AS model",
            "true AS flagged",
        )
        .distinct()
        .join(changes.select("run_id", "build_id"), "run_id")
    )
    candidates = union_all(
        [flagged_targets, changed_models(changes).withColumn("changed", lit(True))]
    )
    aggregations = F.max("flagged").alias("flagged"), F.max("changed").alias("changed")
    model_status = materialize(
        _known(candidates, ref_graphs)
        .groupBy("run_id", *_MODEL_KEY)
        .agg(*aggregations),
        "marked-models",
    )
    flagged = model_status.filter("flagged").select("run_id", *_MODEL_KEY)
    return (
        flagged.join(_reach(flagged, ref_graphs, _UPSTREAM_EDGE_COLUMNS), _MODEL_KEY)
        .join(model_status.withColumnRenamed("model", "node"), ["run_id", "node"])
        .groupBy("run_id", "model")
        .agg(
            expr("int(count_if(flagged AND distance > 0)) AS flagged_ancestors"),
            expr(
                "min(IF(flagged, struct(-distance AS rank, node), NULL)).node AS origin_model"
            ),
            expr("count(changed) > 0 AS reached_by_change"),
        )
    )


def check_coverage(
    builds: DataFrame, history: DataFrame, policies: Policies
) -> DataFrame:
    """Return scheduled check coverage for each current model and environment: 'direct', 'downstream' or 'none'.

    A check covers its target model directly, and all of that model's upstream dependencies indirectly.
    """
    ref_graphs = materialize(
        _ref_graphs(artifacts.get_latest_readable_builds(builds)), "graphs"
    )
    targets = (
        history.filter("trigger_type = 'data_load' AND contains(table_pair, ' -> ')")
        .groupBy(
            expr("substring_index(table_pair, ' -> ', -1) AS model"), "environment"
        )
        .agg(
            expr("int(count(DISTINCT metric)) AS metric_count"),
            expr("max(run_timestamp) AS last_checked_at"),
        )
    )
    checked_models = materialize(targets, "checked-models")
    models = ref_graphs.select("project", "build_id", explode("names").alias("model"))
    downstream_coverage = (
        _reach(
            models.join(checked_models, "model", "semi"),
            ref_graphs,
            _UPSTREAM_EDGE_COLUMNS,
        )
        .filter("node != model")
        .join(checked_models, "model")
        .groupBy("build_id", col("node").alias("model"), "environment")
        .agg(expr("int(count(*)) AS checked_descendants"))
    )
    coverage_expr = "CASE WHEN metric_count > 0 THEN 'direct' WHEN checked_descendants > 0 THEN 'downstream' ELSE 'none' END"
    return (
        models.withColumn("policy", policies.each())
        .select(*models.columns, "policy.environment")
        .join(checked_models, ["model", "environment"], "left")
        .join(downstream_coverage, [*_MODEL_KEY, "environment"], "left")
        .select(
            *models.columns,
            "environment",
            "metric_count",
            "last_checked_at",
            "checked_descendants",
        )
        .fillna(0, ["metric_count", "checked_descendants"])
        .withColumn("coverage", expr(coverage_expr))
    )


def _ref_graphs(builds: DataFrame) -> DataFrame:
    """Return each build's model ``names`` and its ref edges as the parallel arrays ``children`` and ``parents``."""
    return artifacts.read_builds(builds, artifacts.PARENTS).selectExpr(
        "project",
        "build_id",
        "models.model AS names",
        "flatten(transform(models, it -> array_repeat(it.model, size(it.refs)))) AS children",
        "flatten(models.refs) AS parents",
    )


def _known(df: DataFrame, ref_graphs: DataFrame) -> DataFrame:
    """Filter to the rows whose ``model`` exists in their build."""
    return skew_aware_join(
        df,
        ref_graphs.select("build_id", explode("names").alias("model")),
        _MODEL_KEY,
        "semi",
    )


def _reach(
    models: DataFrame, ref_graphs: DataFrame, edge_columns: dict[str, str]
) -> DataFrame:
    """Return each ``node`` reachable from known models, including themselves. Start nodes are deduplicated."""
    start_nodes = models.groupBy("build_id").agg(collect_set("model").alias("starts"))
    directed_graphs = ref_graphs.withColumnsRenamed(edge_columns).join(
        start_nodes, "build_id"
    )
    reachable = graphs.find_reachable_nodes(
        directed_graphs, ["build_id"], with_starts=True
    )
    # Spark cannot estimate the size of the traversal output, so hint a sort-merge join to prevent a broadcast.
    return reachable.withColumnRenamed("start", "model").hint("merge")
