"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared work folder, so losing an executor recomputes at most one.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from careledger.checkpoints import materialize, materialize_with_counts
from careledger.operators.skew import salted_join


def find_paths_to_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node and sum the weights along the path to it.

    `nodes` has one row per `node`, with its `parent` and `weight`. A node whose parent is null or is
    not in `nodes` is a root. The result has `node`, `root`, `depth` and `total`, the path weight
    including both endpoints. The last three are null if the path leads into a cycle.

    Uses pointer jumping: unresolved paths double in length with each iteration. The shortest one that
    leads to a root always resolves, so if an iteration resolves none, all the rest lead into cycles.
    """
    nodes = materialize(nodes)
    self_path = _build_path_struct("node", 0, "weight", ended=True)
    parents = nodes.select(
        col("node").alias("parent"), struct("parent", "weight").alias("above")
    )
    initial_path = (
        when(isnull("above"), self_path)
        .when(
            isnull("above.parent"),
            _build_path_struct("parent", 1, "weight + above.weight", ended=True),
        )
        .otherwise(_build_path_struct("parent", 1, "weight", ended=False))
    )
    child_nodes = salted_join(
        nodes.filter(isnotnull("parent")), parents, "parent", "left"
    )
    paths = child_nodes.select("node", initial_path.alias("path")).select(
        "node", "path.*"
    )

    resolved_paths: list[DataFrame] = []
    while True:
        paths, counts = materialize_with_counts(paths, ended="ended", open="NOT ended")
        if not counts["ended"] or not counts["open"]:
            break
        next_segments = reduce(DataFrame.unionByName, [paths, *resolved_paths]).select(
            col("node").alias("tip"),
            struct("tip", "depth", "total", "ended").alias("onward"),
        )
        resolved_paths.append(paths.filter("ended"))
        paths = salted_join(paths.filter("NOT ended"), next_segments, "tip").selectExpr(
            "node",
            "onward.tip",
            "depth + onward.depth AS depth",
            "total + onward.total AS total",
            "onward.ended",
        )

    parentless_paths = (
        nodes.filter(isnull("parent"))
        .select("node", self_path.alias("path"))
        .select("node", "path.*")
    )
    return reduce(
        DataFrame.unionByName, [parentless_paths, paths, *resolved_paths]
    ).selectExpr(
        "node",
        "IF(ended, tip, NULL) AS root",
        "IF(ended, depth, NULL) AS depth",
        "IF(ended, total, NULL) AS total",
    )


def _build_path_struct(tip_sql: str, depth: int, total_sql: str, ended: bool) -> Column:
    """Build the struct holding a path's state. Until it is resolved, `total` excludes the weight of `tip`."""
    return expr(
        f"struct({tip_sql} AS tip, {depth}L AS depth, {total_sql} AS total, {ended} AS ended)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected integer edges (`a`, `b`) with a representative node as its `component`.

    Each iteration assigns every node to the lowest-ranked among itself and its neighbours, then contracts
    each group into one node. Pseudo-random ranks shrink any graph, even a single long chain, by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each ranking is used for two iterations, as a star graph needs two to collapse. The first ranks by id.
    """
    label_mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    for iteration in count():
        label_mappings.append(
            materialize(_find_representatives(edges, ranking=iteration // 2))
        )
        edges, counts = materialize_with_counts(
            _contract_edges(edges, label_mappings[-1]), edges="true"
        )
        if not counts["edges"]:
            break
    return reduce(_propagate_component_labels, reversed(label_mappings))


def _find_representatives(edges: DataFrame, ranking: int) -> DataFrame:
    """Map each node to the lowest-ranked among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(ranking), node_col) if ranking else col(node_col)

    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = neighbours.groupBy("node").agg(
        min_by("neighbour", rank("neighbour")).alias("best")
    )
    representative = when(rank("best") < rank("node"), col("best")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", representative.alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        joined = salted_join(
            relabelled,
            representatives.withColumnRenamed("node", endpoint),
            endpoint,
            key_rows=edges,
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_component_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel the nodes of an earlier iteration with the final component of their representative."""
    final_labels = later.selectExpr("node AS component", "component AS final")
    joined = salted_join(earlier, final_labels, "component", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
