"""Graph algorithms implemented as iterative joins.

Each runs to convergence, without a limit on path length. Every pass is materialized to shared
storage, which truncates the lineage and lets the job survive the loss of an executor.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.joins import join_skewed
from kerbflow.operators.roads import RoadLookup
from kerbflow.session import materialize, materialize_counting, release

# Materializing a pass costs more than an extra join, so each pass runs several steps.
STEPS_PER_PASS = 3
# Updates from up to this many passes are unioned on read before they are compacted.
_PASSES_PER_MERGE = 16
# Relative tolerance: summing a route in another order may lower its cost by rounding error alone.
_EPSILON = 1e-13


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each ``node``'s ``root`` and ``hops`` in a forest where roots have a null ``parent``.

    Uses pointer jumping, so the number of passes is logarithmic in the depth. Nodes that have
    reached their root are not written again.
    """
    pointers = parents.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.isnotnull("parent").cast("int").alias("hops"),
        F.isnull("parent").alias("arrived"),
    )
    resolved: list[DataFrame] = []
    while True:
        pointers, num_unresolved = materialize_counting(
            pointers, "pointers", ~F.col("arrived")
        )
        all_pointers = reduce(DataFrame.unionByName, resolved, pointers)
        if not num_unresolved:
            return all_pointers.drop("arrived")
        resolved.append(pointers.filter("arrived"))
        ancestor_pointers = all_pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "hops", "arrived").alias("onward"),
        )
        pointers = pointers.filter(~F.col("arrived"))
        for _ in range(STEPS_PER_PASS):
            pointers = pointers.join(ancestor_pointers, "root").select(
                "node",
                "onward.root",
                (F.col("hops") + F.col("onward.hops")).alias("hops"),
                "onward.arrived",
            )


def _min_neighbours(edges: DataFrame, scope: str) -> DataFrame:
    return edges.groupBy(scope, "high").agg(F.min("low").alias("lowest"))


def connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Compute the connected components of many independent graphs, one per ``scope`` value.

    ``edges`` has the scope column and two endpoints, ``high`` > ``low``. The result maps each
    ``node`` to its ``component``, the lowest node connected to it; that node itself has no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and no task collects a node's
    adjacency list.
    """
    edges = materialize(edges.select(scope, "high", "low"), "edges")
    while True:
        low_min_neighbours = _min_neighbours(edges, scope).withColumnRenamed(
            "high", "low"
        )
        large_star = join_skewed(
            edges, low_min_neighbours, [scope, "low"], "left"
        ).select(
            scope,
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.isnotnull("lowest").alias("moved"),
        )
        needs_relink = F.col("low") != F.col("lowest")
        small_star = (
            join_skewed(large_star, _min_neighbours(large_star, scope), [scope, "high"])
            .groupBy(
                scope,
                F.when(needs_relink, F.col("low"))
                .otherwise(F.col("high"))
                .alias("high"),
                F.col("lowest").alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
        )
        previous_edges = edges
        edges, num_changed = materialize_counting(small_star, "edges", F.col("moved"))
        release(previous_edges)
        if not num_changed:
            return edges.select(
                scope, F.col("high").alias("node"), F.col("low").alias("component")
            )


def _with_unique_successor(edges: DataFrame) -> DataFrame:
    """Return the cheapest edge per pair, with ``way_on`` set if only one other node can follow."""
    min_cost_edges = _min_cost_steps(edges.filter("node != next_node"))
    successors = F.array_distinct(F.array(F.min("next_node"), F.max("next_node")))
    low_degree_nodes = (
        min_cost_edges.groupBy("node")
        .agg(successors.alias("exits"), F.count("*").alias("roads"))
        .filter("roads <= 2")
        .select(F.col("node").alias("next_node"), "exits")
    )
    forward_nodes = F.array_except("exits", F.array("node"))
    unique_successor = F.when(F.size(forward_nodes) == 1, forward_nodes[0]).alias(
        "way_on"
    )
    return join_skewed(min_cost_edges, low_degree_nodes, ["next_node"], "left").select(
        *min_cost_edges.columns, unique_successor
    )


def _add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return ``edges`` plus shortcuts spanning 4, 16, 64 or more edges of non-branching paths.

    Such a path is then traversed in logarithmically many steps. Shortcuts preserve costs, so the
    loop can stop once fewer remain extendable than the next span, which also terminates on cycles.
    """
    shortcuts = _with_unique_successor(edges).withColumn("way_in", F.col("next_node"))
    levels, span = [], 1
    while True:
        shortcuts, num_extendable = materialize_counting(
            shortcuts, "shortcuts", F.isnotnull("way_on")
        )
        levels.append(shortcuts)
        span *= STEPS_PER_PASS + 1
        if num_extendable < span:
            break
        extensions = shortcuts.select(
            "node", "way_in", F.struct("next_node", "step_cost", "way_on")
        )
        extensions = extensions.toDF("next_node", "way_on", "onward")
        for _ in range(STEPS_PER_PASS):
            shortcuts = shortcuts.join(extensions, ["next_node", "way_on"]).select(
                "node",
                "onward.next_node",
                (F.col("step_cost") + F.col("onward.step_cost")).alias("step_cost"),
                "onward.way_on",
                "way_in",
            )
    # Zero-cost self-loops let a fixed chain of joins also find routes with fewer hops.
    self_loops = levels[0].withColumns(
        {"node": F.col("next_node"), "step_cost": F.lit(0.0)}
    )
    steps = materialize(
        _min_cost_steps(reduce(DataFrame.unionByName, levels, self_loops)), "steps"
    )
    release(*levels)
    return steps


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its shortest-path ``cost`` for every reachable ``node``.

    ``edges`` has ``node``, ``next_node`` and a positive ``step_cost``; ``sources`` has ``node``.
    Uses Bellman-Ford, expanding only the frontier of nodes that the previous pass improved. A pass
    writes just those nodes, and its files are released once they have been merged. The pass count
    is linear in the branch points on a route, but logarithmic in the path lengths between them.
    """
    steps = _add_shortcut_edges(edges)
    outgoing_edges = RoadLookup(steps, "node")
    initial_routes = sources.select(
        "node", F.lit(0.0).alias("cost"), F.col("node").alias("source")
    )
    passes = [materialize(initial_routes, "routes")]
    improved = True
    while improved:
        frontier = passes[-1]
        for _ in range(STEPS_PER_PASS):
            next_hop_cols = {
                "node": F.col("next_node"),
                "cost": F.col("cost") + F.col("step_cost"),
            }
            frontier = _min_cost_routes(
                outgoing_edges.join(frontier).withColumns(next_hop_cols)
            )
        known_routes = reduce(DataFrame.unionByName, passes).toDF(
            "known_node", "known_cost", "origin"
        )
        is_not_cheaper = F.col("cost") >= F.col("known_cost") * (1 - _EPSILON)
        updates = frontier.join(
            known_routes,
            (F.col("node") == F.col("known_node")) & is_not_cheaper,
            "anti",
        )
        updates, improved = materialize_counting(updates, "routes", F.lit(True))
        if len(passes) == _PASSES_PER_MERGE:
            passes = [_merge_passes(passes)]
        passes.append(updates)
    release(steps)
    return _merge_passes(passes)


def _min_cost_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("node", "next_node").agg(F.min("step_cost").alias("step_cost"))


def _min_cost_routes(routes: DataFrame) -> DataFrame:
    route = F.min(F.struct("cost", "source")).alias("route")
    return routes.groupBy("node").agg(route).select("node", "route.*")


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    merged = materialize(
        _min_cost_routes(reduce(DataFrame.unionByName, passes)), "routes"
    )
    release(*passes)
    return merged
