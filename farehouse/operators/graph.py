"""Graph algorithms as iterative joins over an edge table with `source` and `target` columns.

Each pass runs several iterations, then checkpoints its state to shared scratch space. This keeps
query plans short and limits recomputation after executor loss to one pass. Edges are counted and
broadcast only if they fit within the broadcast limit.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import broadcast_if_small, union_all
from farehouse.sources.scratch import get_scratch_root, stash, materialize_for_join

_WALK_STEPS_PER_PASS = 10
_HOPS_PER_PASS = 4
_STRIDES_PER_PASS = 4
_EDGES_PER_TASK = 500_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`.

    With probability `damping`, the random walk follows an edge chosen by `weight`. Otherwise, and
    always at a dangling node, it teleports to a random node. The L1 error is at most `tolerance`.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie strictly between 0 and 1")
    # Each pass contracts the error by at least this factor. This bounds the number of passes and
    # gives a bound on the remaining error from the last pass's delta.
    decay = damping**_WALK_STEPS_PER_PASS
    with get_scratch_root(edges.sparkSession).temporary_child("page-rank") as tmp_dir:
        matrix = stash(
            _compute_transition_probabilities(stash(edges, tmp_dir), damping), tmp_dir
        )
        state = matrix.filter("source IS NULL").selectExpr(
            "target AS node", "chance AS mass"
        )
        entry_count = matrix.count()
        for _ in range(math.ceil(math.log(tolerance * damping**2 / 8, decay))):
            # Scale the partition count with the graph so small graphs iterate without shuffles.
            ranks = state.select("node", "mass").coalesce(
                math.ceil(entry_count / _EDGES_PER_TASK)
            )
            state = stash(
                _propagate_mass(ranks, broadcast_if_small(matrix, entry_count)), tmp_dir
            )
            delta, node_mass = state.selectExpr(
                "sum(abs(mass - earlier))", "sum(mass) FILTER (WHERE node IS NOT NULL)"
            ).first()
            if (
                node_mass is None
                or 2 * delta * decay / (1 - decay) <= tolerance * node_mass
            ):
                break
        score = (F.col("mass") / F.lit(node_mass)).alias("score")
        return stash(state.filter("node IS NOT NULL").select("node", score))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum `cost` per `source` and `target`, and the fewest `hops` at that cost.

    Edges must be distinct, with no self-loops and a positive integer `cost`. Each iteration extends
    only the paths improved by the previous one, until convergence. Unreachable pairs are omitted.
    """
    with get_scratch_root(edges.sparkSession).temporary_child(
        "shortest-paths"
    ) as tmp_dir:
        edges = stash(edges, tmp_dir)
        # Pack cost and hops into one integer so a plain hash aggregation minimizes both.
        hop_limit = edges.agg(F.count_distinct("source")).first()[0] + 2
        packed = edges.select(
            "source", "target", (F.col("cost") * hop_limit + 1).alias("length")
        )
        relaxation_edges = materialize_for_join(
            _build_relaxation_edges(packed), tmp_dir
        )
        paths = packed.withColumn("improved", F.lit(True))
        while not paths.filter("improved").isEmpty():
            # A path's source is fixed, so with broadcast edges this is the only shuffle per pass.
            paths = paths.repartition(
                edges.sparkSession.sparkContext.defaultParallelism, "source"
            )
            for _ in range(_HOPS_PER_PASS):
                paths = _extend(paths, relaxation_edges)
            paths = stash(paths, tmp_dir)
        return stash(
            paths.select(
                "source",
                "target",
                F.call_function("div", "length", F.lit(hop_limit)).alias("cost"),
                (F.col("length") % hop_limit).cast("int").alias("hops"),
            )
        )


def find_successor_components(successors: DataFrame) -> DataFrame:
    """Label each `node` of a functional graph with its connected `component`.

    Every node has exactly one `successor`, possibly itself, so each component has a single cycle.
    The smallest node on that cycle is the label. Pointer jumping multiplies the steps covered in
    each pass, so the number of passes is logarithmic in the longest possible chain.
    """
    with get_scratch_root(successors.sparkSession).temporary_child(
        "components"
    ) as tmp_dir:
        initial_state = successors.select(
            "node", F.col("successor").alias("ahead"), F.col("node").alias("least")
        )
        state = stash(initial_state, tmp_dir)
        node_count, steps = state.count(), 1
        while steps < node_count:
            pointers = broadcast_if_small(state, node_count)
            for _ in range(_STRIDES_PER_PASS - 1):
                state = _jump_pointers(state, pointers).selectExpr(
                    "node", "far_ahead AS ahead", "least(least, least_ahead) AS least"
                )
            state, steps = stash(state, tmp_dir), steps * _STRIDES_PER_PASS
        on_cycle = _jump_pointers(state, broadcast_if_small(state, node_count))
        return stash(on_cycle.select("node", F.col("least_ahead").alias("component")))


def _jump_pointers(state: DataFrame, pointers: DataFrame) -> DataFrame:
    return state.join(pointers.toDF("ahead", "far_ahead", "least_ahead"), "ahead")


def _build_relaxation_edges(edges: DataFrame) -> DataFrame:
    """Build outgoing edges for `improved` paths, plus zero-length self-loops to retain paths."""
    out_edges = edges.toDF("target", "beyond", "leg").withColumn(
        "improved", F.lit(True)
    )
    self_loops = (
        edges.select("target")
        .distinct()
        .selectExpr(
            "*",
            "target AS beyond",
            "0 AS leg",
            "explode(array(true, false)) AS improved",
        )
    )
    return out_edges.unionByName(self_loops)


def _extend(paths: DataFrame, relaxation_edges: DataFrame) -> DataFrame:
    """Run one edge relaxation step, flagging new or shorter paths as `improved`."""
    min_length = F.min(F.col("length") + F.col("leg"))
    previous_length = F.min(F.when(F.col("leg") == 0, F.col("length")))
    return (
        paths.join(relaxation_edges, ["target", "improved"])
        .filter("source != beyond")
        .groupBy("source", F.col("beyond").alias("target"))
        .agg(
            min_length.alias("length"),
            (~min_length.eqNullSafe(previous_length)).alias("improved"),
        )
    )


def _propagate_mass(initial_ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of power iteration and return each node's new `mass` and its `earlier` value."""
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    target_node = F.col("target").alias("node")
    inflow = F.sum(F.col("mass") * F.col("chance")).alias("mass")
    ranks = initial_ranks
    for _ in range(_WALK_STEPS_PER_PASS):
        ranks = transitions.join(ranks, join_condition).groupBy(target_node).agg(inflow)
    df = union_all([ranks, initial_ranks.withColumnRenamed("mass", "earlier")])
    return df.groupBy("node").agg(
        F.sum("mass").alias("mass"), F.sum("earlier").alias("earlier")
    )


def _compute_transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Build the sparse transition matrix, with probabilities in the `chance` column.

    Teleports go through a virtual hub (the null node) to avoid an edge for every pair of nodes.
    This adds steps to the random walk but does not change the relative scores of real nodes.
    """
    endpoints = union_all(
        [
            edges.select("source", "weight"),
            edges.select(F.col("target").alias("source")),
        ]
    )
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(nodes, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
    )
    to_hub = nodes.select(
        "source",
        F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping).alias("chance"),
    )
    from_hub = nodes.select(
        F.col("source").alias("target"),
        F.lit(damping / max(nodes.count(), 1)).alias("chance"),
    )
    hub_self_loop = edges.sparkSession.range(0, 1, 1, 1).select(
        F.lit(1 - damping).alias("chance")
    )
    return union_all([edge_transitions, to_hub, from_hub, hub_self_loop])
