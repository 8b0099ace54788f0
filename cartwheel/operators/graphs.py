"""Iterative graph algorithms on edge tables: (node, neighbour), plus weight where applicable.

Each iteration is a few joins and aggregations, and never collects a node's adjacency list.
Iterations are checkpointed to shared storage, so losing an executor only affects the current one.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.operators.joins import lookup
from cartwheel.operators.ranking import top_per_group
from cartwheel.operators.tallies import union_all
from cartwheel.scratch import Snapshot, materialize, snapshot
from cartwheel.session import get_task_count
from cartwheel.shipping import ship_package

_ENDPOINT_COLUMNS = ("node", "neighbour")
_EDGES_PER_SHARD = 100_000
_EDGES_PER_TASK = 1_000_000
_MOVABLE_NODE_PERCENT = 75
_DEPTH_STEP = 8
_MAX_STALLED_ITERATIONS = 3
_GAIN_TOLERANCE = 1e-8


def to_undirected_edges(
    rows: DataFrame, one: Column, other: Column, *keep: str
) -> DataFrame:
    """Expand each row into two edges, one in each direction."""
    directions = [
        struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in ((one, other), (other, one))
    ]
    return rows.select(inline(array(*directions)), *keep)


def with_endpoint_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Add `of_node` and `of_neighbour` from (node, value) rows; drop edges that lack either."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = lookup(edges, values.toDF(endpoint, f"of_{endpoint}"), [endpoint])
    return edges


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each node of an undirected graph with a `component`: the smallest reachable node.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each iteration merges every node
    into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor each time, so even a long chain takes O(log n) iterations. Once at most
    `edges_per_task` edges remain, a single task labels them to avoid many small iterations.
    """
    mappings = []
    remaining = _counted(edges.select(*_ENDPOINT_COLUMNS))
    while remaining.measures["rows"] > edges_per_task:
        seed = lit(len(mappings))
        endpoints = [
            struct(xxhash64(name, seed), col(name).alias("id"))
            for name in _ENDPOINT_COLUMNS
        ]
        mapping = materialize(
            remaining.rows.groupBy("node").agg(
                F.min(least(*endpoints))["id"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = (
            with_endpoint_values(remaining.rows, mapping)
            .select(
                col("of_node").alias("node"), col("of_neighbour").alias("neighbour")
            )
            .where(col("node") != col("neighbour"))
            .distinct()
        )
        remaining = _replace_snapshot(remaining, _counted(contracted))

    ship_package(edges.sparkSession)
    remaining_edges = remaining.rows.toDF("node", "component")
    labels = materialize(
        remaining_edges.coalesce(1).mapInArrow(
            _label_partition_components, remaining_edges.schema
        )
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels.toDF("component", "root"), ["component"], "left"
        ).select("node", coalesce("root", "component").alias("component"))
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_node = lookup(labels, min_nodes, ["component"])
    return materialize(with_min_node.select("node", col("smallest").alias("component")))


def local_connected_components(
    count: int, sources: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node index for each of the `count` nodes of an in-memory graph."""
    labels = np.arange(count)
    while len(sources):
        np.minimum.at(labels, np.maximum(sources, others), np.minimum(sources, others))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[sources] != labels[others]
        sources = labels[sources[is_unmerged]]
        others = labels[others[is_unmerged]]
    return labels


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        endpoints = pa.concat_arrays(edges.columns)
        keys = pa.table({"end": endpoints}).flatten().to_pandas()
        node_indices = keys.groupby(list(keys)).ngroup().to_numpy()
        nodes = endpoints.take(np.unique(node_indices, return_index=True)[1])
        labels = local_connected_components(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch([nodes, nodes.take(labels)], schema=edges.schema)


def k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the edges of the largest undirected subgraph with all degrees at least `min_degree`.

    The edges are materialized once. Each iteration removes nodes below the threshold from a degree
    table and decrements only their neighbours' degrees.
    """
    edges = materialize(edges)
    is_low_degree = col("degree") < min_degree
    degrees = snapshot(
        edges.groupBy("node").agg(F.count("*").alias("degree")),
        weak=count_if(is_low_degree),
    )
    while degrees.measures["weak"]:
        removed_edges = edges.join(
            degrees.rows.where(is_low_degree), "node", "left_semi"
        )
        decrements = removed_edges.groupBy(col("neighbour").alias("node")).agg(
            F.count("*").alias("lost")
        )
        updated_degrees = (
            degrees.rows.where(~is_low_degree)
            .join(decrements, "node", "left")
            .select("node", (col("degree") - zeroifnull("lost")).alias("degree"))
        )
        degrees = _replace_snapshot(
            degrees, snapshot(updated_degrees, weak=count_if(is_low_degree))
        )
    return materialize(with_endpoint_values(edges, degrees.rows).select(*edges.columns))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each node's PageRank `score` in a weighted, directed graph.

    Dangling nodes distribute their score across all nodes. Edges are partitioned once, so only
    scores are shuffled. The edges of a high-degree node are split across several shards, and its
    score is replicated to each.
    """
    # Zero-weight self-loops keep every node present in every iteration.
    edges = edges.unionByName(
        nodes.select("node", col("node").alias("neighbour"), lit(0).alias("weight"))
    )
    state = _counted(
        edges.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            ceil(F.count("*") / links_per_shard).alias("shards"),
            lit(0.0).alias("received"),
        )
    )
    node_count = max(state.measures["rows"], 1)
    transitions = lookup(edges, state.rows, ["node"]).select(
        "node",
        (pmod(xxhash64("neighbour"), "shards") + 1).alias("shard"),
        "neighbour",
        zeroifnull(try_divide("weight", "out_weight")).alias("share"),
        when(col("node") == col("neighbour"), col("shards")).alias("shards"),
    )
    num_partitions = get_task_count(edges.sparkSession)
    transitions = (
        materialize(transitions).repartition(num_partitions, "node", "shard").persist()
    )

    # Scores sum to 1, so any mass not propagated along an edge is distributed uniformly.
    score = lit(1 / node_count)
    try:
        for _ in range(iterations):
            shard = explode(sequence(lit(1), "shards")).alias("shard")
            scores = state.rows.select("node", shard, score.alias("score"))
            contributions = (
                transitions.join(scores, ["node", "shard"])
                .groupBy(col("neighbour").alias("node"))
                .agg(
                    F.sum(col("score") * col("share")).alias("received"),
                    F.max("shards").alias("shards"),
                )
            )
            state = _replace_snapshot(
                state, snapshot(contributions, passed=zeroifnull(F.sum("received")))
            )
            base_score = (1 - damping * state.measures["passed"]) / node_count
            score = base_score + damping * col("received")
    finally:
        transitions.unpersist()
    return state.rows.select("node", score.alias("score"))


def modularity_communities(
    memberships: DataFrame, min_improvement: float = 1e-4
) -> DataFrame:
    """Assign a `community`, identified by a node id, to each node that shares a group with another.

    The distinct (group, node) rows define an implicit graph in which each group is a clique and
    each node splits a weight of 1 among the other members. The edges are never materialized: a
    node's weight to a community is derived from that community's member count in each of its groups.

    Uses modularity-based label propagation (Barber and Clark, 2009): a node moves to a community
    where its weight exceeds the expected weight by more than in its current one. Only a subset of
    nodes may move per iteration, which prevents label oscillation. Stops when no node has a better
    community or modularity stops increasing by `min_improvement`, and returns the best labels seen.

    While modularity improves, nodes consider only each group's top communities, keeping the cost
    linear for very large groups. Only an exact iteration, which cannot miss an improving move, can
    end the search.
    """
    memberships = materialize(memberships)
    edge_weight = try_divide(lit(1), F.count("*") - 1)
    edge_weights = memberships.groupBy("group").agg(edge_weight.alias("share"))
    memberships = materialize(
        lookup(memberships, edge_weights.dropna(subset="share"), ["group"])
    )
    degrees = memberships.groupBy("node").agg(F.count("*").alias("degree"))
    state = snapshot(
        degrees.withColumn("community", col("node")), weight=F.sum("degree")
    )
    total_weight = state.measures["weight"] or 1

    best_state = None
    best_modularity = -math.inf
    stall_count = 0
    is_exact = False
    for iteration in itertools.count():
        may_move = (
            pmod(xxhash64("node", lit(iteration)), lit(100)) < _MOVABLE_NODE_PERCENT
        )
        proposals = _find_best_communities(
            memberships, state.rows, total_weight, iteration, is_exact
        )
        previous_states = [state, best_state]
        state = snapshot(
            proposals.withColumn(
                "community", when(may_move, col("best")).otherwise(col("own"))
            ),
            modularity=zeroifnull(F.sum("own_gain")) / total_weight,
            restless=count_if(col("best") != col("own")),
        )
        stall_count = (
            0
            if state.measures["modularity"] >= best_modularity + min_improvement
            else stall_count + 1
        )
        if state.measures["modularity"] > best_modularity:
            best_state = state
            best_modularity = state.measures["modularity"]
        for previous in previous_states:
            if previous and previous is not best_state:
                previous.folder.remove()
        has_converged = not state.measures["restless"]
        if is_exact and (has_converged or stall_count == _MAX_STALLED_ITERATIONS):
            return best_state.rows.select("node", col("own").alias("community"))
        is_exact = has_converged or stall_count > 0


def _find_best_communities(
    memberships: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    seed: int,
    is_exact: bool,
) -> DataFrame:
    """Return each node's current community (`own`), its `own_gain`, and the `best` one found.

    Ties favour the current community. Each group ranks its communities by excess weight (observed
    minus expected), and a node's gain from a community is the sum of that excess over its groups.
    Scanning only the top of each ranking gives a lower bound on a move's gain. With `is_exact`, the
    scan depth grows until the node finds a move or the unscanned entries cannot produce one.

    Once only communities already seen can beat the current one, the node probes the deeper entries
    for just those candidates. A near tie then costs a few lookups instead of a full scan.
    """
    members = lookup(memberships, nodes.select("node", "degree", "community"), ["node"])
    expected_weights = nodes.groupBy("community").agg(
        (F.sum("degree") / total_weight).alias("chance")
    )
    weights = members.groupBy("group", "community").agg(
        (F.count("*") * F.max("share")).alias("weight")
    )
    group_stats = lookup(weights, expected_weights, ["community"])
    excess_weight = col("weight") - col("chance")
    order = [excess_weight.desc(), xxhash64("community", lit(seed))]
    depth = _DEPTH_STEP
    cost = total_weight * depth
    if not is_exact:
        other_entries = _join_other_communities(
            members, top_per_group(group_stats, ["group"], order, depth), cost
        )
        own_entries = _join_own_community(members, group_stats, total_weight)
        return _select_best_gain(
            _compute_community_gains(own_entries).unionByName(
                _compute_community_gains(other_entries)
            )
        )

    group_stats = materialize(group_stats)
    results = []
    probe_keys = None
    while True:
        ranked = top_per_group(group_stats, ["group"], order, depth + 1)
        is_scanned = col("position") <= depth
        cutoffs = ranked.where(~is_scanned).select(
            "group", greatest(excess_weight, lit(0)).alias("floor")
        )
        with_cutoffs = lookup(members, cutoffs, ["group"], "left")
        other_entries = _join_other_communities(
            with_cutoffs, ranked.where(is_scanned), cost, probe_keys
        )
        depth *= _DEPTH_STEP
        candidates = materialize(
            _select_candidate_communities(
                _join_own_community(with_cutoffs, group_stats, total_weight),
                other_entries,
                depth,
            )
        )
        proposals = snapshot(
            _select_best_gain_with_uncertainty(candidates),
            cost=F.sum(when(col("is_unsure"), col("cost"))),
        )
        resolved = proposals.rows.where(~col("is_unsure"))
        results.append(resolved.select("node", "degree", "own", "own_gain", "best"))
        if not (cost := proposals.measures["cost"]):
            return union_all(results)
        unresolved = proposals.rows.where("is_unsure").select(
            "node", "degree", col("own").alias("community"), "is_probing"
        )
        members = materialize(lookup(memberships, unresolved, ["node"]))
        group_stats = materialize(
            lookup(group_stats, members.select("group").distinct(), ["group"])
        )
        probe_keys = candidates.where(col("community") != col("own")).select(
            "node", "community"
        )


def _join_own_community(
    members: DataFrame, group_stats: DataFrame, total_weight: float
) -> DataFrame:
    """Join each member to its group's entry for its `own` community, minus its own contribution."""
    return lookup(members, group_stats, ["group", "community"]).withColumns(
        {
            "own": col("community"),
            "weight": col("weight") - col("share"),
            "chance": col("chance") - col("degree") / total_weight,
        }
    )


def _join_other_communities(
    members: DataFrame,
    top_entries: DataFrame,
    cost: float,
    probe_keys: DataFrame | None = None,
) -> DataFrame:
    """Join each member to its group's `top_entries` for communities other than its own.

    Members flagged `is_probing` join only to their communities in `probe_keys`. The result has at
    most `cost` rows and is repartitioned for that size before aggregation, since Spark sizes a
    join's tasks by its input rather than its output.
    """
    members = members.withColumnRenamed("community", "own")
    if probe_keys is None:
        entries = lookup(members, top_entries, ["group"])
    else:
        probes = lookup(members.where("is_probing"), probe_keys, ["node"])
        scanned = lookup(members.where(~col("is_probing")), top_entries, ["group"])
        entries = scanned.unionByName(
            lookup(probes, top_entries, ["group", "community"])
        )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(cost / _EDGES_PER_TASK))
    return entries.where(col("community") != col("own")).repartition(
        num_partitions, "node", "community"
    )


def _compute_community_gains(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the `gain` per node and community from the available `entries`."""
    gain = F.round(F.sum("weight"), 9) - col("degree") * col("chance")
    return entries.groupBy("node", "degree", "own", "community", "chance").agg(
        F.round(gain, 12).alias("gain"), *extra_aggs
    )


def _select_candidate_communities(
    own_entries: DataFrame, other_entries: DataFrame, next_depth: int
) -> DataFrame:
    """Return each node's own community and any that may beat it, with an upper bound, `ceiling`.

    If a group's ranking was truncated, its members' `floor` is an upper bound on the excess weight
    of any unscanned entry. The own-community row holds the upper bound for all communities the node
    hasn't seen, and the `scan_cost` of scanning all its rankings to `next_depth`.
    """
    cutoff_aggs = zeroifnull(F.sum("floor")).alias("floors"), F.count("floor").alias(
        "lists"
    )
    group_size = F.round(1 / col("share")) + 1
    own_gains = _compute_community_gains(
        own_entries,
        *cutoff_aggs,
        F.sum(least(group_size, lit(next_depth))).alias("scan_cost"),
    )
    baselines = own_gains.select("node", "gain", "floors", "lists")
    other_gains = lookup(
        _compute_community_gains(other_entries, *cutoff_aggs),
        baselines.toDF("node", "own_gain", "all_floors", "all_lists"),
        ["node"],
    )
    missing_count = col("all_lists") - col("lists")
    upper_bound = (
        col("gain") + col("all_floors") - col("floors") + missing_count * col("chance")
    )
    candidates = [
        own_gains.withColumn("ceiling", when(col("lists") > 0, col("floors"))),
        other_gains.where(_may_improve_gain(upper_bound)).withColumn(
            "ceiling", when(missing_count > 0, upper_bound)
        ),
    ]
    output_columns = [
        "node",
        "degree",
        "own",
        "community",
        "gain",
        "ceiling",
        "scan_cost",
    ]
    return union_all(candidates).select(*output_columns)


def _may_improve_gain(upper_bound: Column) -> Column:
    return upper_bound > col("own_gain") - _GAIN_TOLERANCE


def _select_best_gain(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_own = col("community") == col("own")
    return candidates.groupBy("node", "degree", "own").agg(
        F.max(when(is_own, col("gain"))).alias("own_gain"),
        F.max(struct("gain", is_own, "community"))["community"].alias("best"),
        *extra_aggs,
    )


def _select_best_gain_with_uncertainty(candidates: DataFrame) -> DataFrame:
    """Select each node's best community and flag nodes that need a deeper scan.

    `is_unsure` marks nodes with no better community so far, but whose unscanned entries could hold
    one. `cost` is the row count of the node's next round. `is_probing` is set when probing known
    candidates is both sufficient and cheaper than scanning.
    """
    is_own = col("community") == col("own")
    proposals = _select_best_gain(
        candidates,
        F.max("ceiling").alias("ceiling"),
        F.max(when(is_own, col("ceiling"))).alias("unmet_ceiling"),
        F.max("scan_cost").alias("scan_cost"),
        (count_if(~is_own) * col("degree")).alias("probe_cost"),
    )
    may_improve = zeroifnull(F.round(col("ceiling") - col("own_gain"), 8)) > 0
    is_probing = ~_may_improve_gain(col("unmet_ceiling")) & (
        col("probe_cost") < col("scan_cost")
    )
    return proposals.withColumns(
        {
            "is_unsure": (col("best") == col("own")) & may_improve,
            "is_probing": is_probing,
            "cost": when(is_probing, col("probe_cost")).otherwise(col("scan_cost")),
        }
    )


def _counted(rows: DataFrame) -> Snapshot:
    return snapshot(rows, rows=F.count("*"))


def _replace_snapshot(previous: Snapshot, current: Snapshot) -> Snapshot:
    """Delete the previous snapshot's files and return the current one, which is already written."""
    previous.folder.remove()
    return current
