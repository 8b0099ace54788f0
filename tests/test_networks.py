"""Compare the graph jobs with small single-machine reference implementations."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from cartwheel.analytics import networks
from cartwheel.operators import graphs
from cartwheel.registry import load_expected_sql
from cartwheel.schema import REPORTED, SILVER, VIEWED
from cartwheel.sources.datasets import read_silver
from tests.support import (
    assert_same_rows,
    at,
    df_from_dicts,
    collect_sorted_rows,
    run_sql,
    make_clustered_visits,
    make_silver_row,
    df_from_tuples,
)


def compute_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_pagerank(nodes, weights: dict, iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_navigation_rank_matches_power_iteration(spark, odd_dir):
    views = run_sql(
        odd_dir,
        "FROM silver_events WHERE event_type = 'item_viewed' "
        "ORDER BY user_id, event_ts, event_id, date",
    ).to_pylist()
    transitions = Counter(
        (a["item_id"], b["item_id"])
        for a, b in itertools.pairwise(views)
        if a["user_id"] == b["user_id"]
        and a["item_id"] != b["item_id"]
        and b["event_ts"] - a["event_ts"] <= dt.timedelta(minutes=30)
    )
    inbound_counts = Counter(target for _, target in transitions.elements())
    scores = compute_pagerank({view["item_id"] for view in views}, transitions, 20)
    assert_same_rows(
        networks.navigation_rank(read_silver(spark, str(odd_dir))),
        [(item, score, inbound_counts[item]) for item, score in scores.items()],
    )


def test_page_rank_handles_sharded_hub_and_dangling_and_isolated_nodes(spark):
    weights = {(0, node): node for node in range(1, 12)} | {
        (1, 0): 2,
        (2, 0): 1,
        (2, 3): 5,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = df_from_tuples(spark, rows, "node long, neighbour long, weight long")
    scores_df = graphs.page_rank(
        spark.range(13).toDF("node"), edges_df, iterations=3, links_per_shard=3
    )
    assert_same_rows(scores_df, compute_pagerank(range(13), weights, 3).items())


@pytest.mark.parametrize("links_per_task", [0, 50, 1_000])
def test_long_chain_is_one_connected_component(spark, links_per_task):
    chain = random.Random(3).sample(range(1_000), 150)
    edges_df = df_from_tuples(
        spark, [*itertools.pairwise(chain), (-1, -2)], "a long, b long"
    )
    undirected_df = graphs.to_undirected_edges(edges_df, col("a"), col("b"))
    components_df = graphs.connected_components(undirected_df, links_per_task)
    assert_same_rows(
        components_df.groupBy("component").count(), [(min(chain), 150), (-2, 2)]
    )


def test_k_core_prunes_long_chain_without_rewriting_edges(spark, monkeypatch):
    original_snapshot = graphs.snapshot
    snapshot_columns = []
    monkeypatch.setattr(
        graphs,
        "snapshot",
        lambda df, **kwargs: snapshot_columns.append(df.columns)
        or original_snapshot(df, **kwargs),
    )
    edges_df = df_from_tuples(
        spark, [*itertools.pairwise(range(15)), (0, 2)], "a long, b long"
    )
    core_df = graphs.k_core(graphs.to_undirected_edges(edges_df, col("a"), col("b")), 2)
    assert_same_rows(core_df, itertools.permutations(range(3), 2))
    assert snapshot_columns == [["node", "degree"]] * 13


def test_basket_groups_match_connected_components_of_item_pairs(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = run_sql(data_dir, load_expected_sql("basket_contents"))[
        "item_id"
    ].to_pylist()
    pairs = [
        row[:2]
        for row in collect_sorted_rows(
            run_sql(data_dir, load_expected_sql("basket_item_pairs"))
        )
    ]
    assert_same_rows(
        networks.basket_groups(read_silver(spark, str(data_dir))),
        [
            (item, min(group), len(group))
            for item, group in compute_connected_components(items, pairs).items()
        ],
    )


def test_report_rings_contain_only_k_core_members(spark):
    first_ring = list(itertools.product([1, 2, 3], [1, 2, 3]))
    second_ring = list(itertools.product([7, 8, 9, 10], [20, 21, 22]))
    # Pruning cascades: removing user 6 (two items) drops item 30, then users 4 and 5, below degree 3.
    pruned_edges = [
        (4, 1),
        (4, 20),
        (4, 30),
        (5, 30),
        (5, 1),
        (5, 2),
        (6, 30),
        (6, 3),
        (6, 3),
    ]
    rows = [
        make_silver_row(REPORTED, user, item)
        for user, item in first_ring + second_ring + pruned_edges
    ]
    assert_same_rows(
        networks.find_report_rings(
            df_from_dicts(spark, [*rows, make_silver_row(VIEWED, 6, 1)], SILVER)
        ),
        [(kind, member, 1, 3) for kind in ("user", "item") for member in (1, 2, 3)]
        + [("user", user, 7, 3) for user in (7, 8, 9, 10)]
        + [("item", item, 7, 4) for item in (20, 21, 22)],
    )


def test_empty_k_core_returns_no_rings(spark):
    rings_df = networks.find_report_rings(
        df_from_dicts(spark, [make_silver_row(REPORTED, 1, 1)], SILVER)
    )
    assert rings_df.columns == ["kind", "member_id", "ring_id", "links"]
    assert collect_sorted_rows(rings_df) == []


def test_communities_recover_synthetic_item_clusters(spark):
    events_df = df_from_dicts(
        spark, [*make_clustered_visits(), make_silver_row(VIEWED, -1, 999)], SILVER
    )
    members, sizes = defaultdict(set), {}
    for item, community, size in collect_sorted_rows(
        networks.browsing_communities(events_df)
    ):
        members[community].add(item)
        sizes[community] = size
    expected_clusters = {
        min_item: set(range(min_item, min_item + 10)) for min_item in range(0, 80, 10)
    }
    assert members == expected_clusters | {999: {999}}
    assert sizes == {min_item: len(items) for min_item, items in members.items()}


def test_non_adjacent_items_in_same_visits_share_a_community(spark):
    rows = [
        make_silver_row(VIEWED, user, item, at(minutes=step))
        for user in range(120)
        for step, item in enumerate([user % 6, 100 + user // 6, 10 + user % 6])
    ]
    result_df = networks.browsing_communities(df_from_dicts(spark, rows, SILVER))
    community_by_item = dict(
        collect_sorted_rows(result_df.select("item_id", "community_id"))
    )
    assert all(
        community_by_item[item] == community_by_item[10 + item] == item
        for item in range(6)
    )


def test_community_detection_converges_to_local_modularity_maximum(spark):
    rng = random.Random(5)
    groups = [
        {(start + rng.randrange(9)) % 40 for _ in range(3)} for start in range(120)
    ]
    rows = [(group_id, node) for group_id, group in enumerate(groups) for node in group]
    assignments = dict(
        collect_sorted_rows(
            graphs.modularity_communities(
                df_from_tuples(spark, rows, "group int, node int")
            )
        )
    )

    def compute_modularity(labels: dict) -> float:
        internal_weight, volumes = 0, Counter()
        for group in groups:
            for a, b in itertools.permutations(group, 2):
                internal_weight += (labels[a] == labels[b]) / (len(group) - 1)
                volumes[labels[a]] += 1 / (len(group) - 1)
        total_weight = volumes.total()
        return internal_weight / total_weight - sum(
            (volume / total_weight) ** 2 for volume in volumes.values()
        )

    moves = itertools.product(assignments, set(assignments.values()))
    best_modularity = max(
        compute_modularity(assignments | {node: label}) for node, label in moves
    )
    assert best_modularity < compute_modularity(assignments) + 1e-4


def run_community_assignment_pass(
    spark, groups: list[list[int]], get_community, is_thorough: bool
) -> dict:
    """Run one assignment pass and return the best community for each node."""
    degrees = Counter(itertools.chain(*groups))
    rows = [
        (n, node, 1 / (len(group) - 1))
        for n, group in enumerate(groups)
        for node in group
    ]
    nodes = [(node, degree, get_community(node)) for node, degree in degrees.items()]
    assignments_df = graphs._find_best_communities(
        df_from_tuples(spark, rows, "group int, node int, share double"),
        df_from_tuples(spark, nodes, "node int, degree long, community int"),
        degrees.total(),
        0,
        is_thorough,
    )
    return dict(collect_sorted_rows(assignments_df.select("node", "best")))


def test_thorough_pass_finds_best_community_ranked_last_in_every_group(spark):
    # Each group contains node 0, one node from community 1, and three from each of ten others.
    groups = [
        [
            0,
            10 + n,
            *(100 * n + 10 * other + k for other in range(10) for k in range(3)),
        ]
        for n in range(1, 7)
    ]
    groups += [[5_000, 5_001]] * 2_000
    assert (
        run_community_assignment_pass(spark, groups, lambda node: node // 10, False)[0]
        != 1
    )

    # Two more groups make node 0's current community score higher than any of those sixty.
    groups += [[0, 1, *range(6_000 + 100 * n, 6_140 + 100 * n, 10)] for n in (0, 2)]
    assert (
        run_community_assignment_pass(spark, groups, lambda node: node // 10, False)[0]
        == 0
    )
    assert (
        run_community_assignment_pass(spark, groups, lambda node: node // 10, True)[0]
        == 1
    )


def test_unambiguous_assignments_do_not_increase_search_depth_in_large_group(
    spark, monkeypatch
):
    original_top_per_group = graphs.top_per_group
    depths = []
    monkeypatch.setattr(
        graphs,
        "top_per_group",
        lambda *args: depths.append(args[-1]) or original_top_per_group(*args),
    )
    groups = [list(range(2_000)), *([node, node + 1] for node in range(0, 2_000, 2))]
    assignments = run_community_assignment_pass(
        spark, groups, lambda node: node // 2, True
    )
    assert assignments == {node: node // 2 for node in range(2_000)}
    assert depths == [9]


def test_near_ties_are_resolved_without_scanning_all_communities_in_large_group(
    spark, monkeypatch
):
    # Only the large group breaks the tie between communities c and c + 1 for node 10 * c + 2. It has
    # six nodes per even community and three per odd one, ranked below 70 communities of eight.
    sizes = {c: 3 if c % 2 else 6 for c in range(400)} | dict.fromkeys(
        range(400, 470), 8
    )
    groups = [[10 * c + k for c, size in sizes.items() for k in range(size)]]
    for first_node in range(0, 4_000, 10):
        groups += [[first_node, first_node + 1]] * 3
        groups += [
            [first_node + 1, first_node + 2],
            [first_node + 2, (first_node + 10) % 4_000],
        ]
    groups += [[5_000, 5_001]] * 3_000
    original_lookup, joined_dfs = graphs.lookup, []

    def lookup_spy(df, lookup_df, keys, *args):
        joined_df = original_lookup(df, lookup_df, keys, *args)
        if "position" in lookup_df.columns:
            joined_dfs.append(joined_df)
        return joined_df

    monkeypatch.setattr(graphs, "lookup", lookup_spy)
    assignments = run_community_assignment_pass(
        spark, groups, lambda node: node // 10, True
    )
    assert [assignments[10 * c + 2] for c in range(400)] == [
        (c + c % 2) % 400 for c in range(400)
    ]
    assert max(df.count() for df in joined_dfs) <= 8 * sum(map(len, groups))


@pytest.mark.parametrize(
    "job",
    [networks.navigation_rank, networks.browsing_communities, networks.basket_groups],
)
def test_empty_input_returns_no_rows(spark, job):
    assert collect_sorted_rows(job(df_from_dicts(spark, [], SILVER))) == []
