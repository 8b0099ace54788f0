"""Graph analytics on browsing paths, basket co-occurrence and shared complaints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from cartwheel.analytics.affinity import basket_contents
from cartwheel.functions.events import is_type
from cartwheel.operators import graphs
from cartwheel.operators.joins import lookup
from cartwheel.operators.pairs import SharedGroups
from cartwheel.operators.visits import with_previous_in_visit, with_visits
from cartwheel.schema import REPORTED, VIEWED
from cartwheel.scratch import materialize


def get_view_transitions(events: DataFrame) -> DataFrame:
    """Return each user's transitions from viewing a `previous` item to another within a visit."""
    views = with_previous_in_visit(events.filter(is_type(VIEWED)), "item_id")
    transitions = views.filter(col("previous") != col("item_id"))
    return transitions.select("user_id", "previous", "item_id")


def build_co_view_edges(events: DataFrame) -> DataFrame:
    """Build undirected edges between consecutively viewed items, weighted by distinct users.

    Counting users rather than transitions keeps one very active account from inflating a weight.
    """
    return (
        graphs.to_undirected_edges(
            get_view_transitions(events), col("previous"), col("item_id"), "user_id"
        )
        .groupBy("node", "neighbour")
        .agg(count_distinct("user_id").alias("weight"))
    )


def get_viewed_items(events: DataFrame) -> DataFrame:
    """Return each distinct `item_id` that was viewed."""
    return events.filter(is_type(VIEWED)).select("item_id").distinct()


def navigation_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each viewed item's PageRank and weighted in-degree in the view transition graph."""
    edges = materialize(
        get_view_transitions(events)
        .groupBy(col("previous").alias("node"), col("item_id").alias("neighbour"))
        .agg(count("*").alias("weight"))
    )
    scores = graphs.page_rank(get_viewed_items(events).toDF("node"), edges, iterations)
    in_weights = (
        edges.groupBy("neighbour").agg(F.sum("weight")).toDF("item_id", "in_weight")
    )
    return (
        scores.toDF("item_id", "score")
        .join(in_weights, "item_id", "left")
        .fillna(0, "in_weight")
    )


def browsing_communities(events: DataFrame) -> DataFrame:
    """Detect communities of items that co-occur in visits far more often than expected by chance.

    Every item pair in a visit counts, regardless of view order. A community's ID is its smallest
    item ID. An item that is only ever viewed alone forms a singleton community.
    """
    views = with_visits(
        events.filter(is_type(VIEWED)).select("user_id", "event_ts", "item_id")
    )
    visits = views.select(xxhash64("user_id", "visit_no"), "item_id").toDF(
        "group", "node"
    )
    labels = graphs.modularity_communities(visits.distinct())
    return _add_group_id_and_size(get_viewed_items(events), labels, "community")


def basket_groups(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find connected components of items that share baskets, labelled by their smallest item ID."""
    basket_items = basket_contents(events)
    pairs = SharedGroups(basket_items, min_baskets).pairs()
    edges = graphs.to_undirected_edges(pairs, col("rare.id"), col("common.id"))
    items = basket_items.select(col("member").alias("item_id")).distinct()
    return _add_group_id_and_size(items, graphs.connected_components(edges), "group")


def find_report_rings(events: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the users and items that are densely connected by reports, with their ring IDs.

    Nodes with fewer than `min_degree` neighbours are removed iteratively, leaving the k-core. Each
    of its connected components is a ring, identified by its smallest user ID.
    """
    user = struct(lit("user").alias("kind"), col("user_id").alias("member_id"))
    item = struct(lit("item").alias("kind"), col("item_id").alias("member_id"))
    reports = events.filter(is_type(REPORTED)).select("user_id", "item_id").distinct()
    core_edges = graphs.k_core(
        graphs.to_undirected_edges(reports, user, item), min_degree
    )
    components = graphs.connected_components(core_edges)
    rings = (
        components.filter(col("node.kind") == "user")
        .groupBy("component")
        .agg(F.min("node.member_id").alias("ring_id"))
    )
    degrees = core_edges.groupBy("node").agg(count("*").alias("links"))
    ring_members = lookup(components, rings, ["component"])
    return ring_members.join(degrees, "node").select("node.*", "ring_id", "links")


def _add_group_id_and_size(
    items: DataFrame, labels: DataFrame, prefix: str
) -> DataFrame:
    """Add each item's group ID (smallest item ID) and size. Unlabelled items are singletons."""
    labels = labels.toDF("item_id", "label")
    groups = labels.groupBy("label").agg(
        F.min("item_id").alias("first"), count("*").alias("size")
    )
    return items.join(lookup(labels, groups, ["label"]), "item_id", "left").select(
        "item_id",
        coalesce("first", "item_id").alias(f"{prefix}_id"),
        coalesce("size", lit(1)).alias(f"{prefix}_size"),
    )
