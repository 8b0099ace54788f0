"""Recommend new items with an item-to-item nearest-neighbour model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from cartwheel.analytics.affinity import get_user_interests
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_position, with_running_aggregates
from cartwheel.operators.pairs import SharedGroups, symmetrize_pairs
from cartwheel.operators.ranking import top_per_group
from cartwheel.operators.tallies import union_all
from cartwheel.scratch import materialize
from cartwheel.session import get_task_count

# Added to each item's user count, so two rare items with the same two users don't look identical.
_SHRINKAGE = 5
# Scores are summed as fixed-point integers, so that ties don't depend on summation order.
_FIXED_POINT_SCALE = 10**9
_POSITIONS_PER_CHUNK = 1_000
_DEPTH_GROWTH_FACTOR = 8


def recommend(events: DataFrame, count: int = 10, first_depth: int = 64) -> DataFrame:
    """Return the top `count` new items for each user with at least one like, save or order.

    Items with at least two users in common are linked, weighted by the cosine similarity of their
    user sets. An item's score for a user is the sum of its similarities to the items in that
    user's history, plus the fraction of all users who are interested in it.

    Results are exact without joining every user of a popular item to all its links. As in the
    threshold algorithm (Fagin, Lotem and Naor, 2003), each item's top `first_depth` links are
    scanned first. The scan goes deeper only for users whose results could still change.
    """
    interests = get_user_interests(events)
    known = interests.toDF("user_id", "item_id")
    links = _rank_item_links(interests)
    popularity_ranking = _rank_by_popularity(known)

    scores, depth = [], first_depth
    while not scores or not known.isEmpty():
        resolved_scores, known = _read_to_depth(
            known, links, popularity_ranking, count, depth
        )
        scores.append(resolved_scores)
        depth *= _DEPTH_GROWTH_FACTOR
    top_k = top_per_group(
        union_all(scores), ["user_id"], [desc("points"), "item_id"], count
    )
    score = (col("points") / _FIXED_POINT_SCALE).alias("score")
    return top_k.select("user_id", "position", "item_id", score)


def _read_to_depth(
    known: DataFrame, links: DataFrame, charts: DataFrame, count: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return exact candidate scores for users resolved at `depth`, and the rest of `known`."""
    first_unread = links.filter(col("rank") == depth).select(
        "item_id",
        col("similarity").alias("unread"),
        col("neighbour_id").alias("unread_id"),
    )
    history = materialize(lookup(known, first_unread, ["item_id"], "left"))
    users = history.groupBy("user_id").agg(
        F.count("*").alias("owned"),
        zeroifnull(F.sum("unread")).alias("unread"),
        F.max("unread_id").alias("unread_id"),
    )
    candidates = materialize(
        _generate_candidates(
            history, links.filter(col("rank") < depth), users, charts, count
        )
    )

    # An item can still enter the top k if its score upper bound beats the current k-th item.
    top_k = top_per_group(candidates, ["user_id"], [desc("points"), "item_id"], count)
    thresholds = top_k.filter(col("position") == count).select(
        "user_id", _ranking_key(col("points"), "item_id").alias("last")
    )
    next_popular = users.withColumn("position", col("owned") + count + 1)
    best_unseen_key = _ranking_key(col("unread") + col("popularity"), "unread_id")
    bounds = (
        lookup(next_popular, charts.drop("item_id"), ["position"], "left")
        .join(thresholds, "user_id", "left")
        .withColumn("is_closed", isnull("popularity") | (best_unseen_key > col("last")))
        .select("user_id", "unread", "last", "is_closed")
    )
    max_gain = col("unread") - col("covered")
    viable_candidates = materialize(
        lookup(candidates, bounds, ["user_id"])
        .filter(
            isnull("last")
            | (_ranking_key(col("points") + max_gain, "item_id") <= col("last"))
        )
        .withColumn("is_doubtful", max_gain > 0)
    )

    # Complete partial scores by direct lookup when that is cheaper than scanning deeper.
    is_lookup_cheap = count_if("is_doubtful") <= _DEPTH_GROWTH_FACTOR * depth
    is_resolved = (F.max("unread") == 0) | (bool_and("is_closed") & is_lookup_cheap)
    resolved_users = (
        viable_candidates.groupBy("user_id")
        .agg(is_resolved.alias("is_settled"))
        .filter("is_settled")
    )
    final_candidates = lookup(viable_candidates, resolved_users, ["user_id"])
    lookup_pairs = lookup(
        history.filter(isnotnull("unread")),
        final_candidates.filter("is_doubtful").select(
            "user_id", col("item_id").alias("neighbour_id")
        ),
        ["user_id"],
    )
    remaining_links = lookup(
        lookup_pairs, links.filter(col("rank") >= depth), ["item_id", "neighbour_id"]
    )
    scores = (
        final_candidates.select("user_id", "item_id", "points")
        .union(remaining_links.select("user_id", "neighbour_id", "similarity"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("points").alias("points"))
    )
    unresolved = lookup(known, resolved_users, ["user_id"], "left").filter(
        isnull("is_settled")
    )
    return scores, materialize(unresolved.drop("is_settled"))


def _generate_candidates(
    history: DataFrame,
    links: DataFrame,
    users: DataFrame,
    charts: DataFrame,
    count: int,
) -> DataFrame:
    """Return partial scores (`points`) for linked and popular items not in each user's history.

    `covered` is the part of the user's `unread` bound that can no longer add to the item's score.
    """
    linked = lookup(history, links, ["item_id"]).select(
        "user_id", col("neighbour_id").alias("item_id"), "similarity", "unread"
    )
    popular = lookup(_chunk_popularity_positions(users, count), charts, ["position"])
    known_items = history.select("user_id", "item_id", lit(True).alias("is_own"))
    candidates = (
        union_all([linked, popular.select("user_id", "item_id"), known_items])
        .groupBy("user_id", "item_id")
        .agg(
            zeroifnull(F.sum("similarity")).alias("affinity"),
            zeroifnull(F.sum("unread")).alias("covered"),
            F.count("is_own").alias("own"),
        )
        .filter(col("own") == 0)
    )
    score = (col("affinity") + col("popularity")).alias("points")
    return lookup(candidates, charts, ["item_id"]).select(
        "user_id", "item_id", score, "covered"
    )


def _ranking_key(score: Column, item_col: str) -> Column:
    """Build a sort key on descending score, then item ID. Smaller keys rank higher."""
    return struct((-score).alias("points"), col(item_col).alias("item_id"))


def _rank_item_links(interests: DataFrame) -> DataFrame:
    """Return all item links with their zero-based `rank` per item, by descending similarity."""
    norms = [sqrt(col(f"{side}.degree") + _SHRINKAGE) for side in ("own", "other")]
    similarity = floor(col("shared") / (norms[0] * norms[1]) * _FIXED_POINT_SCALE)
    links = symmetrize_pairs(SharedGroups(interests).pairs()).select(
        col("own.id").alias("item_id"),
        col("other.id").alias("neighbour_id"),
        similarity.alias("similarity"),
    )
    with_sort_key = materialize(links).withColumn(
        "place", _ranking_key(col("similarity"), "neighbour_id")
    )
    ranked = with_running_aggregates(
        with_sort_key, ["item_id"], ["place"], rank=total(lit(1))
    )
    return materialize(ranked.drop("place"))


def _rank_by_popularity(known: DataFrame) -> DataFrame:
    """Return each item's fixed-point `popularity` and its `position` in the popularity ranking."""
    num_users = known.select(count_distinct("user_id")).scalar()
    popularity = floor(col("count") / num_users * _FIXED_POINT_SCALE).alias(
        "popularity"
    )
    items = known.groupBy("item_id").count().select("item_id", popularity)
    return materialize(with_position(items, [-col("popularity"), col("item_id")]))


def _chunk_popularity_positions(users: DataFrame, count: int) -> DataFrame:
    """Generate the popularity positions each user needs, chunked to avoid task skew from bots."""
    max_position = col("owned") + count
    chunk_size = lit(_POSITIONS_PER_CHUNK)
    positions = sequence("first", least(col("first") + chunk_size - 1, max_position))
    return (
        users.withColumn("first", explode(sequence(lit(1), max_position, chunk_size)))
        .repartition(get_task_count(users.sparkSession), "user_id", "first")
        .select("user_id", explode(positions).alias("position"))
    )
