"""Affinity analysis: market baskets, item similarity and user similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartwheel.functions.events import is_type
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_running_aggregates
from cartwheel.operators.pairs import SharedGroups, symmetrize_pairs
from cartwheel.operators.ranking import top_per_group
from cartwheel.operators.tallies import union_all
from cartwheel.schema import LIKED, ORDERED, SAVED, VIEWED
from cartwheel.scratch import materialize, snapshot
from cartwheel.session import get_task_count

_OPTIONAL_ITEMS_PER_STEP = 10


def basket_contents(events: DataFrame) -> DataFrame:
    """Materialize the distinct items (`member`) saved or ordered per user and date (`group`)."""
    basket = struct("user_id", "date")
    return _materialize_memberships(
        events.filter(is_type(SAVED, ORDERED)), basket, col("item_id")
    )


def get_user_interests(events: DataFrame) -> DataFrame:
    """Materialize the distinct items (`member`) liked, saved or ordered per user (`group`)."""
    shows_interest = is_type(LIKED, SAVED, ORDERED)
    return _materialize_memberships(
        events.filter(shows_interest), col("user_id"), col("item_id")
    )


def basket_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return item pairs that co-occur in baskets, with confidence in each direction and lift."""
    basket_items = basket_contents(events)
    rare = col("rare")
    common = col("common")
    shared_count = col("shared")
    is_ascending = rare["id"] < common["id"]
    a = when(is_ascending, rare).otherwise(common)
    b = when(is_ascending, common).otherwise(rare)
    pairs = SharedGroups(basket_items, min_baskets).pairs()
    return pairs.select(
        a["id"].alias("item_a"),
        b["id"].alias("item_b"),
        shared_count.alias("baskets"),
        (shared_count / a["degree"]).alias("confidence_ab"),
        (shared_count / b["degree"]).alias("confidence_ba"),
        (shared_count * _count_baskets(basket_items) / a["degree"] / b["degree"]).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(events: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least `min_baskets` baskets.

    Itemsets grow by one item per pass, as in Eclat (Zaki, 2000): two frequent itemsets with a
    common prefix are merged if they share enough baskets. This reuses the pair search, with each
    prefix's baskets as the groups, so a large basket is never expanded or collected into one row.

    An item that occurs in every basket of an itemset is a perfect extension (Borgelt, 2012). It is
    marked as optional for that itemset and its descendants instead of creating a new candidate.
    Subsets of the optional items are enumerated last, without their baskets, so n items that always
    co-occur cost little beyond their 2**n output rows.
    """
    basket_items = basket_contents(events)
    empty_array = array().cast("array<long>")
    level = basket_items.select(
        "group", _build_itemset(empty_array, empty_array, col("member"))
    )
    is_implied = col("shared") == col("rare.degree")
    results = []
    while not results or not level.isEmpty():
        pair_search = SharedGroups(level, min_baskets)
        implied_items = (
            pair_search.pairs()
            .filter(is_implied)
            .groupBy(col("rare.id").alias("member"))
            .agg(sort_array(collect_list("common.id.item")).alias("implied"))
        )
        items = array_append("member.stem", col("member.item"))
        optional = concat("member.optional", coalesce("implied", empty_array))
        frequent = level.groupBy("member").count().filter(col("count") >= min_baskets)
        itemsets = frequent.join(implied_items, "member", "left").select(
            items, optional, "count"
        )
        results.append(itemsets.toDF("items", "optional", "baskets"))

        extensions = pair_search.occurrences(~is_implied).withColumn(
            "member", col("rare.id")
        )
        level = materialize(
            lookup(extensions, implied_items, ["member"], "left").select(
                struct("group", "member.item").alias("group"),
                _build_itemset(items, optional, col("common.id.item")),
            )
        )

    return _expand_optional_items(union_all(results)).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("item_set"),
        F.size("items").alias("set_size"),
        "baskets",
        (col("baskets") / _count_baskets(basket_items)).alias("support"),
    )


def find_similar_items(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each item's top `count` neighbours by Jaccard similarity of interested users."""
    neighbours = symmetrize_pairs(
        SharedGroups(get_user_interests(events)).pairs()
    ).select(
        col("own.id").alias("item_id"),
        col("other.id").alias("neighbour_id"),
        "shared",
        _jaccard(col("own.degree"), col("other.degree")).alias("similarity"),
    )
    nearest = top_per_group(
        neighbours, ["item_id"], [desc("similarity"), "neighbour_id"], count
    )
    return nearest.select("item_id", "position", "neighbour_id", "shared", "similarity")


def find_similar_users(
    events: DataFrame, min_percent: int = 30, min_items: int = 5
) -> DataFrame:
    """Return all user pairs whose viewed items have a Jaccard similarity of at least `min_percent`.

    Uses prefix filtering (Wang, Li and Feng, 2012), which has no false negatives: two users who
    share n items still share two after each drops their n - 2 most popular ones. This keeps best
    sellers, which would pair up all users, out of candidate generation. Where some remain, users
    are matched on them only if their set sizes and remaining items allow enough overlap.
    """
    if min_percent * 2 * min_items <= 100 + min_percent:
        raise ValueError(
            "These thresholds would let a single shared item make two users alike."
        )
    histories = _rank_user_items_by_rarity(events, min_items)

    # Shared items that the prefix search didn't count are all in one of the two users' suffixes.
    suffix_sizes = [
        col(f"{side}.id.size") - col(f"{side}.degree") for side in ("rare", "common")
    ]
    short, long = col("short"), col("long")
    min_overlap = ceil(
        min_percent * (short["size"] + long["size"]) / (100 + min_percent)
    )
    candidates = (
        _build_prefix_search(histories, min_percent, min_items)
        .pairs()
        .withColumn("short", least("rare.id", "common.id"))
        .withColumn("long", greatest("rare.id", "common.id"))
        .filter(
            least(short["size"], col("shared") + greatest(*suffix_sizes)) >= min_overlap
        )
        .select("short", "long")
    )

    views = histories.select("user", "item_id")
    probes = lookup(candidates, views.toDF("short", "item_id"), ["short"])
    return (
        lookup(probes, views.toDF("long", "item_id"), ["long", "item_id"])
        .groupBy("short", "long")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= min_overlap)
        .select(
            least(short["user_id"], long["user_id"]).alias("user_a"),
            greatest(short["user_id"], long["user_id"]).alias("user_b"),
            "shared",
            _jaccard(short["size"], long["size"]).alias("similarity"),
        )
    )


def _build_prefix_search(
    histories: DataFrame, min_percent: int, min_items: int
) -> SharedGroups:
    """Build the candidate search for user pairs whose second shared item is in both prefixes."""
    size = col("user.size")
    max_overlap = size - col("rarer") + 1
    max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - size
    min_match_size = greatest(ceil(size * min_percent / 100), lit(min_items))
    prefixes = histories.filter(max_match_size >= min_match_size).select(
        col("item_id").alias("group"),
        col("user").alias("member"),
        struct(size.alias("size"), max_match_size.alias("reach")).alias("kind"),
    )
    return SharedGroups(
        prefixes,
        may_meet=lambda a, b: (a["size"] <= b["reach"]) & (b["size"] <= a["reach"]),
    )


def _rank_user_items_by_rarity(events: DataFrame, min_items: int) -> DataFrame:
    """Rank viewed items per `user`, a (size, user_id) struct. `rarer` counts their rarer items."""
    views = materialize(
        events.filter(is_type(VIEWED)).select("user_id", "item_id").distinct()
    )
    set_sizes = views.groupBy("user_id").agg(F.count("*").alias("size"))
    viewer_counts = views.groupBy("item_id").agg(F.count("*").alias("viewers"))
    eligible_views = lookup(
        views, set_sizes.filter(col("size") >= min_items), ["user_id"]
    )
    ranked = with_running_aggregates(
        materialize(lookup(eligible_views, viewer_counts, ["item_id"])),
        ["user_id"],
        ["viewers", "item_id"],
        rarer=total(lit(1)),
    )
    return materialize(
        ranked.select(struct("size", "user_id").alias("user"), "item_id", "rarer")
    )


def _materialize_memberships(
    events: DataFrame, group: Column, member: Column
) -> DataFrame:
    return materialize(
        events.select(group.alias("group"), member.alias("member")).distinct()
    )


def _build_itemset(prefix: Column, optional: Column, item: Column) -> Column:
    fields = prefix.alias("stem"), optional.alias("optional"), item.alias("item")
    return struct(*fields).alias("member")


def _expand_optional_items(df: DataFrame) -> DataFrame:
    """Extend each itemset's `items` with every subset of its `optional` items, in batches."""
    stored = snapshot(df, most=zeroifnull(F.max(F.size("optional"))))
    df = stored.rows
    for start in range(1, stored.measures["most"] + 1, _OPTIONAL_ITEMS_PER_STEP):
        batch = F.slice("optional", start, _OPTIONAL_ITEMS_PER_STEP)
        bitmasks = sequence(lit(0), F.pow(2.0, F.size(batch)).cast("int") - 1)
        subset = F.filter(batch, lambda _, index: getbit("choice", index) == 1)
        rebalanced = (
            df.repartition(get_task_count(df.sparkSession), "items")
            if start > 1
            else df
        )
        df = rebalanced.withColumn("choice", explode(bitmasks))
        df = df.withColumn("items", concat("items", subset))
    return df


def _count_baskets(basket_items: DataFrame) -> Column:
    return basket_items.select(count_distinct("group").cast("double")).scalar()


def _jaccard(size: Column, other_size: Column) -> Column:
    return col("shared") / (size + other_size - col("shared"))
