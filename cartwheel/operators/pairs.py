"""Find all member pairs that co-occur in multiple groups, without self-joining large groups.

A self-join is quadratic in group size, so one outlier such as a bot's basket makes it too expensive.
This module uses degree ordering instead (Chiba and Nishizeki, 1985). Members are ranked by degree,
the number of groups they belong to, and a group is *large* for a member if its size exceeds that
member's degree. Each pair is generated from its higher-ranked, *common* member:

- In its small groups, a member is joined directly to the lower-ranked, *rare* members. The cost
  per membership is at most the smaller of the two degrees.
- Its large groups are not expanded. Their number is at most the square root of the total membership
  count, so they fit in an array, and a pair's shared large groups are an array intersection.
- Members that share only large groups are joined on pairs of groups, so every match is known to
  share two groups. When many large groups overlap, however, the same members match once per group
  pair. Both costs are therefore computed per member up front, and a member falls back to the
  direct join for its large groups when that is cheaper.

No member generates more candidate pairs than it would in a plain self-join. Results are exact, with
no capping or sampling, and both joins are salted into tiles to spread large groups across tasks.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cartwheel.operators.joins import lookup
from cartwheel.scratch import materialize, snapshot
from cartwheel.session import get_task_count

_PAIR_COLUMNS = ["rare", "common"]


class SharedGroups:
    """Find member pairs sharing `at_least` groups or more, given distinct (group, member) rows.

    `memberships` is scanned three times. Groups of up to `small_group` members never count as large,
    since a direct join is cheaper for them. `tile_size` is the target number of members per tile.

    To prune unneeded pairs, add a `kind` column and pass a `may_meet` predicate. Members are then
    matched on a pair of large groups only if the predicate holds for each member's minimum kind in
    those groups. It is evaluated per member and kind rather than per member pair.
    """

    def __init__(
        self,
        memberships: DataFrame,
        at_least: int = 2,
        small_group: int = 32,
        tile_size: int = 256,
        may_meet: Callable[[Column, Column], Column] | None = None,
    ) -> None:
        if at_least < 2:
            raise ValueError(f"at_least must be 2 or more: {at_least}")
        self._at_least = at_least
        self._tile_size = tile_size
        self._may_meet = (
            may_meet(col("kind"), col("other_kind")) if may_meet else lit(True)
        )

        # Numeric surrogate keys are much faster to shuffle and intersect than composite keys.
        groups = materialize(
            _count_group_sizes(memberships).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
        with_sizes = lookup(memberships, groups, ["group"])
        ranked = snapshot(
            lookup(
                with_sizes, degrees.filter(col("degree") >= at_least), ["member"]
            ).select(
                col("id").alias("group"),
                "size",
                struct("degree", col("member").alias("id")).alias("member"),
                (col("kind") if may_meet else lit(0)).alias("kind"),
                (col("size") > greatest("degree", lit(small_group))).alias("is_large"),
            ),
            has_large=bool_or("is_large"),
        )
        self._ranked = ranked.rows
        self._has_large = ranked.measures["has_large"]

    def pairs(self) -> DataFrame:
        """Return one row per pair: `rare` and `common` as (degree, id) structs, and a `shared` count."""
        return self._counted.select(*_PAIR_COLUMNS, "shared")

    def occurrences(self, condition: Column | None = None) -> DataFrame:
        """Return one row per pair and shared `group` id, optionally filtering pairs by `condition`."""
        pair_counts = (
            self._counted if condition is None else self._counted.filter(condition)
        )
        direct = lookup(
            self._direct_meetings(), pair_counts.select(*_PAIR_COLUMNS), _PAIR_COLUMNS
        )
        if not self._has_large:
            return direct
        return direct.unionByName(
            pair_counts.select(*_PAIR_COLUMNS, explode("large_groups").alias("group"))
        )

    def meetings(self) -> DataFrame:
        """Return all candidate pairs before aggregation. The row count measures the search cost."""
        if not self._has_large:
            return self._direct_meetings()
        common_side = self._invitations.join(
            self._matching_hosts, "member", "left_semi"
        )
        rare_side = self._invitations.filter("is_own_class")
        matches = _join_in_tiles(
            common_side.filter("may_meet"), rare_side, self._tile_size
        ).drop("group")
        return self._direct_meetings().unionByName(matches, allowMissingColumns=True)

    @cached_property
    def _counted(self) -> DataFrame:
        pair_counts = (
            self.meetings().groupBy(*_PAIR_COLUMNS).agg(count("group").alias("shared"))
        )
        if self._has_large:
            for side, members in zip(
                _PAIR_COLUMNS, (self._large, self._matching_hosts)
            ):
                groups = members.select("member", "groups.group").toDF(
                    side, f"{side}_groups"
                )
                pair_counts = lookup(pair_counts, groups, [side], "left")
            intersection = array_intersect("rare_groups", "common_groups")
            shared_count = col("shared") + zeroifnull(array_size(intersection))
            pair_counts = pair_counts.select(
                *_PAIR_COLUMNS,
                shared_count.alias("shared"),
                intersection.alias("large_groups"),
            )
        return materialize(pair_counts.filter(col("shared") >= self._at_least))

    def _direct_meetings(self) -> DataFrame:
        common_side = self._ranked.filter(~col("is_large"))
        if self._has_large:
            fallback_members = self._ranked.join(
                self._matching_hosts, "member", "left_anti"
            )
            common_side = common_side.unionByName(fallback_members.filter("is_large"))
        return _join_in_tiles(common_side, self._ranked, self._tile_size)

    @cached_property
    def _large(self) -> DataFrame:
        """Each member's large `groups`, and the `direct_cost` of joining on them directly."""
        return materialize(
            self._ranked.filter("is_large")
            .groupBy("member")
            .agg(
                sort_array(collect_list(struct("group", "kind"))).alias("groups"),
                F.sum("size").alias("direct_cost"),
            )
        )

    @cached_property
    def _matching_hosts(self) -> DataFrame:
        """The rows of `_large` for which joining on group pairs is cheaper than a direct join."""
        eligible_blocks = self._invitations.filter("may_meet")
        costs = eligible_blocks.groupBy("member").agg(F.sum("size").alias("cost"))
        with_costs = self._large.join(costs, "member", "left")
        return materialize(with_costs.filter(zeroifnull("cost") < col("direct_cost")))

    @cached_property
    def _invitations(self) -> DataFrame:
        """The blocks that each member belongs to or may match, as `group`, with their `size`.

        A block holds the members of one kind in a pair of large groups. Long group lists are split
        across tasks.
        """
        size, start = F.size("groups"), col("start")
        chunk_starts = explode(sequence(lit(1), size, lit(self._tile_size)))
        first_groups = posexplode(F.slice("groups", start, self._tile_size)).alias(
            "index", "first"
        )
        later_groups = F.slice("groups", start + col("index") + 1, size)
        group_pairs = (
            self._large.withColumn("start", chunk_starts)
            .repartition(get_task_count(self._large.sparkSession), "member", "start")
            .select("*", first_groups)
            .select("member", "first", explode(later_groups).alias("second"))
            .select(
                "member",
                array("first.group", "second.group").alias("both"),
                least("first.kind", "second.kind").alias("kind"),
            )
        )
        block_sizes = (
            group_pairs.groupBy("both", "kind")
            .count()
            .toDF("both", "other_kind", "size")
        )
        return materialize(
            lookup(group_pairs, block_sizes, ["both"])
            .select(
                "member",
                struct("both", "other_kind").alias("group"),
                "size",
                (col("kind") == col("other_kind")).alias("is_own_class"),
                self._may_meet.alias("may_meet"),
            )
            .filter(col("is_own_class") | col("may_meet"))
        )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of `SharedGroups.pairs` in both directions, as (own, other)."""
    directions = [
        struct(col(own).alias("own"), col(other).alias("other"))
        for own, other in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    ]
    return pairs.select(inline(array(*directions)), "shared")


def _join_in_tiles(
    common_side: DataFrame, rare_side: DataFrame, tile_size: int
) -> DataFrame:
    """Pair each `common_side` member with the lower-ranked `rare_side` members of the same group.

    Both inputs have the columns group, member and size. The join is salted: each group in
    `rare_side` is hashed into tiles of about `tile_size` rows, and `common_side` is replicated to
    every tile.
    """
    num_tiles = ceil(col("size") / tile_size)
    all_tiles = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    member_tile = pmod(xxhash64("member"), num_tiles).alias("tile")
    replicated = common_side.select("group", all_tiles, col("member").alias("common"))
    salted = rare_side.select("group", member_tile, col("member").alias("rare"))
    return (
        replicated.repartition(
            get_task_count(common_side.sparkSession), "group", "tile"
        )
        .join(salted, ["group", "tile"])
        .filter(col("rare") < col("common"))
        .select(*_PAIR_COLUMNS, "group")
    )


def _count_group_sizes(memberships: DataFrame) -> DataFrame:
    """Return the `size` of each group with at least two members."""
    return (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
