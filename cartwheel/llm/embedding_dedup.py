"""Near-duplicate vector detection using sorted-neighbourhood search over random-hyperplane LSH."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    median,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartwheel.llm import tasks
from cartwheel.llm.linking import (
    LINK_SCHEMA,
    find_components,
    build_spanning_links,
    with_component_id,
)
from cartwheel.llm.tasks import Batches, Output
from cartwheel.operators.graphs import (
    local_connected_components,
    to_undirected_edges,
    with_endpoint_values,
)
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import total, with_running_aggregates

_KEY_BITS = 64
_WINDOWS_PER_BLOCK = 8
_PASSES_PER_SHUFFLE = 8
_PASSES_PER_RANKING = 64
# Links between vectors with at least this degree in a pass are counted in tiles, not listed.
_DENSE_LINKS = 16
# Ensures that a cosine equal to the threshold still matches despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-15
_EDGE_SCHEMA = f"{LINK_SCHEMA}, is_link boolean"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    block_vectors: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Link (vec_id, embedding) rows whose float64 cosine similarity is at least `min_cosine`.

    Identical vectors are deduplicated first. Each pass sorts the rest by a 64-bit LSH key and
    compares every vector with the next `window` vectors. A vector stays in the search until a match
    exactly at the threshold would have been found with a probability of about `recall`, estimated
    from the key prefix it shares with the vectors one window away. Dense regions therefore get more
    passes, or are compared exhaustively once that is cheaper. Verified pairs from all passes are
    merged into connected components.

    A dense cluster can overflow the window and hide a nearby vector's only match. Densely linked
    vectors therefore form a group, with nearby vectors added as candidates, and links within the
    group are computed exactly. Members within half the threshold angle of the centroid (the core)
    are all linked to each other and need no comparison. The others (the rim) are compared with the
    group in tiles of `block_vectors`, which emit counts and one link per vector instead of all
    pairs. A component that fits in one tile is also a group. In larger components, chains and
    bridges cost only their own pairs, regardless of the component's diameter.

    Returns one row per id: vec_id, n_links, component_id (the component's smallest id) and kept.
    Vectors that are null, empty, zero or contain a null or non-finite element have no links, and
    vectors of different dimensions never link. Rows with a null id are dropped; for duplicate ids,
    the greatest vector is used. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "Need 0 < min_cosine <= 1, 0 < recall < 1 and a positive window."
        )
    rows = (
        vectors.filter(isnotnull("vec_id"))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(when(_is_finite_nonzero(col("embedding")), col("embedding"))).alias(
                "vector"
            )
        )
    )
    rows = tasks.write_snapshot(rows).rows
    by_vector = rows.filter(isnotnull("vector")).groupBy("vector")
    snapshot = tasks.write_snapshot(
        by_vector.agg(F.min("vec_id").alias("point"), count("*").alias("copies")),
        count=count("*"),
    )
    points = snapshot.rows
    passes = range(
        estimate_required_passes(snapshot.measures["count"], min_cosine, window, recall)
    )

    edges = _find_all_edges(
        points, min_cosine, window, recall, block_vectors, passes, seed
    )
    edges = tasks.write_snapshot(edges.distinct()).rows
    groups = tasks.write_snapshot(_groups(edges, block_vectors)).rows
    in_group = _count_links_in_groups(
        points.join(groups, "point"), min_cosine, block_vectors
    )
    links = tasks.write_snapshot(
        in_group.union(_count_links_outside_groups(edges, points, groups))
    )
    counts = links.rows.groupBy("point").agg(F.sum("alike").alias("alike"))
    components = find_components(
        links.rows.select("point", "root").toDF("one", "other"), "point"
    )
    labelled = with_component_id(points, components, "point").join(
        counts, "point", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup(rows, labelled, ["vector"], "left").select(
        "vec_id",
        (zeroifnull("alike") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the initial pass count, assuming that each key bit splits the vectors evenly."""
    miss_prob = 1 - _bit_collision_probability(min_cosine) ** math.log2(
        max(num_vectors / window, 1)
    )
    return (
        max(math.ceil(math.log(1 - recall) / math.log(miss_prob)), 1)
        if miss_prob > 0
        else 1
    )


def _bit_collision_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine similarity agree on a key bit."""
    return 1 - math.acos(cosine) / math.pi


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with L2-normalised rows."""
    matrix = (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_all_edges(
    points: DataFrame,
    min_cosine: float,
    window: int,
    recall: float,
    block_vectors: int,
    passes: range,
    seed: int,
) -> DataFrame:
    """Search until each vector's probability of missing a match (`miss`) is at most 1 - `recall`.

    An edge (one, other) is a verified pair if `is_link` is true; otherwise it only puts both points
    in the same group. A pair meets the recall target once either endpoint does, so pending vectors
    only need to be compared with each other.
    """
    pending = points.select("point", "vector", lit(1.0).alias("miss"))
    edge_dfs = []
    while True:
        edges, hit_probs = _find_window_edges(pending, min_cosine, window, passes, seed)
        edge_dfs.append(edges)
        edges = reduce(DataFrame.union, edge_dfs)
        miss_prob = col("miss") * (1 - col("chance")) ** len(passes)
        scored = pending.join(hit_probs, "point").withColumn("miss", miss_prob)
        snapshot = tasks.write_snapshot(
            scored.filter(col("miss") > 1 - recall), count=count("*")
        )
        if not snapshot.measures["count"]:
            return edges

        pending = _with_largest_group_as_core(snapshot.rows, edges)
        extra_passes = try_divide(
            log((1 - recall) / col("miss")), log1p(-col("chance"))
        )
        extra_passes = ceil(least(extra_passes, lit(snapshot.measures["count"])))
        rim_size, median_passes = (
            pending.filter(~col("is_core"))
            .agg(count("*"), median(extra_passes))
            .first()
        )
        if not rim_size:
            return edges
        # A vector is shuffled once per pass, or once per block it is paired with when using tiles.
        if median_passes >= rim_size / block_vectors:
            core_size = snapshot.measures["count"] - rim_size
            return edges.union(
                _find_tile_edges(
                    pending, rim_size, core_size, min_cosine, block_vectors
                )
            )
        num_passes = (
            math.ceil((median_passes + 1) / _PASSES_PER_SHUFFLE) * _PASSES_PER_SHUFFLE
        )
        passes = range(passes.stop, passes.stop + min(num_passes, _PASSES_PER_RANKING))
        pending = pending.select("point", "vector", "miss")


def _find_window_edges(
    points: DataFrame, min_cosine: float, window: int, passes: range, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Rank only the keys for each pass, then shuffle the vectors into overlapping rank blocks.

    Returns the edges and each point's probability (`chance`) that a single pass finds a match at
    the threshold.
    """
    points = points.select("point", "vector")
    keys = tasks.map_batches(
        points,
        partial(_keys, passes=passes, seed=seed),
        "point long, size int, pass int, key long",
    )
    ranked = with_running_aggregates(
        tasks.write_snapshot(keys).rows,
        ["size", "pass"],
        ["key", "point"],
        rank=total(lit(1)),
    )
    position = struct("pass", "rank", "key")
    positions = ranked.groupBy("point").agg(collect_list(position).alias("places"))
    joined = tasks.write_snapshot(points.join(positions, "point")).rows

    span = _WINDOWS_PER_BLOCK * window
    rank = col("rank")
    blocks = sequence(floor(greatest(rank - window, lit(0)) / span), floor(rank / span))
    exploded = joined.select(
        "point", "vector", size("vector").alias("size"), inline("places")
    )
    exploded = exploded.withColumn("block", explode(blocks))
    compare = partial(_compare_neighbours, min_cosine=min_cosine, window=window)
    result_dfs = []
    schema = f"{_EDGE_SCHEMA}, point long, pass int, shared_bits int"
    for start in passes[::_PASSES_PER_SHUFFLE]:
        pass_batch = exploded.filter(
            col("pass").between(start, start + _PASSES_PER_SHUFFLE - 1)
        )
        compared = tasks.map_groups(
            pass_batch, ["size", "pass", "block"], compare, schema
        )
        result_dfs.append(tasks.write_snapshot(compared).rows)
    results = reduce(DataFrame.union, result_dfs)
    edges = results.filter(isnull("point")).select("one", "other", "is_link")
    return edges, _estimate_hit_probabilities(
        results.filter(isnotnull("point")), min_cosine
    )


def _estimate_hit_probabilities(prefixes: DataFrame, min_cosine: float) -> DataFrame:
    """Estimate each point's per-pass probability of finding a match at the threshold.

    A match falls in the window if it shares one more prefix bit than the vectors at its boundaries.
    Passes are combined with a harmonic mean, because a hyperplane that separates a vector from its
    cluster early tends to separate it from its match too. The estimate is 0 when identical keys
    overflow a window.
    """
    bits = prefixes.groupBy("point", "pass").agg(
        (F.max("shared_bits") + 1).alias("bits")
    )
    hit_prob = 1 / avg(F.pow(_bit_collision_probability(min_cosine), -col("bits")))
    return bits.groupBy("point").agg(
        when(F.max("bits") <= _KEY_BITS, hit_prob).otherwise(0.0).alias("chance")
    )


def _keys(batches: Batches, passes: range, seed: int) -> Output:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            matrix = _to_unit_vectors(dim_batch["vector"])
            for pass_id in passes:
                planes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (dim, _KEY_BITS)
                )
                keys = (
                    np.packbits(matrix @ planes > 0, axis=1)
                    .view(">i8")
                    .astype(np.int64)
                )
                yield {
                    "point": dim_batch["point"],
                    "size": np.full(len(dim_batch), dim),
                    "pass": np.full(len(dim_batch), pass_id),
                    "key": keys.ravel(),
                }


def _compare_neighbours(block: pa.Table, min_cosine: float, window: int) -> Output:
    block = block.sort_by("rank")
    matrix = _to_unit_vectors(block["vector"])
    pairs = []
    link_masks = []
    double_angle_cos = 2 * min_cosine**2 - 1
    for start in range(0, len(matrix), window):
        cosines = matrix[start : start + window] @ matrix[start : start + 2 * window].T
        is_near = np.tril(
            np.triu(cosines >= double_angle_cos - _ROUNDING_TOLERANCE, 1), window
        )
        pairs.append(np.argwhere(is_near) + start)
        link_masks.append(cosines[is_near] >= min_cosine - _ROUNDING_TOLERANCE)
    pairs = np.concatenate(pairs)
    is_link = np.concatenate(link_masks)
    degrees = np.bincount(pairs[is_link].ravel(), minlength=len(matrix))[pairs]
    is_saturated = (2 * degrees >= window).any(axis=1)
    is_grouped = is_saturated | (is_link & (degrees >= _DENSE_LINKS).all(axis=1))
    points = block["point"].to_numpy()
    yield from _emit_edges(points, pairs[is_link & ~is_grouped], pairs[is_grouped])
    shared_bits = _shared_prefix_lengths(block["key"].to_numpy(), window)
    yield {
        "point": points,
        "pass": block["pass"].to_numpy(),
        "shared_bits": shared_bits,
    }


def _shared_prefix_lengths(keys: np.ndarray, window: int) -> np.ndarray:
    """Return each sorted key's longest common prefix length with a key `window` away, or -1."""
    xors = (keys[window:] ^ keys[:-window]).astype(">i8")
    xor_bits = np.unpackbits(xors.view(np.uint8)).reshape(-1, _KEY_BITS)
    prefix_lengths = np.where(xors == 0, _KEY_BITS, xor_bits.argmax(axis=1))
    shared_bits = np.full(len(keys), -1, np.int32)
    shared_bits[:-window] = prefix_lengths
    shared_bits[window:] = np.maximum(shared_bits[window:], prefix_lengths)
    return shared_bits


def _emit_edges(
    points: np.ndarray, link_pairs: np.ndarray, group_pairs: np.ndarray
) -> Output:
    src, dst = points[link_pairs].T
    yield {"one": src, "other": dst, "is_link": np.ones(len(src), bool)}
    spanning_edges = build_spanning_links(points, *group_pairs.T)
    yield spanning_edges | {"is_link": np.zeros(len(spanning_edges["one"]), bool)}


def _with_largest_group_as_core(pending: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `is_core` to flag the largest group, whose internal links are counted in a later step."""
    groups = find_components(edges.filter(~col("is_link")), "point")
    sizes = groups.join(pending, "point", "left_semi").groupBy("component_id").count()
    largest_id = sizes.agg(
        F.max(struct("count", "component_id"))["component_id"]
    ).first()[0]
    is_core = coalesce(col("component_id") == lit(largest_id), lit(False))
    return pending.join(groups, "point", "left").select(
        *pending.columns, is_core.alias("is_core")
    )


def _find_tile_edges(
    pending: DataFrame,
    rim_size: int,
    core_size: int,
    min_cosine: float,
    block_vectors: int,
) -> DataFrame:
    """Return edges covering every link among the pending vectors, except those within the core."""
    layout = {
        "group": size("vector"),
        "rim_blocks": lit(math.ceil(rim_size / block_vectors)),
        "core_blocks": lit(math.ceil(core_size / block_vectors)),
    }
    compare = partial(_find_edges_in_tile, min_cosine=min_cosine)
    replicated = _replicate_to_tiles(pending.withColumns(layout))
    return tasks.map_groups(replicated, ["group", "low", "high"], compare, _EDGE_SCHEMA)


def _find_edges_in_tile(tile: pa.Table, min_cosine: float) -> Output:
    low, high, is_link = _compute_tile_adjacency(tile, min_cosine)
    src, dst = np.nonzero(np.triu(is_link) if np.array_equal(low, high) else is_link)
    pairs = np.column_stack([low[src], high[dst]])
    is_dense = (np.bincount(pairs.ravel())[pairs] >= _DENSE_LINKS).all(axis=1)
    yield from _emit_edges(tile["point"].to_numpy(), pairs[~is_dense], pairs[is_dense])


def _groups(edges: DataFrame, block_vectors: int) -> DataFrame:
    """Assign each point a `group`: its component if small, otherwise its dense cluster, if any."""
    components = find_components(edges, "point").toDF("point", "whole")
    clusters = find_components(edges.filter(~col("is_link")), "point").toDF(
        "point", "part"
    )
    with_sizes = lookup(components, components.groupBy("whole").count(), ["whole"])
    group = when(col("count") <= block_vectors, col("whole")).otherwise(col("part"))
    return (
        with_sizes.join(clusters, "point", "left")
        .select("point", group.alias("group"))
        .dropna()
    )


def _count_links_outside_groups(
    edges: DataFrame, points: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return (point, alike, root) for both endpoints of each verified pair not within one group."""
    links = to_undirected_edges(
        edges.filter("is_link"), col("one"), col("other")
    ).distinct()
    node_attrs = points.join(groups, "point", "left").select(
        "point", struct("group", "copies")
    )
    is_same_group = col("of_node.group") == col("of_neighbour.group")
    outside = with_endpoint_values(links, node_attrs).filter(
        ~is_same_group.eqNullSafe(True)
    )
    return outside.select("node", "of_neighbour.copies", "neighbour").toDF(
        "point", "alike", "root"
    )


def _count_links_in_groups(
    members: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return (point, alike, root) rows for the links within each group.

    `alike` is a partial count of the point's links to non-identical vectors, and `root` is a point
    in the same connected component.
    """
    members = tasks.write_snapshot(_with_core_flag(members, min_cosine)).rows
    is_core = col("is_core")
    group_stats = members.groupBy("group").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("point"))).alias("core_root"),
        ceil(count_if(is_core) / block_vectors).alias("core_blocks"),
        ceil(count_if(~is_core) / block_vectors).alias("rim_blocks"),
    )
    members = lookup(members, group_stats, ["group"])
    tile_counts = tasks.map_groups(
        _replicate_to_tiles(members, "copies"),
        ["group", "low", "high"],
        partial(_compare_tile, min_cosine=min_cosine),
        "point long, alike long, root long",
    )
    core_link_count = col("core_copies") - col("copies")
    return tile_counts.union(
        members.filter(is_core).select("point", core_link_count, "core_root")
    )


def _replicate_to_tiles(members: DataFrame, *keep: str) -> DataFrame:
    """Replicate each member to every tile (group, low, high) that includes its `block`."""
    # Rim blocks are numbered first and pair with all blocks. Core blocks pair only with rim blocks.
    is_core = col("is_core")
    n_rim = col("rim_blocks")
    n_core = col("core_blocks")
    id_hash = xxhash64("point")
    block = when(is_core, n_rim + pmod(id_hash, n_core)).otherwise(pmod(id_hash, n_rim))
    paired_blocks = sequence(lit(0), when(is_core, n_rim).otherwise(n_rim + n_core) - 1)
    return (
        members.filter(n_rim > 0)
        .select(
            "group",
            "point",
            *keep,
            "vector",
            block.alias("block"),
            explode(paired_blocks),
        )
        .withColumnRenamed("col", "other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add `is_core`: whether a member is within half the threshold angle of its group centroid."""
    max_abs = greatest(array_max("vector"), -array_min("vector")).cast("double")
    scales = array_repeat(max_abs, size("vector"))
    scaled = members.withColumn(
        "scaled", zip_with("vector", scales, lambda a, b: a / b)
    )
    centroids = (
        scaled.select("group", posexplode("scaled"))
        .groupBy("group", "pos")
        # Sum as integers so that the centroid is deterministic across task retries.
        .agg(F.sum((col("col") * 2**20).cast("long")).cast("double").alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"].alias("centre"))
    )
    norm_product = sqrt(_dot("scaled", "scaled") * _dot("centre", "centre"))
    is_core = (
        _dot("scaled", "centre")
        > (math.sqrt((1 + min_cosine) / 2) + 1e-9) * norm_product
    )
    return lookup(scaled, centroids, ["group"]).select(
        *members.columns, is_core.alias("is_core")
    )


def _dot(one: str, other: str) -> Column:
    return aggregate(
        zip_with(one, other, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _compute_tile_adjacency(
    tile: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and the adjacency matrix between them."""
    matrix = _to_unit_vectors(tile["vector"])
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_link = (matrix[low] @ matrix[high].T >= min_cosine - _ROUNDING_TOLERANCE) & (
        low[:, None] != high
    )
    return low, high, is_link


def _compare_tile(tile: pa.Table, min_cosine: float) -> Output:
    points = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    low, high, is_link = _compute_tile_adjacency(tile, min_cosine)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[low], link_counts[high] = is_link @ copies[high], copies[low] @ is_link
    src, dst = np.nonzero(is_link)
    roots = local_connected_components(len(tile), low[src], high[dst])
    yield {"point": points, "alike": link_counts, "root": points[roots]}
