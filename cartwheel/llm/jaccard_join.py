"""Near-duplicate detection by an exact Jaccard self-join on word shingles, using PartEnum."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cartwheel.llm import tasks
from cartwheel.llm.arrays import (
    find_first_occurrences,
    lengths_to_offsets,
    concat_ranges,
    assign_hash_buckets,
    unpack,
)
from cartwheel.llm.linking import (
    LINK_SCHEMA,
    find_components,
    build_spanning_links,
    with_component_id,
)
from cartwheel.llm.partenum import PartEnum
from cartwheel.llm.routing import Route
from cartwheel.llm.selection import row_as_struct
from cartwheel.llm.tasks import Output
from cartwheel.llm.words import Words
from cartwheel.operators.joins import lookup
from cartwheel.operators.ordered import with_position

_SIGNATURE_COUNT_FIELDS = ("senders", "tags", "counts", "leaders")
_SHARD_BYTES = 4 << 20
_MAX_BLOCK_DOCUMENTS = 512
_MATRIX_COLUMNS = 4_096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster (doc_id, text) rows whose shingle Jaccard similarity is at least `min_percent`.

    Shingles are n-grams of `shingle_words` words, ASCII-lowercased and stored as 64-bit hashes. A
    shorter text is a single shingle. No match is missed, and each is verified on the full sets:

    1. Count signatures across the corpus and keep each document's rarest shared ones. Documents
       that keep a signature join the candidate group of its leader, the smallest id that has it.
    2. Compare each document with the most representative one in its candidate groups. This
       connects a cluster of duplicates of any size with one comparison per duplicate.
    3. Compare candidate groups that still span multiple components in tiles, each a pair of blocks
       of about `block_shingles` shingles. Only this step is superlinear in the cluster size, and
       only for similar documents that are not yet connected. A tile emits at most one link per
       document.

    Returns doc_id, n_shingles and component_id (the smallest id in the connected component) for
    each row. Null, empty and blank texts have no shingles or links; long texts are not truncated.
    Rows with a null id are dropped, and rows with the same id share their links. Other columns are
    ignored. Empty input produces empty output.
    """
    shingle_sets = tasks.write_snapshot(
        _assign_candidate_groups(docs, shingle_words, PartEnum(min_percent))
    ).rows
    candidates = shingle_sets.where(col("is_candidate"))
    initial_components = find_components(
        _link_to_representatives(candidates, min_percent), "doc_id"
    )
    cross_links = _find_cross_component_links(
        candidates, initial_components, min_percent, block_shingles
    )
    components = find_components(cross_links.union(initial_components), "doc_id")
    return with_component_id(
        shingle_sets.select("doc_id", "n_shingles"), components, "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id but different texts are evaluated separately, so a text is dropped only
    if it has a near duplicate. Ties on id are broken by text hash, and rows with the same id and
    text are deduplicated. Rows with a null id are dropped. Empty input produces empty output.
    """
    rows = docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        tasks.to_utf8_bytes("text").alias("text"),
        row_as_struct(docs),
    )
    if not rows.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        rows = _assign_surrogate_ids(rows)
    clusters = find_near_duplicates(rows, shingle_words, min_percent)
    duplicates = tasks.write_snapshot(
        clusters.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    return rows.join(duplicates.rows, "doc_id", "left_anti").select("row.*")


def _assign_surrogate_ids(rows: DataFrame) -> DataFrame:
    """Deduplicate on (doc_id, version) and replace `doc_id` with the row number in that order."""
    keys = ["doc_id", "version"]
    deduplicated = tasks.write_snapshot(
        tasks.with_version(rows).drop("text").dropDuplicates(keys)
    ).rows
    positions = with_position(deduplicated.select(*keys), [col(key) for key in keys])
    numbered = deduplicated.join(positions, keys).select(
        col("position").alias("doc_id"), "row"
    )
    return tasks.write_snapshot(numbered).rows.withColumn(
        "text", tasks.to_utf8_bytes("row.text")
    )


@dataclass(frozen=True)
class _SignatureCounter:
    """Counts signatures per document shard, sums them per hash bucket and sends the totals back.

    A shard emits one partial count per signature, regardless of how many of its documents have it.
    Within a bucket, a signature is identified by a 32-bit tag. The bucket count scales with the
    corpus, so tags rarely collide, and a collision only adds candidates.
    """

    shingle_words: int
    scheme: PartEnum
    to_buckets: Route
    to_shards: Route

    def report(self, shard: pa.Table) -> Output:
        ids, shingles, offsets = self._sets(shard)
        signatures = self.scheme.signatures(shingles, offsets)
        keys = self._keys(signatures.values)
        first_indices, key_codes = find_first_occurrences(keys)
        shard_id = shard["shard"][0].as_py()
        yield self.to_buckets.send(
            keys[first_indices] >> 32,
            shard_id,
            senders=np.full(len(first_indices), shard_id, np.int32),
            tags=keys[first_indices].astype(np.uint32),
            counts=np.bincount(key_codes).astype(np.uint32),
            leaders=ids[signatures.owners()[first_indices]],
        )

    def answer(self, reports: pa.Table) -> Output:
        tags = unpack(reports["tags"], np.uint32)[0]
        first_indices, tag_codes = find_first_occurrences(tags)
        counts = np.bincount(tag_codes, unpack(reports["counts"], np.uint32)[0])
        shard_leaders = unpack(reports["leaders"], np.int64)[0]
        leaders = shard_leaders[first_indices]
        np.minimum.at(leaders, tag_codes, shard_leaders)
        shared_indices = np.flatnonzero(counts[tag_codes] > 1)
        bucket_id = reports["bucket"][0].as_py()
        yield self.to_shards.send(
            unpack(reports["senders"], np.int32)[0][shared_indices],
            bucket_id,
            senders=np.full(len(shared_indices), bucket_id, np.int32),
            tags=tags[shared_indices],
            counts=counts[tag_codes[shared_indices]].astype(np.float32),
            leaders=leaders[tag_codes[shared_indices]],
        )

    def choose_circles(self, shard: pa.Table, global_counts: pa.Table) -> Output:
        ids, shingles, offsets = self._sets(shard)
        signatures = self.scheme.signatures(shingles, offsets)
        buckets = unpack(global_counts["senders"], np.int32)[0].astype(np.int64)
        keys = buckets << 32 | unpack(global_counts["tags"], np.uint32)[0]
        leaders = unpack(global_counts["leaders"], np.int64)[0]
        frequency_order = np.lexsort(
            (keys, leaders, unpack(global_counts["counts"], np.float32)[0])
        )
        ranks = (
            pd.Index(keys[frequency_order]).get_indexer(self._keys(signatures.values))
            + 1
        )

        sizes = np.diff(offsets)
        leaders = leaders[frequency_order]
        candidate_groups = [set() for _ in ids]
        outlier_scores = np.ones(len(ids))
        for row, differences, prefix in signatures.prefixes(ranks):
            candidate_groups[row].update(leaders[prefix - 1].tolist())
            outlier_scores[row] = min(outlier_scores[row], differences / sizes[row])
        is_candidate = np.array(
            [bool(group_ids) for group_ids in candidate_groups], bool
        )
        candidate_sizes = sizes * is_candidate
        yield {
            "doc_id": ids,
            "n_shingles": sizes,
            "is_candidate": is_candidate,
            "oddness": outlier_scores,
            "circles": list(map(sorted, candidate_groups)),
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(candidate_sizes),
                shingles[concat_ranges(offsets[:-1], candidate_sizes)].view(np.int64),
            ),
        }

    def _sets(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard's sorted ids, each document's distinct shingles, and their offsets."""
        shard = shard.sort_by("doc_id")
        shingles, counts = Words.of(shard["text"], fold_case=True).windows(
            self.shingle_words, True
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return (
            shard["doc_id"].to_numpy(),
            shingles[is_first],
            lengths_to_offsets(is_first)[offsets],
        )

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature's bucket and tag into a single integer key."""
        buckets = assign_hash_buckets(signatures, self.to_buckets.addresses)
        return (buckets << 32 | signatures.astype(np.uint32)).ravel()


def _assign_candidate_groups(
    docs: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Return each document's set size, plus its candidate groups and shingles if it may match."""
    texts = tasks.select_texts(docs)
    num_shards = tasks.choose_bucket_count(
        texts, tasks.total_bytes(texts), _SHARD_BYTES
    )
    to_buckets, to_shards = (
        Route.to(key, num_shards, *_SIGNATURE_COUNT_FIELDS)
        for key in ("bucket", "shard")
    )
    counter = _SignatureCounter(shingle_words, scheme, to_buckets, to_shards)
    sharded = texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
    partial_counts = tasks.map_groups(
        sharded, ["shard"], counter.report, to_buckets.schema
    )
    bucketed_counts = to_buckets.deliver(partial_counts)
    global_counts = tasks.map_groups(
        bucketed_counts, ["bucket"], counter.answer, to_shards.schema
    )
    return tasks.map_cogroups(
        sharded,
        to_shards.deliver(global_counts),
        "shard",
        counter.choose_circles,
        "doc_id long, n_shingles long, is_candidate boolean, oddness double, "
        "circles array<long>, shingles array<long>",
    )


def _explode_candidate_groups(candidates: DataFrame, *keep: str) -> DataFrame:
    return candidates.select(explode("circles").alias("circle"), "doc_id", *keep)


def _link_to_representatives(candidates: DataFrame, min_percent: int) -> DataFrame:
    members = _explode_candidate_groups(candidates, "oddness")
    representatives = members.groupBy("circle").agg(
        F.min(struct("oddness", "doc_id")).alias("typical")
    )
    pairs = (
        lookup(members, representatives, ["circle"])
        .groupBy(col("doc_id").alias("one"))
        .agg(F.min("typical")["doc_id"].alias("other"))
        .where(col("one") != col("other"))
    )
    for side in ("one", "other"):
        shingle_sets = candidates.select("doc_id", "shingles").toDF(side, f"{side}_set")
        pairs = lookup(pairs, shingle_sets, [side])
    overlap = size(array_intersect("one_set", "other_set")).cast("long")
    total_size = size("one_set").cast("long") + size("other_set")
    return pairs.where(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("one", "other")


def _find_cross_component_links(
    candidates: DataFrame, components: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    labelled = with_component_id(candidates, components, "doc_id")
    members = _explode_candidate_groups(labelled, "component_id", "n_shingles")
    component_bounds = [
        F.min("component_id").alias("lowest"),
        F.max("component_id").alias("highest"),
    ]
    multi_component_groups = (
        members.groupBy("circle")
        .agg(*component_bounds)
        .where(col("lowest") < col("highest"))
    )
    members = _assign_blocks(
        tasks.write_snapshot(lookup(members, multi_component_groups, ["circle"])).rows,
        block_shingles,
    )

    # Route a document to a tile only if it shares a candidate group with another component in that
    # block. Join on pools before expanding to blocks to avoid self-joining a large component.
    pools = members.groupBy("circle", col("block.pool").alias("other_pool")).agg(
        *component_bounds
    )
    blocks = members.select(
        "circle", col("block.pool").alias("other_pool"), col("block").alias("other")
    )
    component_id = col("component_id")
    pool_matches = lookup(members, pools, ["circle"]).where(
        (col("lowest") != component_id) | (col("highest") != component_id)
    )
    tile_assignments = lookup(
        pool_matches, blocks.distinct(), ["circle", "other_pool"]
    ).select(
        "doc_id",
        xxhash64(least("block", "other"), greatest("block", "other")).alias("tile"),
    )
    tiles = tile_assignments.distinct().join(
        candidates.select("doc_id", "shingles"), "doc_id"
    )
    return tasks.map_groups(
        tiles, ["tile"], partial(_verify_tile, min_percent=min_percent), LINK_SCHEMA
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a `block`: a hash partition of a pool of documents likely to be compared.

    A component large enough to fill a block gets its own pool. Smaller components share a pool
    when they are connected through candidate groups.
    """
    component_links = members.select(
        col("component_id").alias("one"), col("lowest").alias("other")
    )
    component_groups = find_components(component_links.distinct(), "member").toDF(
        "component_id", "family"
    )
    load = greatest("n_shingles", lit(block_shingles // _MAX_BLOCK_DOCUMENTS))
    is_large = col("load") >= block_shingles
    component_pools = (
        members.select("component_id", "doc_id", "n_shingles")
        .distinct()
        .groupBy("component_id")
        .agg(F.sum(load).alias("load"))
        .join(component_groups, "component_id")
        .withColumn("pool", xxhash64("family", when(is_large, col("component_id"))))
    )
    block_counts = component_pools.groupBy("pool").agg(
        ceil(F.sum("load") / block_shingles).alias("pieces")
    )
    block = struct("pool", pmod(xxhash64("doc_id"), "pieces").alias("piece"))
    pooled_members = lookup(
        members, lookup(component_pools, block_counts, ["pool"]), ["component_id"]
    )
    return tasks.write_snapshot(
        pooled_members.select("circle", "doc_id", "component_id", block.alias("block"))
    ).rows


def _verify_tile(tile: pa.Table, min_percent: int) -> Output:
    """Verify a tile's pairs, computing overlaps as an incidence matrix product on shared shingles."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingle_codes = pd.factorize(shingle_sets.flatten().to_numpy())[0]
    is_shared = np.bincount(shingle_codes) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[shingle_codes]]
    columns = (np.cumsum(is_shared) - 1)[shingle_codes[is_shared[shingle_codes]]]

    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    is_match = (100 + min_percent) * overlaps >= min_percent * np.add.outer(
        sizes, sizes
    )
    yield build_spanning_links(
        tile["doc_id"].to_numpy(), *np.nonzero(np.triu(is_match, 1))
    )
