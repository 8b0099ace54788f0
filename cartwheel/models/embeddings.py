"""Learn low-dimensional item embeddings in which co-viewed items have high cosine similarity."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartwheel.analytics.networks import build_co_view_edges
from cartwheel.operators.graphs import with_endpoint_values
from cartwheel.operators.ordered import total, with_position
from cartwheel.scratch import materialize, snapshot
from cartwheel.session import get_task_count

# ALS confidence weight for observed edges relative to missing ones, and L2 penalty on the factors.
_CONFIDENCE = 40.0
_REG_PARAM = 0.1


def embed_items(
    events: DataFrame,
    dimensions: int = 32,
    iterations: int = 5,
    seed: int = 0,
    links_per_row: int = 100_000,
) -> DataFrame:
    """Return an L2-normalized `vector` per item, so that dot products are cosine similarities.

    The vectors factorize the co-occurrence matrix of adjacent views within a session. word2vec
    does this implicitly but needs the whole catalogue in every process, whereas alternating least
    squares (ALS) keeps the factors distributed. Each matrix row is solved by one task, so items
    with more than `links_per_row` edges are salted across several rows and their factors summed.

    `support` is the total weight of an item's edges. Items with no edges fall back to the
    normalized mean of the other vectors.
    """
    edges = materialize(build_co_view_edges(events))
    node_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("support"), ceil(count("*") / links_per_row).alias("rows")
    )
    # ALS requires 32-bit IDs, so number the matrix rows sequentially.
    nodes = materialize(
        with_position(node_stats, [col("node")], first_id=total(col("rows")))
    )
    if nodes.isEmpty():
        vectors = nodes.withColumn("vector", array_repeat(lit(0.0), dimensions))
    else:
        row_ids = explode(sequence("first_id", col("first_id") + col("rows") - 1))
        factors = _factorize(edges, nodes, dimensions, iterations, seed)
        by_item = (
            nodes.withColumn("id", row_ids)
            .join(factors, "id")
            .groupBy("node", "support")
        )
        vectors = by_item.agg(_vector_sum(dimensions).alias("vector"))

    squared_norm = aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
    unit_vector = transform("vector", lambda value: value / col("length"))
    embeddings = snapshot(
        vectors.withColumn("length", sqrt(squared_norm))
        .filter(col("length") > 0)
        .select(col("node").alias("item_id"), "support", unit_vector.alias("vector")),
        sums=_vector_sum(dimensions),
    )
    sums = [1.0 if value is None else value for value in embeddings.measures["sums"]]
    mean_direction = lit([value / math.hypot(*sums) for value in sums])
    return (
        events.select("item_id")
        .distinct()
        .join(embeddings.rows, "item_id", "left")
        .select(
            "item_id",
            coalesce("vector", mean_direction).cast("array<float>").alias("vector"),
            zeroifnull("support").alias("support"),
        )
    )


def _vector_sum(dimensions: int) -> Column:
    return array(*(F.sum(get("vector", index)) for index in range(dimensions)))


def _factorize(
    edges: DataFrame, nodes: DataFrame, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    """Fit ALS on popularity-normalized edge weights and sum the row and column factors per `id`."""

    def salted_row_id(endpoint: str, other_endpoint: str) -> Column:
        return col(f"of_{endpoint}.first_id") + pmod(
            xxhash64(other_endpoint), f"of_{endpoint}.rows"
        )

    popularity = sqrt("of_node.support") * sqrt("of_neighbour.support")
    ratings = with_endpoint_values(
        edges, nodes.select("node", struct("first_id", "rows", "support"))
    ).select(
        salted_row_id("node", "neighbour").alias("user"),
        salted_row_id("neighbour", "node").alias("item"),
        (col("weight") / popularity).alias("rating"),
    )
    num_blocks = get_task_count(edges.sparkSession)
    model = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        regParam=_REG_PARAM,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=3,
        seed=seed,
    ).fit(ratings)
    factors = model.userFactors.toDF("id", "row").join(
        model.itemFactors.toDF("id", "column"), "id"
    )
    return factors.select(
        "id", zip_with("row", "column", lambda a, b: a + b).alias("vector")
    )
