"""Build connected components from verified links without enumerating every link in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cartwheel.operators.graphs import (
    connected_components,
    local_connected_components,
    to_undirected_edges,
)

LINK_SCHEMA = "one long, other long"


def build_spanning_links(
    ids: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce a task's index pairs to at most one link per id, preserving connectivity."""
    roots = ids[local_connected_components(len(ids), src_indices, dst_indices)]
    return {"one": ids[roots != ids], "other": roots[roots != ids]}


def find_components(links: DataFrame, id_column: str) -> DataFrame:
    """Map each id in the (one, other) links to `component_id`, the smallest id in its component."""
    edges = to_undirected_edges(links, col("one"), col("other"))
    return connected_components(edges).toDF(id_column, "component_id")


def with_component_id(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, defaulting to the row's own id if it has no links."""
    joined = df.join(components, id_column, "left")
    return joined.withColumn("component_id", coalesce("component_id", id_column))
