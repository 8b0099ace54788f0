"""Filter the original documents using an operator's results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def row_as_struct(docs: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's own columns."""
    return struct(docs["*"]).alias("row")


def select_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each doc_id in `selected_ids`.

    Rows are deduplicated by doc_id, keeping the one whose text sorts last. Rows with a null doc_id
    are dropped.
    """
    keyed = docs.select(col("doc_id").cast("long"), row_as_struct(docs))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    ranked = keyed.join(
        selected_ids.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("turn", row_number)
    return ranked.filter(col("turn") == 1).select("row.*")
