"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import df_from_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "row version size key lines ids rows leader keep_id kept shard bucket block score lang_pred "
    "rank turn label copies weight draw words quality position start length offset piece file "
    "component_id n_shingles dropped point vector payload record_id date _slice"
).split()


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(1, 3)
        )
    return words


def make_edge_case_texts(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts and null, extreme and repeated IDs."""
    long_text = " ".join(generate_words(random.Random(0), 60_000))
    texts = [
        None,
        "",
        "",
        " \t\r\n\v\f",
        "one",
        "ONE ",
        "É é ü 語 🎁",
        "x" * 70_000,
        "a\0b",
    ]
    texts += [long_text, long_text + " end"]
    return [
        *enumerate(texts, first_id),
        (None, "a row without an id"),
        (-(2**63), "the lowest id there is"),
        (2**63 - 1, "the lowest id there is"),
        *[(first_id + 50, "a row that comes twice")] * 2,
        (first_id + 51, "one id with"),
        (first_id + 51, "two different texts"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang, source]) rows plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(df_from_tuples(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
