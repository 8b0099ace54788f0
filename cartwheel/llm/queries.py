"""Corpus queries over the `documents`, `embeddings` and `pages` tables in a dataset directory.

Each query runs one operator over a full table and reports texts and token ids as digests.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, substring_index

from cartwheel.llm import token_shards, warc
from cartwheel.llm.embedding_dedup import find_near_duplicate_vectors
from cartwheel.llm.exact_dedup import find_exact_duplicates
from cartwheel.llm.jaccard_join import find_near_duplicates
from cartwheel.llm.language_id import fit_language_model, identify_languages
from cartwheel.llm.line_dedup import remove_repeated_lines
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.packing import pack_pieces, tokenize_into_pieces, widen_ids
from cartwheel.llm.substring_dedup import remove_repeated_passages
from cartwheel.llm.tokens import ID_TYPE, DocumentEncoder, get_tokenizer_path
from cartwheel.scratch import ScratchFolder

# Weights cycle 3, 1, 2 over the sources in code-point order. The total budget is 1.5x the corpus.
TRAINING_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_expected_sql(name: str) -> str:
    """Return the DuckDB SQL that computes the expected result of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_sources(read_corpus(spark, data_dir), **TRAINING_MIX).drop("version")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarise each cleaned document."""
    docs = read_corpus(spark, data_dir)
    return remove_repeated_lines(docs, min_documents=10, keep_first=False).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and read the records back."""
    archive_dir = ScratchFolder(spark, "archives").path
    warc.write_archives(
        warc.pages_to_captures(read_corpus(spark, data_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, min_percent=85
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches at a cosine similarity of at least 0.95, and its cluster."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document and summarise each cleaned document."""
    return remove_repeated_passages(read_corpus(spark, data_dir), min_words=13).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    languages = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset assigned to each document piece."""
    return pack_documents(read_corpus(spark, data_dir)).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; return each piece's position, `ids` and checksum."""
    encoder = DocumentEncoder.load(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), END_ID
    )
    pieces = tokenize_into_pieces(docs, encoder, SEQUENCE_TOKENS, narrow=True)
    packed = widen_ids(pack_pieces(pieces, SEQUENCE_TOKENS), encoder)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, then read back and summarise each one."""
    shard_dir = ScratchFolder(spark, "tokens").path
    encoder = DocumentEncoder.load(
        spark, get_tokenizer_path("word_bpe_49k.json"), END_ID
    )
    token_shards.write_token_shards(read_corpus(spark, data_dir), shard_dir, encoder)
    join_keys = ["file", "file_start"]
    decoded = token_shards.read_documents(spark, shard_dir).select(
        *join_keys,
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
    start_offsets = token_shards.read_index(spark, shard_dir).select(
        *join_keys, "start"
    )
    return decoded.join(start_offsets, join_keys).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
