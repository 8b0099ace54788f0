"""Train a language identification model on labelled documents and apply it to a corpus."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cartwheel.llm import tasks
from cartwheel.llm.language_model import (
    CharNgramHasher,
    Ftrl,
    LanguageModel,
    fit_temperature,
)
from cartwheel.llm.tasks import Batches, Output
from cartwheel.shipping import ship_package

UNDETERMINED = "und"

# Bounds everything this module collects or broadcasts. Training state takes 8 bytes per weight.
_MAX_WEIGHTS = 1 << 26
_CALIBRATE_EVERY = 5
_EXAMPLES_PER_TASK = 1_000
_SLICE_BYTES = 4 << 20


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2_000,
    epochs: int = 2,
    grams: CharNgramHasher = CharNgramHasher(),
    ftrl: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on the (text, lang) rows that have a non-null lang and at least one letter in the text.

    Document frequencies are computed over all such rows. The classifier uses a hash-based sample
    of at most `examples_per_language` distinct, untruncated texts per language; every fifth one is
    held out for temperature calibration. In each epoch, tasks run FTRL on their partitions from
    the same initial state, and their updates are averaged. Other columns are ignored. If no rows
    qualify, the model has no languages.
    """
    labelled = docs.select("text", col("lang").cast("string")).filter(
        isnotnull("lang") & _has_letter()
    )
    language_counts = labelled.groupBy("lang").agg(
        count("*"), approx_count_distinct("text")
    )
    max_languages = _MAX_WEIGHTS // grams.size
    language_counts = language_counts.orderBy("lang").take(max_languages + 1)
    if len(language_counts) > max_languages:
        raise ValueError(f"Over {max_languages} languages need fewer feature bits.")
    idf = _compute_idf(
        labelled, grams, sum(num_rows for _, num_rows, _ in language_counts)
    )
    state = np.zeros((2, grams.size, len(language_counts)), np.float32)
    model = LanguageModel(
        [language for language, _, _ in language_counts],
        grams,
        idf,
        ftrl.weights(state),
    )
    if not language_counts:
        return model

    distinct_counts = {
        language: num_texts for language, _, num_texts in language_counts
    }
    sample = _sample_per_language(labelled, distinct_counts, examples_per_language)
    is_holdout = col("rank") % _CALIBRATE_EVERY == 0
    sample = tasks.write_snapshot(sample, fitted=count_if(~is_holdout))
    num_partitions = max(math.ceil(sample.measures["fitted"] / _EXAMPLES_PER_TASK), 1)
    for epoch in range(epochs):
        state += _compute_mean_update(
            sample.rows.filter(~is_holdout), model, ftrl, state, num_partitions, epoch
        )
    model = replace(model, weights=ftrl.weights(state))
    return replace(
        model, temperature=_calibrate_temperature(sample.rows.filter(is_holdout), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each (doc_id, text) row from its full text, without a shuffle.

    Returns doc_id, lang_pred and score (the calibrated probability). The result is `und` with
    score 0 if the text is null or has no letters, or if the model has no languages. Ties resolve
    to the first language in code-point order. Every row gets a prediction, even if its id is null
    or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select(col("doc_id").cast("long"), "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose `text` is in one of the model's languages and scores at least `min_score`.

    Rows are scored during the scan, as in `identify_languages`, and all columns are preserved.
    Texts that are null or have no letters are dropped, and duplicate rows are kept. Empty input
    produces empty output.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a (lang_pred, score) struct column predicted from the `text` column."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            (
                broadcast_model.value.predict(_decode_text(text.as_py()))
                if text.is_valid
                else (UNDETERMINED, 0.0)
            )
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(
        when(_has_letter() & lit(bool(model.languages)), tasks.to_utf8_bytes("text"))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _compute_idf(
    labelled: DataFrame, grams: CharNgramHasher, num_docs: int
) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Output:
        doc_freqs = np.zeros(grams.size, np.int64)
        for batch in tasks.slice_batches(batches, _SLICE_BYTES):
            for text in batch["text"].to_pylist():
                doc_freqs[grams.counts(_decode_text(text))[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield {"cell": features, "amount": doc_freqs[features].astype(np.float64)}

    texts = labelled.select(tasks.to_utf8_bytes("text").alias("text"))
    doc_freqs = _sum_sparse_vectors(
        tasks.map_batches(texts, count_doc_freqs, "cell int, amount double"), grams.size
    )
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return (text, label, rank) for up to `limit` texts per language, chosen by lowest hash."""
    label = (array_position(lit(list(distinct_counts)), col("lang")) - 1).cast("int")
    # Downsample to about twice the limit first, so no task has to rank an entire language.
    sample_rate = lit(
        [2 * (limit + 10) / max(num_texts, 1) for num_texts in distinct_counts.values()]
    )[label]
    uniform_draw = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    downsampled = labelled.filter(uniform_draw < sample_rate).select(
        tasks.to_utf8_bytes("text").alias("text"), label.alias("label")
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(uniform_draw))
    return downsampled.distinct().withColumn("rank", rank).filter(col("rank") <= limit)


def _compute_mean_update(
    examples: DataFrame,
    model: LanguageModel,
    ftrl: Ftrl,
    state: np.ndarray,
    num_partitions: int,
    epoch: int,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast((model.idf, state))
    shuffle_key = xxhash64("label", "rank", lit(epoch))
    updates = tasks.map_groups(
        examples.withColumns(
            {"turn": shuffle_key, "share": pmod(shuffle_key, lit(num_partitions))}
        ),
        ["share"],
        partial(_train_partition, grams=model.grams, ftrl=ftrl, start=broadcast_state),
        "cell int, amount double",
    )
    total_update = _sum_sparse_vectors(updates, state.size).reshape(state.shape)
    broadcast_state.unpersist()
    return total_update / num_partitions


def _train_partition(
    examples: pa.Table, grams: CharNgramHasher, ftrl: Ftrl, start: Broadcast
) -> Output:
    idf, initial_state = start.value
    state = initial_state.copy()
    for text, label in tasks.iter_tuples(examples.sort_by("turn"), "text", "label"):
        ftrl.learn(state, grams.tf_idf(_decode_text(text), idf), label)
    state -= initial_state
    updated_indices = np.flatnonzero(state)
    yield {
        "cell": updated_indices,
        "amount": state.ravel()[updated_indices].astype(np.float64),
    }


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' sparse (cell, amount) entries into a dense vector."""
    sums = entries.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["amount"].to_numpy(), size)


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_logits(batches: Batches) -> Output:
        for batch in batches:
            logits = [
                broadcast_model.value.logits(_decode_text(text))
                for text in batch["text"].to_pylist()
            ]
            yield {"logits": logits, "label": batch["label"]}

    scored = tasks.map_batches(
        examples, compute_logits, "logits array<double>, label int"
    ).collect()
    broadcast_model.unpersist()
    return fit_temperature(*map(np.array, zip(*scored))) if scored else 1.0
