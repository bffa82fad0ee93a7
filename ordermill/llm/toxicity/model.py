"""Train the toxicity model on labelled documents and apply it to a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from ordermill.llm.batches import (
    to_list_array,
    map_batches,
    map_slices,
    make_text_udf,
    text_or_empty,
    select_id_and_text,
)
from ordermill.llm.toxicity.crf import Marginals, Tagger, fit_tagger
from ordermill.llm.toxicity.word_labels import is_original, label_words
from ordermill.llm.words import Words, split_alphanumeric
from ordermill.storage.scratch import ScratchSpace

SPANS_TYPE = "array<struct<start:int,end:int>>"
THRESHOLD = 0.5
_MIN_MARGINAL = 0.05
# Prior that the calibration weights shrink towards, in the column order of
# _compute_document_features (intercept first).
_PRIOR_WEIGHTS = np.array([-4.0, 2.0, 2.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and logistic regression weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity score and toxic spans of each text."""
        words = split_alphanumeric(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(
            _compute_document_features(words, marginals) @ self.calibration
        )
        return scores, _extract_spans(words, marginals.toxic >= THRESHOLD)


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes_per_class: int = 3 << 20,
) -> ToxicityModel:
    """Train on ``labels`` with columns ``doc_id``, ``toxic`` (0 or 1) and optional ``toxic_spans``.

    The score is calibrated on a hash-based sample of at most ``max_documents`` labelled documents.
    The tagger is trained on a subset with at most ``max_bytes_per_class`` each of toxic and clean
    text. Examples are deduplicated. Null labels and labels for unknown documents are ignored.
    Without toxic examples, the model classifies everything as clean.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        sample = scratch.keep(
            _sample_labelled_documents(
                select_id_and_text(documents), labels, max_documents
            )
        )
        tagger = _train_tagger(
            scratch.keep(_limit_sample_bytes(sample, max_bytes_per_class))
        )

        def extract_features(batch: pa.RecordBatch) -> list:
            words = split_alphanumeric(batch["text"])
            return [
                batch["lot"],
                batch["toxic"],
                list(_compute_document_features(words, tagger.marginals(words))),
            ]

        features_df = map_slices(
            sample, extract_features, "lot long, toxic boolean, evidence array<double>"
        )
        return ToxicityModel(
            tagger, _fit_calibration_weights(features_df.toArrow().sort_by("lot"))
        )


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each input row.

    Spans are zero-based, half-open ranges of code points. Each text is tagged as a single sequence,
    regardless of length. Null and empty texts get no spans and the intercept-only score. Duplicate
    rows and rows with null ids are scored normally, and other columns are ignored.
    """
    return map_slices(
        select_id_and_text(documents),
        lambda batch: [batch["doc_id"], *model.assess(batch["text"])],
        f"doc_id long, score double, spans {SPANS_TYPE}",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    score_udf = make_text_udf(
        documents.sparkSession, lambda texts: pa.array(model.assess(texts)[0]), "double"
    )
    return documents.where(score_udf(text_or_empty()) < threshold)


def _sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labels before joining them to the texts, so only the sampled texts are shuffled."""
    has_spans = dict(labels.dtypes).get("toxic_spans", "").startswith("array<struct")
    spans = (
        (col("toxic_spans") if has_spans else lit(None)).cast(SPANS_TYPE).alias("spans")
    )
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"), spans)
        .dropna(subset="toxic")
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_documents)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    return examples.withColumn("lot", xxhash64("text", "toxic", "spans"))


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    sizes = sample.select("lot", "toxic", octet_length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    candidates = sizes.where(col("size") <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    selected_keys = candidates.where(col("so_far") <= max_bytes).select("lot")
    return sample.join(broadcast(selected_keys), "lot")


def _train_tagger(examples: DataFrame) -> Tagger:
    """Train the tagger in a single task and collect only its weights to the driver.

    The examples total only a few megabytes, so they fit in one partition.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if all_batches := list(batches):
            tagger = _fit_examples(pa.Table.from_batches(all_batches).sort_by("lot"))
            yield [[tagger.weights.tobytes()], [tagger.bias], [tagger.transition]]

    schema = "weights binary, bias double, transition double"
    model_rows = map_batches(examples.coalesce(1), train, schema).collect()
    if not model_rows:
        return Tagger.untrained()
    [(weights, bias, transition)] = model_rows
    return Tagger(np.frombuffer(weights, np.float32), bias, transition)


def _fit_examples(examples: pa.Table) -> Tagger:
    examples = examples.filter(
        is_original(split_alphanumeric(examples["text"].combine_chunks()))
    )
    words = split_alphanumeric(examples["text"].combine_chunks())
    is_toxic = examples["toxic"].to_numpy()
    spans = examples["spans"].combine_chunks()
    return fit_tagger(words, label_words(words, is_toxic, spans))


def _compute_document_features(words: Words, marginals: Marginals) -> np.ndarray:
    """Return per-text features: intercept, soft flags for any and multiple toxic words, density.

    Small marginals are ignored; otherwise they would accumulate until any sufficiently long text
    is classified as toxic.
    """
    expected_counts = words.sum_per_text(
        marginals.toxic * (marginals.toxic >= _MIN_MARGINAL)
    )
    any_toxic, multiple_toxic = (
        1 - np.exp(-expected_counts / scale) for scale in (1, 4)
    )
    density = np.log1p(100 * expected_counts / (words.counts + 20))
    return np.column_stack(
        [np.ones(len(expected_counts)), any_toxic, multiple_toxic, density]
    )


def _fit_calibration_weights(
    examples: pa.Table, l2_penalty: float = 0.5, num_iterations: int = 500
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton steps with an upper bound on the Hessian."""
    features = (
        examples["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_WEIGHTS))
    )
    labels = examples["toxic"].to_numpy()
    ridge = l2_penalty * np.eye(len(_PRIOR_WEIGHTS))
    weights = _PRIOR_WEIGHTS
    for _ in range(num_iterations):
        margin = np.maximum(np.abs(features @ weights), 1e-6)
        hessian_bound = (
            features.T * (np.tanh(margin / 2) / (2 * margin))
        ) @ features + ridge
        gradient = features.T @ (_sigmoid(features @ weights) - labels) + ridge @ (
            weights - _PRIOR_WEIGHTS
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_spans(words: Words, is_toxic: np.ndarray) -> pa.ListArray:
    continues_span = (
        is_toxic & np.roll(is_toxic, 1) & (np.diff(words.owners, prepend=-1) == 0)
    )
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        words.character_spans(first_words, last_words), ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(first_words, words.offsets))
