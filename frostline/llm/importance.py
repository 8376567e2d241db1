"""Select documents that resemble a target distribution, using importance resampling.

Two generative models, each a bag of hashed unigrams and bigrams, are fitted: one on the target texts and
one on the whole corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights. See Xie et al. (2023), "Data Selection for Language Models via Importance
Resampling".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.llm import prefix_sums
from frostline.llm.batches import lengths_to_offsets, slice_by_bytes
from frostline.llm.corpus import DOC_KEY, Corpus
from frostline.llm.hashing import GOLDEN_GAMMA, WORD_PUNCT_BYTE_CLASSES, hash_tokens

# Each model has 2 ** FEATURE_BITS hash buckets.
FEATURE_BITS = 16

# At most this many labelled documents are used, sampled by id hash. A fraction of them is held out to tune k.
MAX_LABELS = 100_000
HOLDOUT_FRACTION = 0.25

# Cost of dropping a good document relative to keeping a bad one, used when tuning k.
FALSE_NEGATIVE_COST = 4

# Log weights of longer documents are normalised to this many tokens, so length alone does not drive selection.
PASSAGE_TOKENS = 128

# Pseudocount added to each feature to smooth the target model towards the corpus model.
_SMOOTHING = 4.0

_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class ResamplingTarget:
    """The target distribution, given as ``examples`` with a ``text`` column, and how many documents to sample.

    ``amount`` is either a fraction of the documents or a small holdout table of ``doc_id`` and boolean ``good``,
    disjoint from the examples. Given a table, the sample size is chosen to minimise misclassification cost on it.
    """

    examples: DataFrame
    amount: float | DataFrame


def target_from_labels(
    documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ResamplingTarget:
    """Build a target from documents whose ``quality`` label is 1, holding out some labels to tune the sample size.

    Null labels and labels for unknown documents are ignored. Multiple labels for one id are resolved by
    majority vote, with ties counted as negative. With no positive examples, the target selects every document.
    """
    majority_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.avg("quality") > 0.5).alias("good"))
    )
    majority_labels = (
        majority_labels.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    majority_labels = storage.materialize(majority_labels, "labels")
    is_holdout = F.hash("doc_id") / 2**32 + 0.5 < HOLDOUT_FRACTION
    example_ids = majority_labels.filter(F.col("good") & ~is_holdout).select("doc_id")
    examples = documents.join(F.broadcast(example_ids), "doc_id", "left_semi")
    return ResamplingTarget(
        examples, 1.0 if example_ids.isEmpty() else majority_labels.filter(is_holdout)
    )


def resample(
    documents: DataFrame, target: ResamplingTarget, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, log_weight, rank, kept`` for every row of ``documents``.

    ``rank`` is the sampling order, and the top k documents are marked ``kept``. The noise is a hash of ``seed``
    and the document key, so results are deterministic. A document with a null text or no tokens has a null
    weight and ranks last. Null and duplicate ids are handled as described in
    :class:`~frostline.llm.corpus.Corpus`: duplicate rows of a document are sampled together.
    """
    corpus = Corpus(documents)
    return corpus.rows_with(_sample_documents(corpus, target, seed), "doc_id").select(
        "row.doc_id", "log_weight", "rank", "kept"
    )


def filter_resampled(
    documents: DataFrame, target: ResamplingTarget, seed: int = 0
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`resample` marks as ``kept``."""
    corpus = Corpus(documents)
    return corpus.rows_with(
        _sample_documents(corpus, target, seed).filter("kept"), how="left_semi"
    ).select("row.*")


def _sample_documents(corpus: Corpus, target: ResamplingTarget, seed: int) -> DataFrame:
    spark = corpus.texts.sparkSession
    target_counts = _count_features(target.examples)
    corpus_counts = _count_features(corpus.texts)
    expected_counts = corpus_counts * (
        target_counts.sum() / max(corpus_counts.sum(), 1)
    )
    log_ratios = spark.sparkContext.broadcast(
        np.log((target_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))
    )

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _CHUNK_BYTES):
                unigrams, bigrams, offsets = _extract_features(batch["text"][row_slice])
                token_scores = log_ratios.value[unigrams] + log_ratios.value[bigrams]
                n_tokens = np.diff(offsets)
                doc_scores = np.zeros(len(n_tokens))
                doc_scores[n_tokens > 0] = np.add.reduceat(
                    token_scores, offsets[:-1][n_tokens > 0]
                )
                log_weights = pa.array(
                    doc_scores * PASSAGE_TOKENS / np.maximum(n_tokens, PASSAGE_TOKENS),
                    mask=n_tokens == 0,
                )
                yield batch[row_slice].select(DOC_KEY).append_column(
                    "log_weight", log_weights
                )

    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, id, twin), 12) + 0.5D) / {2**52}"
    )
    with storage.ScratchSpace(spark, "importance") as scratch:
        weighted_df = corpus.texts.mapInArrow(
            compute_log_weights, "id long, twin long, log_weight double"
        )
        scored_df = scratch.store(
            weighted_df.selectExpr(
                "*", f"log_weight - ln(-ln({uniform_expr})) AS perturbed"
            )
        )
        if isinstance(target.amount, DataFrame):
            k = _select_best_k(scored_df, target.amount)
        else:
            k = math.ceil(round(target.amount * corpus.n_documents, 6))
        ranked_df = prefix_sums.with_rank(
            scored_df, [F.desc_nulls_last("perturbed"), *DOC_KEY], scratch
        )
        return storage.materialize(
            ranked_df.withColumn("kept", F.col("rank") <= k).drop("perturbed"),
            "resampled",
        )


def _select_best_k(scored_df: DataFrame, holdout_labels: DataFrame) -> int:
    """Count the documents above the lowest-cost threshold on ``holdout_labels``, set midway between adjacent scores."""
    labelled_scores = (
        scored_df.filter("perturbed IS NOT NULL")
        .groupBy("id")
        .agg(F.max("perturbed").alias("perturbed"))
    )
    labelled_scores = (
        labelled_scores.join(holdout_labels.selectExpr("doc_id AS id", "good"), "id")
        .toArrow()
        .sort_by("perturbed")
    )
    scores = np.concatenate([[-math.inf], labelled_scores["perturbed"]])
    is_positive = labelled_scores["good"].to_numpy()
    n_rejected = np.argmin(
        lengths_to_offsets(np.where(is_positive, FALSE_NEGATIVE_COST, -1))
    )
    return scored_df.filter(
        F.col("perturbed") > float(scores[n_rejected : n_rejected + 2].mean())
    ).count()


def _count_features(texts: DataFrame) -> np.ndarray:
    """Count the features of all ``texts``. Pre-aggregation bounds each task's shuffle output regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _CHUNK_BYTES):
                for features in _extract_features(batch["text"][row_slice])[:2]:
                    counts += np.bincount(features, minlength=len(counts))
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.selectExpr("coalesce(text, '') AS text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), 1 << FEATURE_BITS
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unigram and bigram features ending at each token, and the offset of each text.

    Tokens are case-sensitive words and runs of punctuation. A token that ends an immediately repeated bigram
    is replaced with a sentinel, so repetition maps to the same feature regardless of the words involved.
    """
    tokens, offsets = hash_tokens(texts, WORD_PUNCT_BYTE_CLASSES)
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    is_repeat = tokens == np.roll(tokens, 2)
    tokens[is_repeat & np.roll(is_repeat, 1) & (positions >= 3)] = GOLDEN_GAMMA
    bigrams = (
        np.where(positions > 0, np.roll(tokens, 1), 0) * GOLDEN_GAMMA + tokens
    ) * GOLDEN_GAMMA
    return (
        (tokens >> 64 - FEATURE_BITS).view(np.int64),
        (bigrams >> 64 - FEATURE_BITS).view(np.int64),
        offsets,
    )
