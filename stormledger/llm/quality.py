"""A document quality classifier trained with positive-unlabelled (PU) learning.

1. An initial model is trained to separate half of the trusted texts from the corpus. Nearly all of
   its top-scoring texts are positive, so the fraction of the corpus in that bin, divided by the
   fraction of the held-out trusted half, estimates the class prior (best-bin estimation; Garg et
   al., 2021).
2. The classifier minimises the non-negative PU risk of Kiryo et al. (2017): the negative risk is
   estimated on the corpus, minus the prior-weighted contribution of positives, clipped at zero.

Only the trusted texts are sampled. All unlabelled texts are used: tasks run gradient descent on
their own shards, and Spark averages their weights after each round.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.llm.documents import (
    doc_id,
    filter_documents,
    text_digest,
    text_or_empty,
)
from stormledger.llm.tasks import (
    Batches,
    ColumnArrays,
    as_binary,
    as_matrix,
    map_batches,
    map_texts,
)
from stormledger.llm.text_statistics import text_statistics
from stormledger.sources.scratch import materialize

# Maps the logits of the trusted and unlabelled texts to the loss gradient with respect to each.
LossGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MIN_SPREAD = 0.02
_N_THRESHOLDS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality classifier.

    `max_trusted` caps the sample of trusted texts, which is sent to every task. The effective
    weight decay is `weight_decay + shrinkage / n_trusted`, which keeps the model from overfitting
    a small trusted sample and rejecting other good texts.
    """

    max_trusted: int = 10_000
    shard_rows: int = 8192
    n_rounds: int = 2
    n_steps: int = 200
    step_size: float = 0.1
    weight_decay: float = 1e-4
    shrinkage: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each statistic's deviation above or below that of trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float | None = None

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        deviations = np.tanh((statistics - self.centre) / (4 * self.spread))
        above = np.maximum(deviations, 0)
        below = np.maximum(-deviations, 0)
        return np.column_stack([np.ones(len(statistics)), above**2, below**2])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1, where 0.5 or higher classifies a text as good."""
        return _sigmoid(self.inputs(statistics) @ self.weights)

    def with_scores(self, features_df: DataFrame) -> DataFrame:
        """Replace the `statistics` column with a `score` column."""
        passthrough_schema = features_df.drop("statistics").schema

        def score_batches(batches: Batches) -> Iterator[ColumnArrays]:
            for batch in batches:
                scores = self.score(as_matrix(batch["statistics"], np.float32))
                yield [*batch.select(passthrough_schema.names).columns, scores]

        return map_batches(
            features_df,
            score_batches,
            StructType(list(passthrough_schema)).add("score", "double"),
        )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    learn_from: Column | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train with the `doc_id` values in `trusted_ids` as positives, then score every row.

    Returns `doc_id`, `digest`, `score` and `kept` (a score of 0.5 or more). `learn_from` filters
    the training rows. A score depends only on the text, including for null and empty texts.

    Training texts are deduplicated by their statistics, so duplicates cannot bias the model. A null
    id is never trusted. With fewer than two trusted texts, no model is fitted and all scores are 0.5.
    """
    texts = docs.select(
        doc_id(),
        text_digest().alias("digest"),
        (F.lit(True) if learn_from is None else learn_from).alias("teaches"),
        text_or_empty().alias("text"),
    )
    features_df = materialize(extract_text_features(texts))
    train_df = features_df.where("teaches")
    trusted_df = train_df.join(
        trusted_ids.select(doc_id()).distinct(), "doc_id", "semi"
    )
    model = fit_quality_model(trusted_df, train_df, config)
    scored_df = (
        model.with_scores(features_df)
        if model
        else features_df.withColumn("score", F.lit(0.5))
    )
    return scored_df.selectExpr("doc_id", "digest", "score", "score >= 0.5 AS kept")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, learn_from: Column | None = None
) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality`, with duplicates removed."""
    return filter_documents(docs, score_quality(docs, trusted_ids, learn_from))


def extract_text_features(texts: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with its binary-packed `statistics`."""
    return map_texts(
        texts, lambda batch: [as_binary(text_statistics(batch))], "statistics binary"
    )


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel | None:
    """Fit a model on the `statistics` column of both DataFrames.

    Returns None if there are fewer than two trusted texts or no unlabelled texts.
    """
    sample = _sample_trusted(
        trusted.select("statistics").distinct(), config.max_trusted
    )
    n_shards = math.ceil(unlabelled.count() / config.shard_rows)
    if len(sample) < 2 or n_shards == 0:
        return None
    positives = as_matrix(sample, np.float32).astype(np.float64)
    shards = materialize(
        unlabelled.select("statistics")
        .distinct()
        .groupBy(F.pmod(F.xxhash64("statistics"), n_shards).alias("shard"))
        .agg(F.sort_array(F.collect_list("statistics")).alias("texts"))
    )
    initial_model = QualityModel(
        centre=np.median(positives, axis=0),
        spread=np.maximum(positives.std(axis=0), _MIN_SPREAD),
        weights=np.zeros(1 + 2 * positives.shape[1]),
    )
    base_model = _run_gradient_descent(
        initial_model, positives[::2], shards, _balanced_logistic_gradients, config
    )
    prior = _estimate_prior(base_model, positives[1::2], shards)
    model = _run_gradient_descent(
        base_model, positives, shards, partial(non_negative_slopes, prior), config
    )
    return replace(model, prior=prior)


def non_negative_slopes(
    prior: float, trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the logit gradients of the non-negative PU risk under the sigmoid loss.

    The estimated risk on negatives only drops below zero through overfitting, so it is not
    minimised any further.
    """
    trusted_probs = _sigmoid(trusted)
    unlabelled_probs = _sigmoid(unlabelled)
    trusted_grad = prior * trusted_probs * (1 - trusted_probs) / len(trusted_probs)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
    if unlabelled_probs.mean() - prior * trusted_probs.mean() < 0:
        return -trusted_grad, np.zeros_like(unlabelled)
    return -2 * trusted_grad, unlabelled_grad


def _balanced_logistic_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the logit gradients of a class-balanced logistic loss, trusted versus unlabelled."""
    return (_sigmoid(trusted) - 1) / len(trusted), _sigmoid(unlabelled) / len(
        unlabelled
    )


def _sample_trusted(trusted: DataFrame, limit: int) -> pa.Array:
    """Sample up to `limit` values by hash, filtering first so each task sends only its share."""
    unit_hash = F.pmod(F.xxhash64("statistics"), 1 << 40) / 2.0**40
    sample_df = (
        trusted.where(unit_hash * trusted.count() < limit)
        .orderBy(unit_hash, "statistics")
        .limit(limit)
    )
    return pa.array([row.statistics for row in sample_df.collect()], pa.binary())


def _run_gradient_descent(
    model: QualityModel,
    positives: np.ndarray,
    shards: DataFrame,
    loss_gradient: LossGradient,
    config: TrainingConfig,
) -> QualityModel:
    def fit_shards(
        initial_model: QualityModel, batches: Batches
    ) -> Iterator[ColumnArrays]:
        trusted = initial_model.inputs(positives)
        for shard in (texts.values for batch in batches for texts in batch["texts"]):
            unlabelled = initial_model.inputs(as_matrix(shard, np.float32))
            weights = _run_adam(
                initial_model.weights, trusted, unlabelled, loss_gradient, config
            )
            yield [np.arange(len(weights)), weights]

    for _ in range(config.n_rounds):
        shard_weights = map_batches(
            shards, partial(fit_shards, model), "place int, weight double"
        )
        # Decimal sums do not depend on shard order, which keeps the result deterministic.
        means = shard_weights.groupBy("place").agg(
            F.expr("double(avg(cast(weight AS decimal(20, 12))))")
        )
        model = replace(
            model, weights=np.array([mean for _, mean in sorted(means.collect())])
        )
    return model


def _run_adam(
    weights: np.ndarray,
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    loss_gradient: LossGradient,
    config: TrainingConfig,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero.

    The bias (the first weight) is excluded from weight decay.
    """
    decay = config.weight_decay + config.shrinkage / len(trusted)
    moment1 = moment2 = np.zeros_like(weights)
    for step in range(1, config.n_steps + 1):
        trusted_grad, unlabelled_grad = loss_gradient(
            trusted @ weights, unlabelled @ weights
        )
        gradient = trusted_grad @ trusted + unlabelled_grad @ unlabelled
        gradient[1:] += decay * weights[1:]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        weights = weights - config.step_size * (1 - step / config.n_steps) * direction
    return weights


def _estimate_prior(
    model: QualityModel, positives: np.ndarray, shards: DataFrame
) -> float:
    """Estimate the positive class prior with best-bin estimation.

    Divides the fraction of the corpus scoring at or above a threshold by the same fraction of the
    positives, using the threshold that minimises the ratio's upper confidence bound.
    """
    scores = model.score(positives)
    thresholds = np.quantile(
        scores, np.arange(_N_THRESHOLDS) / _N_THRESHOLDS, method="lower"
    )

    def count_above_thresholds(batches: Batches) -> Iterator[ColumnArrays]:
        for shard in (texts.values for batch in batches for texts in batch["texts"]):
            is_above = model.score(as_matrix(shard, np.float32))[:, None] >= thresholds
            yield [
                np.arange(_N_THRESHOLDS),
                is_above.sum(axis=0),
                [len(shard)] * _N_THRESHOLDS,
            ]

    counts = map_batches(
        shards, count_above_thresholds, "place int, n_above long, n long"
    )
    fractions = counts.groupBy("place").agg(F.sum("n_above") / F.sum("n"))
    corpus_fractions = np.array(
        [fraction for _, fraction in sorted(fractions.collect())]
    )
    positive_fractions = (scores[:, None] >= thresholds).mean(axis=0)
    # The 95% Dvoretzky-Kiefer-Wolfowitz bound on the sampling error of those fractions.
    error_bound = math.sqrt(math.log(2 / 0.05) / (2 * len(scores)))
    best_bin = np.argmin((corpus_fractions + error_bound) / positive_fractions)
    return float(min(corpus_fractions[best_bin] / positive_fractions[best_bin], 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
