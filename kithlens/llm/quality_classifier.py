"""A quality classifier: a two-layer network on pooled word vectors, with temperature-calibrated probabilities."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from kithlens.llm.corpus import labelled_sample
from kithlens.llm.training import Adam, sigmoid
from kithlens.llm.word_vectors import WordVectors, learn_word_vectors
from kithlens.llm.words import make_text_udf

# Fraction of examples held out from training and used to fit the temperature.
CALIBRATION_FRACTION = 0.2


class Network(NamedTuple):
    """Feed-forward network with one ReLU hidden layer and a linear output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def activations(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for each row of `features`."""
        return np.maximum(features @ self.hidden_weights + self.hidden_biases, 0)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the output logit for each row of `features`."""
        return self.activations(features) @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier: word vectors, the network trained on them, and the temperature that scales its logits."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality. Null or empty text is scored as a zero vector."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.network.log_odds(self.vectors.pool(texts)) / self.temperature
                )
            )

        return make_text_udf(score_batch, "double")(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    hidden_units: int = 64,
    max_examples: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all `documents`, and the network on those listed in `labels` (doc_id, label).

    Label 1 is good and 0 is bad. `max_examples` caps the random sample of labelled documents, whose
    pooled vectors are collected to the driver. Null and duplicate ids and labels are handled as in
    `labelled_sample`, and other columns are ignored. With no labelled documents, every text scores 0.5.
    """
    vectors = learn_word_vectors(documents, seed=seed)
    sample = labelled_sample(documents, labels, max_examples, seed)
    examples = sample.select(
        "doc_id", "label", vectors.pooled("text").alias("features")
    ).toArrow()
    rng = np.random.default_rng(seed)
    examples = examples.sort_by("doc_id").take(rng.permutation(len(examples)))
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, 2 * vectors.table.shape[1])
    )
    targets = examples["label"].to_numpy()
    n_holdout = int(CALIBRATION_FRACTION * len(examples))
    network = train_network(
        features[n_holdout:], targets[n_holdout:], hidden_units, rng
    )
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.log_odds(features[:n_holdout]), targets[:n_holdout]),
    )


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
    steps: int = 3000,
    batch_size: int = 128,
    weight_decay: float = 1e-3,
) -> Network:
    """Minimise the log loss on standardised features, and fold the standardisation into the first layer."""
    n_features = features.shape[1]
    initial_weights = rng.normal(0, np.sqrt(1 / n_features), (n_features, hidden_units))
    network = Network(
        initial_weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)
    )
    if not len(labels):
        return network
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    optimizer = Adam(network)
    for step in range(steps):
        batch = rng.integers(len(labels), size=batch_size)
        inputs = (features[batch] - mean) / std
        hidden = network.activations(inputs)
        output_grad = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch]
        ) / batch_size
        hidden_grad = np.outer(output_grad, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad + weight_decay * network.hidden_weights,
            hidden_grad.sum(axis=0),
            output_grad @ hidden + weight_decay * network.output_weights,
            output_grad.sum(keepdims=True),
        ]
        optimizer.step(gradients, rate=0.005 * (1 - step / steps))
    weights = network.hidden_weights / std[:, None]
    return network._replace(
        hidden_weights=weights, hidden_biases=network.hidden_biases - mean @ weights
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled `logits`, or 1 if there are no examples.

    Labels are Laplace-smoothed so that perfectly separable data does not produce probabilities of 0 or 1.
    """
    if not len(labels):
        return 1.0
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 20, 301), key=log_loss))
