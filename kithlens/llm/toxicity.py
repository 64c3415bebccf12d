"""A toxicity classifier with a counterfactual fairness penalty to reduce identity bias.

Abuse often names its target, so a naive classifier learns that identity terms themselves are toxic
and flags neutral mentions. This model is a sparse logistic regression on binary bag-of-words features,
trained with counterfactual logit pairing: every labelled sentence with an identity term is
rewritten with other terms in its place, and the squared logit difference is added to the loss.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.corpus import labelled_sample
from kithlens.llm.training import Adam, sigmoid
from kithlens.llm.words import Words, as_lists, list_lengths, make_text_udf
from kithlens.operators.ordering import top_k
from kithlens.storage.scratch import ScratchTable

# Neutral identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS: Mapping[str, Sequence[str]] = {
    "faith": "atheist buddhist catholic christian hindu jewish muslim sikh".split(),
    "believers": "atheists buddhists catholics christians hindus jews muslims sikhs".split(),
    "origin": "african american arab asian black chinese european hispanic indian latino mexican white".split(),
    "peoples": "africans americans arabs asians europeans immigrants indians latinos mexicans refugees".split(),
    "orientation": "bisexual gay heterosexual homosexual lesbian queer straight".split(),
    "gender": "female male nonbinary trans transgender".split(),
    "person": "boy girl man woman".split(),
    "people": "boys girls men women".split(),
    "age and ability": "autistic blind deaf disabled elderly young".split(),
}

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"


class _Sparse(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, indices: pa.ChunkedArray, num_columns: int) -> "_Sparse":
        rows = np.repeat(np.arange(len(indices)), list_lengths(indices))
        return cls(
            rows,
            pc.list_flatten(indices).to_numpy().astype(np.int64),
            (len(indices), num_columns),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression whose logit is `bias` plus the weight of each distinct term in a text."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored on the bias alone."""
        vocabulary = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values(), 0.0])
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            terms = _extract_terms(texts)
            term_weights = weights[
                pc.index_in(terms.vocabulary, vocabulary).fill_null(-1).to_numpy()
            ][terms.codes]
            return pa.array(
                sigmoid(bias + np.bincount(terms.owners, term_weights, len(texts)))
            )

        return make_text_udf(score_batch, "double")(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 2.0,
    max_terms: int = 4096,
    max_examples: int = 20_000,
    max_example_bytes: int = 64 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full texts of `documents`, using `labels` (doc_id, label) with 1 for toxic and 0 for clean.

    `max_examples` and `max_example_bytes` limit the random training sample, and therefore memory use.
    The vocabulary consists of the identity terms and the `max_terms` terms most strongly associated
    with toxicity in the sample. `pairing` is the weight of the counterfactual penalty (0 disables it).
    `sparsity` is the weight of the L1 penalty, which is scaled down for statistically significant terms.

    Null and duplicate ids and labels are handled as in `labelled_sample`, and other columns are ignored.
    If there are no labelled documents, every text scores 0.5.
    """
    table = ScratchTable(documents.sparkSession)
    label = F.col("label")
    sample = labelled_sample(documents, labels, max_examples, seed, max_example_bytes)
    sample = table.store(
        sample, toxic=F.count_if(label == 1), clean=F.count_if(label == 0)
    )
    identity_l1_factors = {
        term: 1.0 for terms in identity_terms.values() for term in terms
    }
    l1_factors = identity_l1_factors | _select_significant_terms(
        sample, max_terms, **table.metrics
    )
    vocabulary = list(l1_factors)
    features = sample.select(
        "doc_id", "label", _term_indices("text", vocabulary).alias("terms")
    )
    examples = features.toArrow().sort_by("doc_id")
    pairs = _counterfactual_pairs(sample, identity_terms, vocabulary).toArrow()
    table.discard()
    weights, bias = _train(
        examples, pairs, pairing, sparsity * np.array(list(l1_factors.values()))
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(vocabulary, weights.tolist()) if weight},
        bias,
    )


def counterfactuals(
    sentence: str, identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return lowercase variants with identity terms rotated through their category, plus one with them removed."""
    tokens = re.split(r"([\W_]+)", sentence.lower())
    groups = {
        token: terms
        for terms in identity_terms.values()
        for token in set(tokens).intersection(terms)
    }
    swaps = [
        {
            term: terms[(terms.index(term) + shift) % len(terms)]
            for term, terms in groups.items()
        }
        for shift in range(1, max(map(len, groups.values()), default=0))
    ]
    return [
        "".join(swap.get(token, token) for token in tokens)
        for swap in [*swaps, dict.fromkeys(groups, "")]
        if swap
    ]


def _extract_terms(texts: pa.Array) -> Words:
    """Extract the distinct, lowercased alphanumeric terms from each text."""
    words = Words.of(texts)
    return words.rewritten(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN, " "
        )
    ).distinct()


def _term_indices(text_column: str, vocabulary: Sequence[str]) -> Column:
    """Return the sorted `vocabulary` indices of each text's terms."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def index_terms(texts: pa.Array) -> pa.Array:
        terms = _extract_terms(texts)
        return as_lists(
            pc.index_in(terms.vocabulary, vocabulary_array).take(terms.codes),
            terms.bounds,
        )

    return F.sort_array(
        F.array_compact(make_text_udf(index_terms, "array<int>")(text_column))
    )


def _select_significant_terms(
    sample: DataFrame, limit: int, toxic: int, clean: int
) -> dict[str, float]:
    """Return the terms most significantly associated with toxicity, each with an approximate adjusted p-value."""

    def extract_term_lists(texts: pa.Array) -> pa.Array:
        terms = _extract_terms(texts)
        return as_lists(terms.vocabulary.take(terms.codes), terms.bounds)

    doc_terms = sample.select(
        "label",
        F.explode(make_text_udf(extract_term_lists, "array<string>")("text")).alias(
            "term"
        ),
    )
    counts = doc_terms.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    num_docs = F.col("texts")
    num_toxic = F.col("toxic")
    base_rate = (toxic + 1) / (toxic + clean + 2)
    # Log-likelihood ratio of the term's toxicity rate against the base rate of the whole sample.
    llr = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (num_docs * expected_rate))
        for observed, expected_rate in (
            (num_toxic, base_rate),
            (num_docs - num_toxic, 1 - base_rate),
        )
    )
    scored = counts.filter((num_toxic > 1) & (num_toxic > num_docs * base_rate)).select(
        "term", llr.alias("evidence")
    )
    top_terms = top_k(scored, "evidence", limit, tiebreak="term").collect()
    return {
        row.term: min(1.0, len(top_terms) * math.exp(-row.evidence))
        for row in top_terms
    }


def _counterfactual_pairs(
    sample: DataFrame,
    identity_terms: Mapping[str, Sequence[str]],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Return (lost, gained, count): the term indices removed and added by identity swaps, and their frequency."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sentence in batch["sentence"].to_pylist():
                if variants := counterfactuals(sentence, identity_terms):
                    yield pa.record_batch(
                        {
                            "sentence": [sentence.lower()] * len(variants),
                            "swapped": variants,
                        }
                    )

    identities = F.lit(
        [term for terms in identity_terms.values() for term in terms]
    ).cast("array<string>")
    sentences = sample.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
    mentions = sentences.filter(
        F.arrays_overlap(
            F.split(F.lower("sentence"), _TERM_SEPARATOR_PATTERN), identities
        )
    )
    original = _term_indices("sentence", vocabulary)
    swapped = _term_indices("swapped", vocabulary)
    changes = mentions.mapInArrow(
        generate_pairs, "sentence string, swapped string"
    ).select(
        F.array_except(original, swapped).alias("lost"),
        F.array_except(swapped, original).alias("gained"),
    )
    return changes.groupBy("lost", "gained").count()


def _train(
    examples: pa.Table,
    pairs: pa.Table,
    pairing: float,
    sparsity: np.ndarray,
    num_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus the counterfactual and L1 penalties by projected gradient descent.

    Weights are constrained to be non-negative, so adding benign words cannot lower an abusive text's score.
    """
    num_features = len(sparsity)
    features = _Sparse.of(examples["terms"], num_features)
    labels = examples["label"].to_numpy()
    lost = _Sparse.of(pairs["lost"], num_features)
    gained = _Sparse.of(pairs["gained"], num_features)
    counts = pairs["count"].to_numpy()
    pair_weights = 2 * pairing * len(labels) * counts / max(counts.sum(), 1)
    weights = np.zeros(num_features)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    optimizer = Adam([weights, bias], forgetting=0.1)
    for step in range(num_steps):
        errors = sigmoid(features.times(weights) + bias) - labels
        pair_grad = pair_weights * (lost.times(weights) - gained.times(weights))
        grad = (
            features.transposed_times(errors)
            + lost.transposed_times(pair_grad)
            - gained.transposed_times(pair_grad)
        )
        optimizer.step(
            [grad + sparsity, errors.sum(keepdims=True)],
            rate=0.2 * (1 - step / num_steps),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
