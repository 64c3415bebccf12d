"""Quality filtering by weak supervision, using heuristic rules with weights learned from the corpus.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
estimates each rule's accuracy from the agreement between rules, without ground-truth labels. Documents
are filtered on the posterior probability of being good, so a single negative vote from an unreliable
rule does not drop a document.

Null or empty text has no words and fails the base check. Each row is evaluated on its full text, so
null ids and duplicate rows are treated like any other row. The threshold is inclusive. Empty input
produces an empty result. Other columns are ignored.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.signals import SIGNALS, text_signals
from kithlens.llm.training import sigmoid
from kithlens.storage.scratch import materialize

# A rule maps the signals struct to 1 (good), -1 (bad) or 0 (abstain).
Rule = Callable[[Column], Column]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Fitting collects one row per vote combination to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior pseudo-count per class, and each rule's prior rates of correct and incorrect votes. The prior
# breaks the symmetry between the good and bad classes and stabilises the estimates on a small corpus.
PRIOR_DOCUMENTS = 10
PRIOR_ACCURACY = 0.4
PRIOR_ERROR = 0.05


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return -1 where `bad` is true, otherwise 1 where `good` is true, otherwise 0 (abstain)."""
    return F.when(F.lit(bad), -1).when(F.lit(good), 1).otherwise(0)


def _per_word(signals: Column, name: str) -> Column:
    return F.try_divide(signals[name], signals["n_words"])


RULES: Mapping[str, Rule] = {
    "symbols": lambda s: vote(bad=_per_word(s, "n_symbols") > 0.1),
    "letterless_words": lambda s: vote(bad=_per_word(s, "n_letterless_words") > 0.25),
    "capitals": lambda s: vote(bad=_per_word(s, "n_capital_words") > 0.4),
    "word_length": lambda s: vote(bad=~_per_word(s, "word_chars").between(3, 10)),
    "stutter": lambda s: vote(bad=_per_word(s, "n_stutters") > 0.2),
    "repeated_passages": lambda s: vote(bad=_per_word(s, "n_repeat_words") > 0.2),
    "repeated_lines": lambda s: vote(bad=s["n_dup_lines"] > 0.3 * s["n_lines"]),
    "vocabulary": lambda s: vote(
        good=s["n_distinct_words"] > s["n_words"] ** 0.88,
        bad=s["n_distinct_words"] < s["n_words"] ** 0.65,
    ),
    "function_words": lambda s: vote(
        good=_per_word(s, "n_function_words").between(0.1, 0.7),
        bad=_per_word(s, "n_function_words") < 0.02,
    ),
    "plain_words": lambda s: vote(
        good=_per_word(s, "n_plain_words") > 0.85,
        bad=_per_word(s, "n_plain_words") < 0.6,
    ),
    "sentences": lambda s: vote(
        good=_per_word(s, "n_sentence_ends").between(0.02, 0.3),
        bad=_per_word(s, "n_sentence_ends") > 0.6,
    ),
}


class LabelModel(NamedTuple):
    """The estimated fraction of good documents and each rule's class-conditional vote rates.

    `accuracies` and `errors` have one column per rule. Row 0 holds the rate of positive votes on good
    documents (`accuracies`) and on bad documents (`errors`). Row 1 is the equivalent for negative votes.
    """

    good_share: float
    accuracies: np.ndarray
    errors: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The log-likelihood ratio of each vote, clipped at 0 so that a vote never supports the opposite class."""
        return np.maximum(np.log(self.accuracies / self.errors), 0)

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good given its `votes`. Abstentions are ignored."""
        logit = F.lit(_log_odds(self.good_share))
        for rule_vote, (good_weight, bad_weight) in zip(
            votes, self.weights.T.tolist(), strict=True
        ):
            logit += (
                F.when(rule_vote > 0, good_weight)
                .when(rule_vote < 0, -bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def fit_label_model(
    df: DataFrame,
    votes: Sequence[Column],
    tolerance: float = 1e-9,
    max_iter: int = 1000,
) -> LabelModel:
    """Fit the model to the votes on all rows of `df`, aggregated in Spark to one count per vote combination."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    names = [f"vote{i}" for i in range(len(votes))]
    patterns = df.select(*votes).toDF(*names).groupBy(names).count().toArrow()
    patterns = patterns.sort_by([(name, "ascending") for name in names])
    vote_matrix = np.column_stack([patterns[name].to_numpy() for name in names])
    counts = patterns["count"].to_numpy()
    vote_masks = np.stack([vote_matrix > 0, vote_matrix < 0])

    def m_step(good: np.ndarray, bad: np.ndarray) -> LabelModel:
        def estimate_rates(weighted_counts: np.ndarray, prior: float) -> np.ndarray:
            vote_counts = np.einsum("cd,cdr->cr", weighted_counts, vote_masks)
            return (vote_counts + PRIOR_DOCUMENTS * prior) / (
                weighted_counts.sum(axis=1, keepdims=True) + PRIOR_DOCUMENTS
            )

        good_share = float(
            (good.sum() + PRIOR_DOCUMENTS)
            / (good.sum() + bad.sum() + 2 * PRIOR_DOCUMENTS)
        )
        class_counts = np.stack([good, bad])
        return LabelModel(
            good_share,
            estimate_rates(class_counts, PRIOR_ACCURACY),
            estimate_rates(class_counts[::-1], PRIOR_ERROR),
        )

    model = m_step(0 * counts, 0 * counts)
    for _ in range(max_iter):
        weights = model.weights
        good_counts = counts * sigmoid(
            _log_odds(model.good_share)
            + vote_masks[0] @ weights[0]
            - vote_masks[1] @ weights[1]
        )
        model = m_step(good_counts, counts - good_counts)
        if np.abs(model.weights - weights).max() < tolerance:
            break
    return model


def evaluate_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return (doc_id, signal columns, base_failed, kept, quality, objections) per document, scanning the text once.

    `base_failed` flags text that is too short or too repetitive to keep, regardless of the votes.
    `quality` is the posterior probability, and `objections` lists the rules that voted bad.
    """
    signals_df = materialize(
        documents.select("doc_id", text_signals("text").alias("signals"))
    )
    signals = F.col("signals")
    quality = _quality_score(signals_df, rules)
    return signals_df.select(
        "doc_id",
        *[signals[name].alias(name) for name in SIGNALS],
        _fails_base_check(signals).alias("base_failed"),
        (~_fails_base_check(signals) & (quality >= threshold)).alias("kept"),
        quality.alias("quality"),
        F.concat_ws(
            ",", *[F.when(rule(signals) < 0, name) for name, rule in rules.items()]
        ).alias("objections"),
    )


def filter_quality_documents(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows `evaluate_quality` keeps, unchanged. Signals are computed twice to avoid shuffling the text."""
    signals_df = documents.select(
        F.struct("*").alias("document"), text_signals("text").alias("signals")
    )
    passes_filter = ~_fails_base_check(F.col("signals")) & (
        _quality_score(signals_df, rules) >= threshold
    )
    return signals_df.filter(passes_filter).select("document.*")


def _quality_score(signals_df: DataFrame, rules: Mapping[str, Rule]) -> Column:
    votes = [rule(F.col("signals")) for rule in rules.values()]
    return fit_label_model(signals_df, votes).probability(votes)


def _fails_base_check(signals: Column) -> Column:
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
