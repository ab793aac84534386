"""Resample a corpus to target domain weights, using probabilistic domain assignments.

Only built-in Spark functions run on the executors, and no text is shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import unused_column_name, sample_labelled_texts
from tillhouse.session import materialize

WORD_BUCKETS = 2048
MAX_DOMAINS = 64
MAX_STEPS = 1000

_STEPS_TYPE = "array<struct<momentum double, shortfalls array<double>>>"


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes classifier over hashed words, with each domain's log prior and per-bucket log likelihoods."""

    domains: tuple[str, ...]
    priors: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_labelled: int = 20_000,
    ) -> "DomainClassifier":
        """Train on at most ``max_labelled`` of the documents listed in ``labels`` (``doc_id``, ``domain``).

        Labels that are null or not in ``domains`` are ignored. A domain without examples gets a near-zero prior.
        If there are no examples at all, every domain is equally likely for every text.
        """
        if not 0 < len(domains) <= MAX_DOMAINS:
            raise ValueError(f"there must be from 1 to {MAX_DOMAINS} domains")
        valid_labels = labels.select("doc_id", col("domain").alias("label")).where(
            col("label").isin(*domains)
        )
        words = sample_labelled_texts(docs, valid_labels, max_labelled).select(
            "label", posexplode(_word_buckets())
        )
        totals = words.groupBy("label", "col").agg(
            count("*"), count_if(col("pos") == 0)
        )
        word_counts = np.full((len(domains), WORD_BUCKETS), 0.5)
        doc_counts = np.full(len(domains), 1e-9)
        for domain, bucket, n_words, n_docs in totals.collect():
            word_counts[domains.index(domain), bucket] += n_words
            doc_counts[domains.index(domain)] += n_docs
        return cls(
            tuple(domains),
            np.log(doc_counts / doc_counts.sum()),
            np.log(word_counts / word_counts.sum(1, keepdims=True)),
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` (the word count of the full text) and ``posterior`` (the probability of each domain).

        Words are not independent, so the log likelihood is divided by the square root of the word count. This keeps
        the posterior of short and mixed texts spread across domains. A text without words gets the priors.
        """
        buckets_col, scores_col, odds_col = (
            unused_column_name(docs, name) for name in ("buckets", "scores", "odds")
        )

        def score_domain(log_prior: float, log_likelihoods: np.ndarray) -> Column:
            lookup = _foldable_literal(
                log_likelihoods.round(3).tolist(), "array<double>"
            )
            doc_log_likelihood = aggregate(
                buckets_col, lit(0.0), lambda acc, bucket: acc + lookup[bucket]
            )
            return doc_log_likelihood / sqrt(
                greatest(size(buckets_col), lit(1))
            ) + float(log_prior)

        return (
            docs.withColumn(buckets_col, _word_buckets())
            .withColumn(
                scores_col, array(*map(score_domain, self.priors, self.likelihoods))
            )
            .withColumn("n_tokens", size(buckets_col).cast("bigint"))
            .withColumn(
                odds_col,
                transform(scores_col, lambda value: exp(value - array_max(scores_col))),
            )
            .withColumn(
                "posterior",
                transform(odds_col, lambda value: value / _array_sum(col(odds_col))),
            )
            .drop(buckets_col, scores_col, odds_col)
        )


def mix_domains(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Classify each row, then add its sampling ``rate`` and the integer number of ``copies`` sampled at that rate.

    The target mix holds ``token_share`` of the corpus's tokens, split across domains by ``weights``. Rates from 0 to
    ``max_rate`` are fitted by least squares so that each domain's expected tokens, sum(rate * tokens * posterior),
    are as close as possible to its target. A domain with too little data stays below target. Raises
    ``ArithmeticError`` if the rates do not converge within ``MAX_STEPS`` steps.

    ``copies`` is the rate stochastically rounded using a hash of ``seed``, id and text, so it is the same across
    reruns and duplicate rows. Null and empty texts have no tokens, and their rate is based on the priors. Empty
    input produces empty output.

    The classified rows are materialized so that each text is classified only once. If ``keep_text`` is false,
    ``text`` is dropped first, which avoids copying the corpus.
    """
    if (
        set(weights) != set(classifier.domains)
        or min(weights.values()) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            "give each domain of the classifier a weight of at least 0, and one of them more"
        )
    if not (0 <= token_share < math.inf and 0 < max_rate and 0 < tolerance):
        raise ValueError(
            "token_share must be finite and at least 0, and max_rate and tolerance above 0"
        )
    random_col = unused_column_name(docs, "draw")
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(
        1 << 53
    )
    classified = classifier.classify(docs).withColumn(random_col, uniform)
    classified = materialize(classified if keep_text else classified.drop("text"))
    target_shares = np.array([weights[domain] for domain in classifier.domains]) / sum(
        weights.values()
    )
    with_rates = classified.withColumn(
        "rate", _fit_rates(classified, target_shares, token_share, max_rate, tolerance)
    )
    return with_rates.withColumn(
        "copies", floor(col("rate") + col(random_col)).cast("int")
    ).drop(random_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of a ``mix_domains`` result ``copies`` times."""
    copy_col = unused_column_name(mixed_docs, "copy")
    return mixed_docs.withColumn(
        copy_col, explode(array_repeat(lit(0), "copies"))
    ).drop(copy_col)


def _fit_rates(
    rows: DataFrame,
    target_shares: np.ndarray,
    token_share: float,
    max_rate: float,
    tolerance: float,
) -> Column:
    """Fit per-row sampling rates by projected gradient descent on the sum of (expected - target)^2 / domain size.

    Dividing each row's gradient by its token count makes a step size of one safe. Each step changes the row's rate
    by the dot product of its posterior and the domains' relative shortfalls. A rate can therefore be recomputed from
    the posterior and a small step history: each step is one aggregation over two narrow columns, and nothing is
    written between steps. Nesterov momentum, restarted whenever the loss increases, speeds up convergence when most
    rates are at a bound. Iteration stops when a step shifts less than a ``tolerance`` fraction of the tokens.
    """

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        weighted = rows.select((rate * col("n_tokens")).alias("tokens"), "posterior")
        sums = [
            F.sum(col("tokens") * col("posterior")[domain])
            for domain in range(len(target_shares))
        ]
        return np.array([total or 0.0 for total in weighted.agg(*sums).first()])

    def make_state(rate: Column, prev_rate: Column) -> Column:
        return struct(rate.alias("rate"), prev_rate.alias("before"))

    def apply_step(state: Column, step: Column) -> Column:
        gradient = _array_sum(
            zip_with(
                "posterior",
                step["shortfalls"],
                lambda prob, shortfall: prob * shortfall,
            )
        )
        new_rate = (
            state["rate"]
            + step["momentum"] * (state["rate"] - state["before"])
            + gradient
        )
        return make_state(
            least(greatest(new_rate, lit(0.0)), lit(float(max_rate))), state["rate"]
        )

    available = compute_expected_tokens(lit(1.0))
    targets = target_shares * token_share * available.sum()
    # Floor each size at the minimum that can meet its target, so a near-empty domain's shortfall does not dominate.
    domain_sizes = np.maximum(available, targets / max_rate).clip(1e-9)
    initial_rate = float(min(token_share, max_rate))
    totals = prev_totals = initial_rate * available
    steps, steps_since_restart = [], 0
    while len(steps) < MAX_STEPS:
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        shortfalls = (
            targets - totals - momentum * (totals - prev_totals)
        ) / domain_sizes
        steps.append({"momentum": momentum, "shortfalls": shortfalls.tolist()})
        rate = aggregate(
            _foldable_literal(steps, _STEPS_TYPE),
            make_state(lit(initial_rate), lit(initial_rate)),
            apply_step,
        )["rate"]
        prev_totals = totals
        totals = compute_expected_tokens(rate)
        if np.abs(totals - prev_totals).sum() <= tolerance * available.sum():
            return rate
        steps_since_restart = (
            steps_since_restart + 1
            if (
                ((targets - totals) ** 2 - (targets - prev_totals) ** 2) / domain_sizes
            ).sum()
            < 0
            else 0
        )
    raise ArithmeticError(
        f"the rates have not settled after {MAX_STEPS} steps; allow a greater tolerance"
    )


def _word_buckets() -> Column:
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"\S+"), 0)
    return transform(words, lambda word: F.hash(word).bitwiseAND(WORD_BUCKETS - 1))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _foldable_literal(values: list, data_type: str) -> Column:
    """Build a single literal via constant folding. ``lit`` would create an expression for every element."""
    return from_json(lit(json.dumps(values)), data_type)
