"""Toxicity scoring based on abusive clauses, with an insult lexicon and calibration learned from labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    left,
    lit,
    log,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.clause_grammar import ClauseGrammar
from tillhouse.llm.corpus import (
    sample_labelled_texts,
    apply_text_udf,
    with_struct_fields,
)
from tillhouse.session import materialize

MAX_LEXICON_ENTRIES = 50_000
STEM_LENGTHS = range(3, 11)
# Minimum likelihood-ratio statistic for a lexicon entry. About one entry in a million reaches it by chance.
MIN_EVIDENCE = 24.0


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon for the clause grammar, and logistic regression coefficients for ``_build_features``.

    With the untrained defaults, one targeted insult or two untargeted ones classify a text as toxic.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-5.0, 5.5, 0.0, 0.0)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
    ) -> "ToxicityModel":
        """Train on the texts for at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Null labels and texts are skipped. Returns an untrained model unless both classes are present.
        """
        labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        examples = materialize(
            _deduplicate_examples(
                sample_labelled_texts(docs, labels, max_labelled).dropna()
            )
        )
        base_rate = examples.agg(avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return cls()
        model = cls(_learn_insult_lexicon(examples, base_rate))
        # Reapply the limit, since examples can outnumber labels when many texts share a labelled ID.
        training_data = model.score(examples).select(
            "label", *_build_features(), xxhash64("text").alias("draw")
        )
        training_data = (
            training_data.orderBy("draw").limit(max_labelled).drop("draw").toArrow()
        )
        targets, *features = (column.to_numpy() for column in training_data.columns)
        return replace(
            model,
            coefficients=_calibrate(
                np.column_stack(features), targets, model.coefficients
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and the underlying clause metrics.

        The metrics are ``n_clauses`` (number of abusive clauses), ``abuse`` (their total weight) and ``worst_clause``
        (their maximum weight). Scores depend only on the text; null and empty texts are scored as having no abusive
        clauses. Each row is scored independently, including duplicates, with no shuffle. Empty input returns an
        empty DataFrame.
        """
        grammar = docs.sparkSession.sparkContext.broadcast(ClauseGrammar(self.insults))

        def score_clauses(texts: pa.Array) -> list[tuple]:
            scores_per_text = map(grammar.value.clause_scores, texts.to_pylist())
            return [
                (len(scores), sum(scores), max(scores, default=0))
                for scores in scores_per_text
            ]

        metrics_df = with_struct_fields(
            docs,
            apply_text_udf(
                docs, score_clauses, "n_clauses long, abuse double, worst_clause double"
            ),
        )
        log_odds = sum(
            feature * weight
            for feature, weight in zip(_build_features(), self.coefficients)
        )
        return metrics_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def _build_features() -> list[Column]:
    """Return the feature columns. Length is included because long texts match lexicon words by chance."""
    return [
        lit(1.0),
        log1p("abuse"),
        log1p("worst_clause"),
        log1p(zeroifnull(octet_length("text")) / 1000),
    ]


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}_]+"), 0)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and trigram MinHash, so copies of a toxic text don't put all its words in the lexicon."""
    trigram_hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    signatures_df = examples.withColumn("words", _extract_words()).withColumn(
        "signature", array_min(trigram_hashes)
    )
    return (
        signatures_df.groupBy("signature", "label")
        .agg(F.min("text").alias("text"))
        .drop("signature")
    )


def _learn_insult_lexicon(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Return the words and stems that predict toxicity, weighted by how far their toxic rate exceeds ``base_rate``."""
    words_df = examples.select(
        "label", explode(array_distinct(_extract_words())).alias("word")
    )
    words_df = words_df.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("seen")
    )
    full_word = concat("word", lit(" "))
    entry = explode(
        array_distinct(
            array(full_word, *[left(full_word, lit(length)) for length in STEM_LENGTHS])
        )
    )
    totals = [F.sum(name).alias(name) for name in ("toxic", "seen")]
    entries_df = materialize(
        words_df.withColumn("entry", entry)
        .groupBy("entry")
        .agg(*totals)
        .where("seen >= 5")
    )

    def compute_llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (col("seen") * expected_rate))
        ).otherwise(0.0)

    llr = compute_llr_term(col("toxic"), base_rate) + compute_llr_term(
        col("seen") - col("toxic"), 1 - base_rate
    )
    weight = ((col("toxic") + base_rate) / (col("seen") + 1) - base_rate) / (
        1 - base_rate
    )
    entries_df = entries_df.withColumns(
        {"weight": greatest(weight, lit(0.0)), "root": left("entry", lit(2))}
    )
    significant_df = entries_df.where((llr >= MIN_EVIDENCE) & (weight >= 0.4)).orderBy(
        llr.desc(), "entry"
    )
    stems_df = broadcast(
        significant_df.limit(MAX_LEXICON_ENTRIES).selectExpr(
            "root AS stem_root", "entry AS stem"
        )
    )
    # Entries that extend a significant stem keep their own weights, so benign words with that prefix are not flagged.
    lexicon_df = entries_df.join(
        stems_df, expr("root = stem_root AND startswith(entry, stem)"), "left_semi"
    )
    return dict(
        lexicon_df.orderBy(desc("seen"), "entry")
        .limit(MAX_LEXICON_ENTRIES)
        .select("entry", "weight")
        .collect()
    )


def _calibrate(
    features: np.ndarray, targets: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, regularized toward ``prior`` for stability on small samples."""
    coefficients = np.array(prior)
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (probs - targets) + (coefficients - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(prior)), gradient
        )
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.round(6).tolist())
