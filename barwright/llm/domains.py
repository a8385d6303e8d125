"""A naive Bayes domain classifier over hashed words, fitted and applied with built-in functions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode_outer,
    greatest,
    lit,
    pmod,
    sqrt,
    transform,
)

from barwright.llm.columns import complex_literal, let, sanitize_text, tokenize_words
from barwright.llm.sampling import sample_classes

# Cap the model size because it is embedded in the query plan.
MAX_WEIGHTS = 1 << 20


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model holding each domain's log prior and its log-likelihood for each hash bucket."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    log_likelihoods: Sequence[Sequence[float]]

    def posteriors(self, words: Column) -> Column:
        """Return each domain's posterior probability given an array of words. An empty array yields the priors.

        Words are far from independent, so the log-likelihood of n words is divided by sqrt(n).
        This avoids overconfident predictions on short and mixed-domain texts.
        """
        if not self.domains:
            return complex_literal([], "array<double>")
        num_buckets = len(self.log_likelihoods[0])

        def log_odds(buckets: Column) -> Column:
            damping = sqrt(greatest(F.size(buckets), lit(1)))
            scores = [
                _sum_bucket_weights(complex_literal(weights, "array<double>"), buckets)
                for weights in self.log_likelihoods
            ]
            return array(
                *(
                    prior + score / damping
                    for prior, score in zip(self.log_priors, scores, strict=True)
                )
            )

        return let(
            let(transform(words, lambda word: _bucket(word, num_buckets)), log_odds),
            _softmax,
        )


def fit_domain_classifier(
    labelled_df: DataFrame,
    texts_per_domain: int = 3_000,
    buckets: int = 4_096,
    smoothing: float = 0.1,
) -> DomainClassifier:
    """Fit a classifier on a sample of about ``texts_per_domain`` documents for each non-null ``domain``.

    ``smoothing`` is the fraction of each domain's probability mass distributed uniformly over the buckets.
    """
    sample = sample_classes(labelled_df, "domain", texts_per_domain)
    if len(sample.classes) * buckets > MAX_WEIGHTS:
        raise ValueError(f"Domains times buckets may be at most {MAX_WEIGHTS}")
    words_df = sample.rows.select(
        "label", explode_outer(tokenize_words(sanitize_text())).alias("word")
    ).dropna()
    counts = [[0] * buckets for _ in sample.classes]
    for label, bucket, word_count in (
        words_df.groupBy("label", _bucket(col("word"), buckets)).count().collect()
    ):
        counts[label][bucket] = word_count

    def compute_log_likelihoods(bucket_counts: list[int]) -> list[float]:
        scale = (1 - smoothing) / max(sum(bucket_counts), 1)
        return [
            round(math.log(scale * count + smoothing / buckets), 3)
            for count in bucket_counts
        ]

    log_priors = [math.log(size / sum(sample.sizes)) for size in sample.sizes]
    return DomainClassifier(
        sample.classes,
        log_priors,
        [compute_log_likelihoods(bucket_counts) for bucket_counts in counts],
    )


def _bucket(word: Column, buckets: int) -> Column:
    return pmod(F.hash(word), lit(buckets))


def _sum_bucket_weights(weights: Column, buckets: Column) -> Column:
    return aggregate(buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket])


def _softmax(log_odds: Column) -> Column:
    odds = transform(log_odds, lambda value: exp(value - array_max(log_odds)))
    return let(
        odds,
        lambda o: transform(
            o, lambda value: value / aggregate(o, lit(0.0), lambda a, b: a + b)
        ),
    )
