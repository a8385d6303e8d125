"""Rule-based quality filtering, backed by a ledger of per-document metrics and failure bitmasks.

Text is scanned once. The ledger stores each document's metrics and one bit per failed rule, so new policies and
rule ablations can be evaluated with bitwise operations, without rereading the text.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, col, count, expr, inline, lit, when

from barwright.llm.columns import complex_literal
from barwright.llm.texts import (
    Ragged,
    annotate,
    window_coverage_mask,
    factorize_values,
    split_words,
)
from barwright.sources.parquet import write_parquet
from barwright.sources.scratch import materialize

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs more than once",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the lines that n_dup_lines counts",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with an upper-case letter and no lower-case one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# The failure predicate for each rule. A rule's position is its bit index in persisted ledgers, so this mapping
# is append-only: never change or remove an existing rule.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * (word_chars + n_words)",
    "shouting": "100 * n_upper_words > 60 * n_words",
}


class Policy(NamedTuple):
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: str
    rules: Sequence[str]


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
LAYOUT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
)
CURRENT_POLICY = Policy("v3", (*LAYOUT_POLICY.rules, "repeated_lines", "shouting"))
POLICIES = (BASE_POLICY, LAYOUT_POLICY, CURRENT_POLICY)


def build_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write the ledger to ``path`` (by default, the shared scratch directory) and read it back.

    The ledger has all input columns except ``text``, plus the ``MEASUREMENTS`` and ``failure_bits``. Null or empty
    text gets 0 for every metric and fails only ``too_short``. A value exactly at a rule's threshold passes.
    """
    metrics = annotate(
        documents, _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    ).drop("text")
    failure_bits = sum(
        when(expr(predicate), rule_mask([rule])).otherwise(0)
        for rule, predicate in RULES.items()
    )
    ledger = metrics.withColumn("failure_bits", failure_bits.cast("long"))
    return write_parquet(ledger, path) if path else materialize(ledger)


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    selected = set(rules)
    if unknown := selected - RULES.keys():
        raise ValueError(f"Unknown quality rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in selected)


def passes_policy(policy: Policy) -> Column:
    """Return whether a ledger row passes every rule in the policy."""
    return _policy_failure_bits(policy) == 0


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the document's ``failed_rules`` under that policy."""
    rule_names = complex_literal(list(RULES), "array<string>")
    failed_rules = F.filter(
        rule_names, lambda _, bit: bit_get(_policy_failure_bits(policy), bit) == 1
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": passes_policy(policy),
            "failed_rules": failed_rules,
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents the rule rejects and those recovered by removing it.

    ``n_failed`` counts documents that fail the rule. ``n_regained`` counts those that fail no other rule in the
    policy, and ``words_regained`` their words. ``n_kept`` counts documents that pass the full policy. ``fails_with``
    is the bitmask of rules whose failures co-occur with this one. An empty ledger yields no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        {
            "policy": policy.version,
            "rule": rule,
            "mask": rule_mask(policy.rules),
            "bit": rule_mask([rule]),
        }
        for policy in policies
        for rule in policy.rules
    ]
    ablation_rows = inline(
        complex_literal(
            ablations,
            "array<struct<policy: string, rule: string, mask: long, bit: long>>",
        )
    )
    bit = col("bit")
    failures = col("failure_bits").bitwiseAND(col("mask"))
    fails_rule = failures.bitwiseAND(bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_counts.select("*", ablation_rows)
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", failures == 0).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", failures == bit).alias("n_regained"),
            sum_if("words", failures == bit).alias("words_regained"),
            bit_or(when(fails_rule, failures.bitwiseXOR(bit)).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def _policy_failure_bits(policy: Policy) -> Column:
    return col("failure_bits").bitwiseAND(rule_mask(policy.rules))


def _measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    return _measure_words(split_words(texts)) | _measure_lines(
        Ragged.of(pc.split_pattern(texts, "\n"))
    )


def _measure_words(words: Ragged) -> dict[str, np.ndarray]:
    codes, vocabulary = factorize_values(words.items)

    def sum_per_document(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(np.asarray(vocab_values)[codes])

    starts = words.window_starts(3)
    first = codes[starts]
    second = codes[starts + 1]
    third = codes[starts + 2]
    vocab_size = len(vocabulary)
    # Packing the document index and three word codes would overflow one integer, so factorize the bigram first.
    bigram_codes, _ = factorize_values(
        (words.owners()[starts] * vocab_size + first) * vocab_size + second
    )
    trigram_codes, _ = factorize_values(bigram_codes * vocab_size + third)
    duplicate_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    return {
        "n_words": words.sizes(),
        "word_chars": sum_per_document(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_document(
            pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
        ),
        "n_repeat_words": words.totals(
            window_coverage_mask(duplicate_starts, 3, len(codes))
        ),
        "n_letter_words": sum_per_document(
            pc.match_substring_regex(vocabulary, r"\pL")
        ),
        "n_upper_words": sum_per_document(pc.utf8_is_upper(vocabulary)),
    }


def _measure_lines(lines: Ragged) -> dict[str, np.ndarray]:
    lines = lines.where(pc.not_equal(pc.ascii_trim_whitespace(lines.items), ""))
    codes, distinct = factorize_values(lines.items)
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[
        np.unique(lines.owners() * len(distinct) + codes, return_index=True)[1]
    ] = False
    trimmed = pc.ascii_trim_whitespace(lines.items)
    return {
        "n_lines": lines.sizes(),
        "n_dup_lines": lines.totals(is_duplicate),
        "dup_line_chars": lines.totals(
            is_duplicate * np.asarray(pc.utf8_length(lines.items))
        ),
        "n_bullet_lines": lines.totals(
            pc.match_substring_regex(trimmed, r"^([-*]\s|[•‣▪◦])")
        ),
        "n_ellipsis_lines": lines.totals(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }
