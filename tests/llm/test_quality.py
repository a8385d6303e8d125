"""Test quality metrics against reference counts, and policies and ablations computed from stored failure bitmasks."""

import random
from collections import Counter

import pytest

from barwright.llm import quality
from barwright.llm.queries import quality_ledger
from barwright.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    run_sql,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_table

SAMPLE_WORDS = [f"word{i}" for i in range(60)]
EXPECTED_FAILURES = {
    " ".join(SAMPLE_WORDS[:50]): [],
    " ".join(SAMPLE_WORDS[:49]): ["too_short"],
    " ".join(SAMPLE_WORDS[:30] * 2): ["repeated_phrases"],
    "# ".join(SAMPLE_WORDS): ["many_symbols"],
    " | ".join(SAMPLE_WORDS): ["many_symbols", "few_letters"],
    "-abcdefghij ".join(SAMPLE_WORDS): ["odd_word_length"],
    "\n- ".join(f"{word} and more{word} or less{word}" for word in SAMPLE_WORDS): [
        "bullet_list"
    ],
    "...\n".join(SAMPLE_WORDS): ["cut_off_lines"],
    "\nadvertisement\n".join(SAMPLE_WORDS): ["repeated_lines"],
    " ".join(SAMPLE_WORDS).upper(): ["shouting"],
}


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a", "é", "#", " ", " ", "\n", "\r"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        " ".join(str(rng.randrange(90)) for _ in range(200_000)),
    ]
    ledger_df = quality.build_ledger(documents(spark, texts))
    metrics_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(metrics_df.collect()) == to_multiset(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_quality_verdicts_match_sql_on_sample_corpus(spark, sample_dir):
    assert_same_table(
        quality_ledger(spark, sample_dir).toArrow(),
        run_sql(QUALITY_VERDICTS, sample_dir, "documents"),
    )


def test_policies_and_ablations_need_only_the_stored_ledger(spark, output):
    quality.build_ledger(documents(spark, list(EXPECTED_FAILURES)), output)
    ledger_df = spark.read.parquet(output).orderBy("doc_id")
    verdicts = quality.apply_policy(ledger_df).collect()
    assert [(row.failed_rules, row.kept) for row in verdicts] == [
        (rules, not rules) for rules in EXPECTED_FAILURES.values()
    ]
    assert (
        quality.apply_policy(ledger_df, quality.BASE_POLICY).where("kept").count()
        == len(EXPECTED_FAILURES) - 2
    )

    def count_passing(rules):
        return sum(
            not set(failed_rules) & set(rules)
            for failed_rules in EXPECTED_FAILURES.values()
        )

    ablations = {
        (row.policy, row.rule): row
        for row in quality.compute_ablations(ledger_df).collect()
    }
    for version, rules in quality.POLICIES:
        for rule in rules:
            row = ablations[version, rule]
            assert (row.n_kept, row.n_kept + row.n_regained) == (
                count_passing(rules),
                count_passing(set(rules) - {rule}),
            )
    assert ablations["v3", "few_letters"].fails_with == quality.rule_mask(
        ["many_symbols"]
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = add_conflicting_columns(
        documents(spark, ["word", "word", None], ids=[1, 1, None]),
        "fields",
        "N_WORDS",
        "kept",
    )
    rows = quality.apply_policy(quality.build_ledger(df)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.failure_bits, row.kept) for row in rows
    ) == to_multiset([(1, 1, 1, False), (1, 1, 1, False), (None, 0, 1, False)])
    assert_columns_preserved(rows, "fields")


def test_empty_input_produces_empty_ledger(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert ledger_df.collect() == quality.compute_ablations(ledger_df).collect() == []


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_dull"):
        quality.rule_mask(["too_dull"])
