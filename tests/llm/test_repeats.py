"""Test that substring deduplication with block anchors matches a brute-force comparison of all n-grams."""

import random
from itertools import groupby

import pytest

from barwright.llm.queries import substring_dedup
from barwright.llm.queries_sql import WORDS_KEPT_AFTER_DEDUP
from barwright.llm.repeats import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    get_physical_plan,
    run_sql,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_table
from tests.test_recovery import simulate_executor_loss


def compute_expected_repeats(ids, texts, window):
    def get_ngrams(doc_id, tokens):
        return (
            []
            if doc_id is None
            else [
                tuple(tokens[start : start + window])
                for start in range(len(tokens) - window + 1)
            ]
        )

    min_doc_ids = {}
    for doc_id, text in zip(ids, texts):
        for ngram in get_ngrams(doc_id, words(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in zip(ids, texts):
        tokens = words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(doc_id, tokens))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(tokens)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        yield doc_id, deduped_text, len(tokens), len(removed_positions), [
            (run[0], run[-1] + 1) for run in runs
        ]


def normalize_rows(rows):
    return to_multiset(
        (
            row.doc_id,
            row.text,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.repeats)),
        )
        for row in rows
    )


@pytest.mark.parametrize("window", [1, 8, 13])
def test_matches_brute_force_on_random_texts_across_shards(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(45))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    ids = [rng.choice([None, -(2**63), 2**63 - 1, *range(100)]) for _ in texts]
    deduped_df = deduplicate_substrings(
        documents(spark, texts, ids), window, shard_bytes=2_000
    )
    assert normalize_rows(deduped_df.collect()) == to_multiset(
        compute_expected_repeats(ids, texts, window)
    )


def test_removes_only_full_window_matches_at_every_alignment(spark):
    texts = []
    for offset in range(7):
        passage = [f"w{offset}.{position}" for position in range(13)]
        texts += [
            ["lead"] * offset + passage,
            ["other", *passage, "end"],
            [*passage[:12], "end"],
            passage[1:],
        ]
    deduped_df = deduplicate_substrings(
        documents(spark, ["\n".join(text) for text in texts])
    ).orderBy("doc_id")
    assert [row.n_removed for row in deduped_df.collect()] == [0, 13, 0, 0] * 7


def test_handles_long_texts_skew_and_conflicting_columns_after_executor_loss(spark):
    long_text = " ".join(map(str, range(150_000)))
    hot_passage = " ".join("abcdefghijklmnop")
    texts = [
        long_text,
        f"x {long_text[500:]}",
        *(f"n{i} {hot_passage} n{i % 7}" for i in range(600)),
    ]
    deduped_df = deduplicate_substrings(
        add_conflicting_columns(documents(spark, texts), "shard", "slot", "n_words"),
        shard_bytes=200_000,
    )
    deduped_df.collect()
    simulate_executor_loss(spark)
    rows = deduped_df.select("*").collect()
    assert normalize_rows(rows) == to_multiset(
        compute_expected_repeats(range(len(texts)), texts, 13)
    )
    assert_columns_preserved(rows, "shard", "slot")
    assert (
        get_physical_plan(deduped_df)
        .partition("Initial Plan")[0]
        .count("Bucketed: true")
        == 3
    )


def test_substring_dedup_matches_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(WORDS_KEPT_AFTER_DEDUP, sample_dir, "documents")
    assert any(expected["n_removed"].to_pylist())
    assert_same_table(substring_dedup(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert normalize_rows(
        deduplicate_substrings(documents(spark, texts)).collect()
    ) == to_multiset(compute_expected_repeats([0, 1], texts, 13))
