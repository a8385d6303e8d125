"""Test fitted sampling rates against target token totals and a per-document gradient descent reference."""

import random
from collections import Counter

import numpy as np
import pytest

from barwright.llm.domains import fit_domain_classifier
from barwright.llm.mixing import (
    MixSettings,
    classify,
    explode_copies,
    smoothed_source_weights,
    mix,
)
from barwright.llm.queries import source_mix
from barwright.llm.recipes import DOMAIN_WEIGHTS
from barwright.sources.scratch import create_summary_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    words,
)

TOPICS = {
    "cooking": ["salt", "oven", "flour", "boil"],
    "sailing": ["mast", "keel", "wind", "knot"],
}


def make_docs_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (doc_id, " ".join(terms * 5), topic)
        for doc_id, (topic, terms) in enumerate(TOPICS.items())
    ]
    labelled_df = make_docs_df(spark, [*rows, (9, "salt", None)]).withColumnRenamed(
        "source", "domain"
    )
    return fit_domain_classifier(labelled_df, buckets=64)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward cooking, with many mixed-topic documents and two thirds from one source."""
    rng = random.Random(11)
    terms = TOPICS["cooking"] * 2 + TOPICS["sailing"]
    texts = (" ".join(rng.choices(terms, k=rng.randint(2, 8))) for _ in range(3_000))
    return make_docs_df(
        spark,
        (
            (doc_id, text, rng.choice(["web"] * 4 + ["books", None]))
            for doc_id, text in enumerate(texts)
        ),
    )


def test_meets_soft_domain_and_source_targets_jointly(corpus, classifier):
    domain_weights = {"cooking": 2, "sailing": 3, "absent": 5}
    source_weights = {"web": 1, "books": 1}
    mix_result = mix(
        classify(corpus, classifier),
        domain_weights,
        source_weights,
        MixSettings(size=1.5),
    )
    pdf = mix_result.documents.toPandas()
    posteriors = np.stack(pdf.posteriors)
    token_budget = 1.5 * pdf.n_tokens.sum()
    assert ((posteriors > 0.1) & (posteriors < 0.9)).any()
    assert (pdf.rate * pdf.n_tokens) @ posteriors / token_budget == pytest.approx(
        [0.4, 0.6], abs=0.01
    )
    assert (pdf.n_copies * pdf.n_tokens) @ posteriors / token_budget == pytest.approx(
        [0.4, 0.6], abs=0.03
    )
    source_shares = (pdf.rate * pdf.n_tokens).groupby(
        pdf.source.fillna("none")
    ).sum() / token_budget
    assert source_shares.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.5, "none": 0}, abs=0.01
    )
    assert all(
        total.expected == pytest.approx(total.target, abs=0.01 * token_budget)
        for total in mix_result.totals
    )
    assert pdf.rate.min() >= 0 and (abs(pdf.n_copies - pdf.rate) < 1).all()
    copy_counts = Counter(
        row.doc_id for row in explode_copies(mix_result.documents).collect()
    )
    assert copy_counts == Counter(dict(zip(pdf.doc_id, pdf.n_copies)))


def test_infeasible_target_returns_closest_mix_within_max_rate(corpus, classifier):
    settings = MixSettings(max_rate=1.5, tolerance=1e-4)
    pdf = mix(
        classify(corpus, classifier), {"cooking": 1, "sailing": 9}, settings=settings
    ).documents.toPandas()
    n_tokens = pdf.n_tokens.to_numpy()
    posteriors = np.stack(pdf.posteriors)
    targets = np.array([0.1, 0.9]) * n_tokens.sum()
    rates = np.ones(len(n_tokens))
    for _ in range(2_000):
        rates = np.clip(
            rates
            + 0.5
            * posteriors
            @ ((targets - (rates * n_tokens) @ posteriors) / (n_tokens @ posteriors)),
            0,
            1.5,
        )
    assert (pdf.rate.min(), pdf.rate.max()) == (
        pytest.approx(rates.min(), abs=0.02),
        1.5,
    )
    assert (pdf.rate * n_tokens) @ posteriors == pytest.approx(
        (rates * n_tokens) @ posteriors, rel=0.02
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "mast " * 100_000, "web")
    ] * 2
    classified = classify(
        add_conflicting_columns(
            make_docs_df(spark, rows), "memberships", "tokens", "words", "rate"
        ),
        classifier,
    )
    result_rows = mix(
        classified, {}, smoothed_source_weights(classified)
    ).documents.collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert all(
        row.n_tokens == len(words(row.text)) and (row.rate > 0) == (row.n_tokens > 0)
        for row in result_rows
    )
    assert all(row.posteriors == [0.5, 0.5] for row in result_rows if not row.n_tokens)
    assert_columns_preserved(result_rows, "memberships", "tokens", "words")


def test_sampling_is_independent_of_keep_text_and_partitioning(corpus, classifier):
    with_text = classify(corpus, classifier)
    without_text = classify(corpus.repartition(5), classifier, keep_text=False)
    assert "text" not in without_text.documents.columns
    mixed_dfs = (
        mix(classified, {"cooking": 1, "sailing": 1}).documents
        for classified in (with_text, without_text)
    )
    copies_with_text, copies_without_text = (
        to_multiset(df.select("doc_id", "n_copies").collect()) for df in mixed_dfs
    )
    assert copies_with_text == copies_without_text


def test_samples_each_document_once_without_labels_or_source_weights(spark, corpus):
    classified = classify(
        corpus,
        fit_domain_classifier(
            make_docs_df(spark, []).withColumnRenamed("source", "domain")
        ),
    )
    assert mix(classified, {"cooking": 1}).documents.select(
        "n_copies"
    ).distinct().collect() == [(1,)]


def test_empty_input_returns_no_rows(spark, classifier):
    assert (
        mix(
            classify(make_docs_df(spark, []), classifier), {"cooking": 1}, {"web": 1}
        ).documents.collect()
        == []
    )


def test_sources_outside_top_n_share_one_weight(spark, classifier):
    docs_df = make_docs_df(
        spark,
        [
            (0, "x " * 100, "a"),
            (1, "x " * 16, "b"),
            (2, "x " * 9, None),
            (3, None, "c"),
        ],
    )
    assert smoothed_source_weights(classify(docs_df, classifier), sources=1) == {
        "a": 10,
        None: 7,
    }


def test_sample_corpus_mix_matches_production_weights(spark, sample_dir):
    tokens_by_domain = Counter()
    for row in source_mix(spark, sample_dir).collect():
        tokens_by_domain.update(
            {domain: row.rate * row.n_tokens * share for domain, share in row.domains}
        )
    domain_shares = {
        domain: n_tokens / tokens_by_domain.total()
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert domain_shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.005)
