"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force pairwise comparison."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pytest
import xxhash

from barwright.llm.components import connected_components
from barwright.llm.queries import simhash_groups
from barwright.llm.recipes import read_corpus_table
from barwright.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from barwright.sources.scratch import create_summary_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    run_sql,
    add_conflicting_columns,
    words,
)
from tests.support import setting


def fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [
            b" ".join(tokens[start : start + 3])
            for start in range(max(1, len(tokens) - 2))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def compute_expected_components(nodes, edges):
    labels = dict(zip(nodes, nodes))
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_expected_groups(texts):
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in compute_expected_components(
            range(len(texts)), edges
        ).items()
    ]


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    texts = run_sql("FROM documents ORDER BY doc_id", sample_dir, "documents")[
        "text"
    ].to_pylist()
    expected = [
        (doc_id, f"{value:016x}", root)
        for doc_id, value, root in compute_expected_groups(texts)
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected


def test_groups_match_brute_force_on_edge_cases_long_texts_and_edit_chains(spark):
    shifted_texts = [
        " ".join(map(str, range(start, start + 401))) for start in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "àéî straße",
        " ".join(map(str, range(60_000))),
        *shifted_texts,
    ]
    expected = [
        (doc_id, signed(value), root)
        for doc_id, value, root in compute_expected_groups(texts)
    ]
    assert sorted(near_duplicate_groups(documents(spark, texts)).collect()) == expected


@pytest.mark.parametrize(("distance", "segment_bits"), [(0, 2), (1, 4), (2, 2), (3, 8)])
def test_finds_all_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 1 << 63, rng.getrandbits(64)]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ (1 << rng.randrange(64))
            ^ (rng.randrange(4) << rng.choice([0, 30, 62]))
        )
    matching_pairs = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    expected = [sorted(map(signed, pair)) for pair in matching_pairs]
    df = create_summary_df(
        spark, zip(map(signed, set(fingerprints))), "fingerprint long"
    )
    assert to_multiset(
        find_near_duplicate_pairs(df, distance, segment_bits).collect()
    ) == to_multiset(expected)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(9).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 4_000))]
    roots = dict(
        connected_components(
            create_summary_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(chain, -300) | dict.fromkeys(
        [5_000, *range(1_000, 4_000)], 1_000
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (5, "other"),
        (None, "alone"),
        (9, None),
        (8, " "),
    ]
    ids, texts = map(list, zip(*rows))
    df = add_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "row", "copy", "row_hash"
    )
    deduped_df = drop_near_duplicates(df)
    actual = deduped_df.collect()
    assert deduped_df.columns == df.columns
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [(5, "a b"), (5, "other"), (None, "alone"), (8, " ")]
    )
    assert_columns_preserved(actual, "fingerprint", "row", "copy", "row_hash")
    groups_df = near_duplicate_groups(df).select("doc_id", "component_id")
    assert to_multiset(groups_df.collect()) == to_multiset(
        zip(ids, [5, 5, 5, 5, 5, None, 8, 8])
    )


def test_deduplication_shuffles_text_once_with_broadcast_disabled(spark, sample_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = drop_near_duplicates(
            read_corpus_table(spark, sample_dir, "documents")
        )
        with redirect_stdout(StringIO()) as plan:
            deduped_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
    assert (
        sum(bool(re.search("(text|carried)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
