"""Test PII rules against reference regexes and the tree model against held-out values. All values are synthetic."""

import hashlib
import random
import re

import pytest

from barwright.llm.pii import find_pii, fit_detector, redact_pii
from barwright.llm.pii_examples import generate_synthetic_examples
from barwright.llm.queries import personal_data
from barwright.llm.recipes import corpus_detector, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    get_physical_plan,
    run_sql,
    add_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTION_CASES = {
    "🙂 write to ann.lee@example.org, or ann [at] example [dot] org.": "🙂 write to [EMAIL], or [EMAIL].",
    "host 192.0.2.7 is also 2001:db8::8a2e:7334 now": "host [IP] is also [IP] now",
    "call (202) 555-0143 or +44 20 7946 0958": "call [PHONE] or [PHONE]",
    "paid by 4111 1111 1111 1111 and 4111.1111.1111.1111": "paid by [CARD] and [CARD]",
    "SSN 900-12-3456 and DE00 1234 5678 9012 3456 78": "SSN [ID] and [IBAN]",
    'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" first': 'set token = "[SECRET]" first',
    "root@192.0.2.7": "[EMAIL]",
}
NON_PII_TEXTS = [
    "released on 2021-03-15 at 12:30:45, and revised in 1999-2004",
    "order 4111111111111112 came to a total of 1 250 000",
    "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 of version 2.0.",
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def by_plain_patterns(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def detector(corpus):
    return corpus_detector(corpus)


def test_rule_spans_match_reference_regexes_and_are_preserved(spark, detector):
    rng = random.Random(10)
    fragments = ["a@b.c", "@", ".", "_", "+", "+1 (2", "-", " ", "é", "🙂"]
    fragments += ["0", "25", "256", "1.2.3", "4111111111111111", "000000"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(400)
    ]
    rows = find_pii(documents(spark, texts), detector).collect()
    for row in rows:
        assert row.base_spans == by_plain_patterns(row.text)
        assert [span for span in row.spans if span in row.base_spans] == row.base_spans
    assert {span.kind for row in rows for span in row.base_spans} == set(PATTERNS)


def test_redacts_pii_and_leaves_non_pii_unchanged(spark, detector):
    unchanged_texts = NON_PII_TEXTS + EDGE_CASE_TEXTS
    redacted_df = redact_pii(
        documents(spark, [*REDACTION_CASES, *unchanged_texts]), detector
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *REDACTION_CASES.values(),
        *unchanged_texts,
    ]


def test_recall_and_false_positive_rate_on_held_out_examples(corpus, detector):
    examples_df = generate_synthetic_examples(
        corpus, examples=800, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = find_pii(examples_df, detector).collect()
    positives = [row for row in rows if row.truth]
    negatives = [row for row in rows if not row.truth]
    assert sum(row.truth[0] in row.spans for row in positives) > 0.95 * len(positives)
    assert sum(row.spans != row.base_spans for row in negatives) < 0.03 * len(negatives)


def test_handles_long_character_runs_and_many_spans(spark, detector):
    texts = [
        "a" * 300_000 + " @",
        "7" * 100_000,
        "1 " * 30_000,
        "x@y" + ".z" * 50_000,
        "é a@b.c " * 10_000,
    ]
    rows = sorted(redact_pii(documents(spark, texts), detector).collect())
    assert [len(row.base_spans) for row in rows] == [0, 0, 0, 1, 10_000]
    assert rows[-1].text == "é [EMAIL] " * 10_000


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, detector):
    df = add_conflicting_columns(
        documents(spark, ["a@b.c"] * 3, ids=[1, 1, None]),
        "candidate",
        "candidates",
        "spans",
    )
    rows = redact_pii(df, detector).collect()
    assert [(row.text, row.spans) for row in rows] == [
        ("[EMAIL]", [("email", 0, 5)])
    ] * 3
    assert_columns_preserved(rows, "candidate", "candidates")
    assert redact_pii(df.limit(0), detector).collect() == []


def test_falls_back_to_rules_without_training_examples(spark):
    rules_only = fit_detector(
        generate_synthetic_examples(documents(spark, []), examples=1).limit(0)
    )
    assert find_pii(
        documents(spark, ["call 202-555-0143, a@b.c"]), rules_only
    ).first().spans == [("email", 19, 24)]


def test_query_hashes_rule_spans_without_python_udfs_or_shuffle(
    spark, sample_dir, detector, monkeypatch
):
    monkeypatch.setattr("barwright.llm.recipes.corpus_detector", lambda _: detector)
    result_df = personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    texts = run_sql("FROM documents ORDER BY doc_id", sample_dir, "documents")[
        "text"
    ].to_pylist()
    for row, spans in zip(
        sorted(result_df.collect()), map(by_plain_patterns, texts), strict=True
    ):
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("{}:{}:{}".format(*s) for s in spans).encode()
            ).hexdigest()
        )
