"""Test that the lattice encoder produces the same IDs as the sentencepiece package and that decoding round-trips."""

import random
import re
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barwright.llm.piece_model import PieceModel
from barwright.llm.pieces import decode, encode, encode_with_round_trip_check
from barwright.llm.queries import sentence_pieces
from barwright.sources.scratch import create_summary_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    to_multiset,
    documents,
    get_physical_plan,
    run_sql,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def expected_ids(model, texts):
    return SentencePieceProcessor(model_proto=model.serialized).encode(
        [text or "" for text in texts]
    )


def make_piece_model(model_type, scores):
    proto = ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return PieceModel(proto.SerializeToString())


def assert_matches_sentencepiece(spark, model, texts, **options):
    encoded_df = encode(documents(spark, texts), model, **options)
    assert to_multiset(encoded_df.collect()) == to_multiset(
        enumerate(expected_ids(model, texts))
    )


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, sample_dir, model):
    corpus = run_sql("FROM documents ORDER BY doc_id", sample_dir, "documents")
    actual = sentence_pieces(spark, sample_dir).toArrow().sort_by("doc_id")
    assert actual["piece_ids"].to_pylist() == expected_ids(
        model, corpus["text"].to_pylist()
    )
    assert all(actual["round_trip"].to_pylist())


def test_encodes_edge_cases_long_texts_and_score_ties_across_shards(spark, model):
    rng = random.Random(1)
    char_runs = [
        f"x{character * length}y" for character in " =-a" for length in range(1, 40)
    ]
    random_texts = ["".join(rng.choices("aeinrst  .()\r\né", k=80)) for _ in range(100)]
    long_texts = [
        "a" * 200_000,
        " " * 3_000 + "🙂" * 300,
        "many short words. " * 30_000,
    ]
    assert_matches_sentencepiece(
        spark,
        model,
        EDGE_CASE_TEXTS + char_runs + random_texts + long_texts,
        shard_bytes=4_000,
    )


@pytest.mark.parametrize(
    "kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE], ids=["unigram", "bpe"]
)
def test_matches_sentencepiece_with_tied_scores_and_no_byte_fallback(spark, kind):
    rng = random.Random(2)
    candidates = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc", repeat=length)
    ]
    scores = {
        piece: -len(piece) - rng.randrange(2)
        for piece in [*"▁abc", "▁a", *rng.sample(candidates, 70)]
    }
    texts = ["".join(rng.choices("aaabbbccc  xy", k=30)) for _ in range(200)]
    assert_matches_sentencepiece(
        spark, make_piece_model(kind, scores), texts, longest_word=12
    )


def test_rejects_bpe_piece_scored_higher_than_its_parts():
    with pytest.raises(ValueError, match="outranks"):
        make_piece_model(TrainerSpec.BPE, {"a": -9, "aa": -5, "aaa": -1})


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    docs_df = documents(spark, ["same", "same", "a▁b", None], ids=[1, 1, None, 2])
    encoded_df = encode_with_round_trip_check(
        add_conflicting_columns(docs_df, "shard", "word", "carried", "piece_ids"), model
    )
    rows = encoded_df.collect()
    assert to_multiset(
        (row.doc_id, row.n_pieces, row.round_trip) for row in rows
    ) == to_multiset([(1, 1, True), (1, 1, True), (None, 2, False), (2, 0, True)])
    assert_columns_preserved(rows, "shard", "word", "carried")
    assert "hashpartitioning(shard" not in get_physical_plan(encoded_df)


def test_encode_shuffles_word_lists_exactly_twice(spark, model):
    encoded_df = encode(documents(spark, ["some words", "more words"]), model)
    encoded_df.collect()
    assert (
        len(
            re.findall(
                "- Exchange ",
                get_physical_plan(encoded_df).partition("Initial Plan")[0],
            )
        )
        == 2
    )


def test_handles_shards_with_no_lattice_input(spark, model):
    assert_matches_sentencepiece(spark, model, [None, "", "a" * 300], shard_bytes=1)


def test_empty_input_returns_no_rows(spark, model):
    assert encode_with_round_trip_check(documents(spark, []), model).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    (hello_ids,), lead_byte_id = expected_ids(model, ["hello"]), model.byte_ids[0xE2]
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([lead_byte_id], "�"),
        ([-1, None, 99_999], " ⁇ " * 3),
    ]
    cases_df = create_summary_df(spark, cases, "ids array<int>, expected string")
    assert all(
        row.text == row.expected
        for row in cases_df.withColumn("text", decode("ids", model)).collect()
    )
