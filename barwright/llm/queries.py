"""Named queries. Each runs one operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from barwright.llm import (
    neighbours,
    pieces,
    pii,
    quality,
    recipes,
    repeats,
    simhash,
    toxicity,
    urls,
)
from barwright.llm.columns import complex_literal
from barwright.llm.piece_model import PieceModel
from barwright.llm.pii_spans import RULES
from barwright.llm.recipes import in_fold, read_corpus_table


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    encoded = pieces.encode_with_round_trip_check(
        _read_texts(spark, data_dir), PieceModel.load(model_path)
    )
    return encoded.select(
        "doc_id", "n_pieces", "piece_ids", "text_sha256", "round_trip"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and current policies."""
    evaluated = quality.apply_policy(quality.build_ledger(_read_texts(spark, data_dir)))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality policy and rule, count the documents that fail the rule and those that fail only that rule."""
    return quality.compute_ablations(quality.build_ledger(_read_texts(spark, data_dir)))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated = repeats.deduplicate_substrings(
        _read_texts(spark, data_dir), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    predictions = recipes.with_languages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "margin")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of held-out documents are excluded from training."""
    texts = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        texts, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(texts, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.where(col("vec_id") % 20 == 0),
        k=20,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a hash of the rule-based spans."""
    texts = _read_texts(spark, data_dir)
    detections = pii.find_pii(texts, recipes.corpus_detector(texts))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    digest = sha2(format_spans("base_spans"), 256)
    return detections.select(
        "doc_id",
        *map(count_spans, RULES),
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain memberships, sampling rate and copy count under the target mixture weights."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    mix_result = recipes.build_balanced_mix(
        documents.select("doc_id", "text", "lang", "source"), labels, keep_text=False
    )
    domains = complex_literal(
        [total.name for total in mix_result.totals if total.kind == "domain"],
        "array<string>",
    )
    memberships = arrays_zip(domains.alias("domain"), col("posteriors").alias("share"))
    return mix_result.documents.select(
        "doc_id", "source", "n_tokens", memberships.alias("domains"), "rate", "n_copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.filter_urls(pages, recipes.URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
