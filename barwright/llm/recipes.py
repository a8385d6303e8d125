"""Production settings for the operators that are trained on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from barwright.llm import language, mixing, pii
from barwright.llm.domains import fit_domain_classifier
from barwright.llm.pii_examples import generate_synthetic_examples
from barwright.llm.urls import ALLOW, BLOCK, UrlRule
from barwright.sources import files
from barwright.sources.catalog import table_path
from barwright.sources.scratch import materialize, staging_scope

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# There is one domain per language for good-quality text, plus one for low-quality text in any language.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.44, "de": 0.18, "fr": 0.18, "es": 0.16, LOW_QUALITY: 0.04}
OTHER_LANGUAGE_WEIGHT = 0.05

# Number of labels sampled to train the domain classifier. The sample is broadcast for the join with the documents.
DOMAIN_LABELS = 30_000

# A text is rejected unless at least this fraction of its n-grams matches one of the trained languages.
MIN_LANGUAGE_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(
        files.require_path(spark, table_path(data_dir, table), f"the table {table}")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language using filters fitted on a 75% split; the rest is flagged ``held_out``."""
    held_out = in_fold(2, 4)
    filters = language.fit_language_filters(documents.where(~held_out))
    return language.identify_languages(documents, filters).withColumn(
        "held_out", held_out
    )


def corpus_detector(documents: DataFrame) -> pii.Detector:
    """Train a PII detector on synthetic values injected into passages from the documents."""
    with staging_scope():
        return pii.fit_detector(generate_synthetic_examples(documents))


def build_balanced_mix(
    documents: DataFrame, labels: DataFrame, keep_text: bool = True
) -> mixing.MixResult:
    """Resample to ``DOMAIN_WEIGHTS`` and smoothed source weights, with domains learned from ``labels.quality``."""
    quality_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = quality_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        DOMAIN_LABELS
    )
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    with staging_scope():
        labelled = documents.select("doc_id", "text", "lang").join(
            broadcast(sampled_labels), "doc_id"
        )
        classifier = fit_domain_classifier(
            materialize(labelled.select("doc_id", "text", domain.alias("domain")))
        )
    weights = {
        name: DOMAIN_WEIGHTS.get(name, OTHER_LANGUAGE_WEIGHT)
        for name in classifier.domains
    }
    corpus = mixing.classify(documents, classifier, keep_text)
    return mixing.mix(corpus, weights, mixing.smoothed_source_weights(corpus))
