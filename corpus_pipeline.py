"""Pipeline from raw documents to token IDs: filter by language, deduplicate, redact PII, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data folder. Every stage except the last
preserves its input columns. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from barwright.llm import mixing, pieces, pii, recipes, simhash
from barwright.llm.columns import pack_other_columns, flatten_struct
from barwright.llm.piece_model import PieceModel
from barwright.sources.scratch import materialize, create_staging_folder, staging_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language, dropping documents with no letters or in an unrecognized language."""
    scored_df = recipes.with_languages(
        _pack_passthrough_columns(docs, "doc_id", "text", "lang")
    )
    filtered_df = scored_df.where(col("score") >= recipes.MIN_LANGUAGE_SCORE)
    return flatten_struct(
        filtered_df.select("carried", "text", col("lang_pred").alias("lang")), "carried"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one copy of the lowest-ID document in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted_df = pii.redact_pii(
        _pack_passthrough_columns(docs, "text", "n_chars"),
        recipes.corpus_detector(docs),
    )
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(size("spans") > 0, text_length).otherwise(col("n_chars"))
    return flatten_struct(
        redacted_df.select("carried", "text", n_chars.alias("n_chars")), "carried"
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain and source proportions. Upsampled copies keep their ID."""
    labels_df = recipes.read_corpus_table(spark, sf_dir, "labels")
    mix_result = recipes.build_balanced_mix(
        _pack_passthrough_columns(docs, "doc_id", "text", "lang", "source"), labels_df
    )
    return flatten_struct(
        mixing.explode_copies(mix_result.documents).select("carried", "text"), "carried"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``piece_ids``, the token count and a flag for whether it round-trips."""
    return pieces.encode_with_round_trip_check(docs, PieceModel.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_targets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder.

    Once an output is written, that stage's intermediate tables and the previous stage's output are deleted.
    """
    docs = recipes.read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, apply_stage in STAGES:
        folder = create_staging_folder(spark)
        with staging_scope():
            docs = materialize(apply_stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the original row, with its text blanked, into a ``carried`` struct.

    The struct prevents name collisions between passthrough columns and an operator's output columns.
    """
    return docs.select(
        *required_cols,
        pack_other_columns(docs).withField("text", lit("")).alias("carried")
    )
