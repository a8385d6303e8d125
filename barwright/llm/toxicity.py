"""Toxicity scoring with a factorization machine over hashed terms.

The model learns a linear weight and a latent factor vector per term. Dot products of these vectors capture pairwise
interactions, such as an insult combined with the name of a group, which a linear model cannot express.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    xxhash64,
)

from barwright.llm.factorization import (
    FactorizationMachine,
    FactorizationMachineSettings,
    fit_factorization_machine,
)
from barwright.llm.texts import Ragged, annotate, mix_bits, split_letters
from barwright.sources.scratch import materialize, staging_scope

_TERM_BITS = 40


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    At most ``texts_per_label`` texts are sampled per label. The vocabulary combines the top ``telling_terms`` terms
    by chi-squared score with the top ``common_terms`` terms by document frequency, which may matter only in
    interactions. Together these limits bound memory usage during training.
    """

    texts_per_label: int = 15_000
    telling_terms: int = 2_048
    common_terms: int = 1_024
    machine: FactorizationMachineSettings = FactorizationMachineSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary of term hashes."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``score`` and ``predicted`` columns that ``score_toxicity`` adds."""
        scores = self.machine.probabilities(
            _lookup_term_ids(hash_terms(texts), self.vocabulary)
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on documents joined to ``labels`` on ``doc_id``, where ``toxic`` is 0 or 1.

    Null and other labels are ignored, and an id with conflicting labels is treated as toxic. Unless both classes
    are present, all texts get the same score, which is below 0.5 unless the examples are toxic.
    """
    valid_labels_df = labels.where(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    with staging_scope():
        valid_labels_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(
                F.max(col("toxic").cast("int")).alias("toxic")
            )
        )
        # The settings bound the sample size, so broadcast the sampled ids to avoid shuffling the text.
        sampled_labels_df = broadcast(
            _sample_per_label(valid_labels_df, settings.texts_per_label)
        )
        texts = documents.select("doc_id", "text").join(sampled_labels_df, "doc_id")
        examples = materialize(
            annotate(texts, _term_lists, "terms array<long>").drop("text")
        )
        vocabulary = _select_vocabulary(examples, settings)

        @arrow_udf("array<int>")
        def encode_terms_udf(terms: pa.Array) -> pa.Array:
            return _lookup_term_ids(Ragged.of(terms), vocabulary).to_arrow()

        sample = _collect_unique_examples(
            examples.select("doc_id", "toxic", encode_terms_udf("terms").alias("terms"))
        )
        label_counts = dict(valid_labels_df.groupBy("toxic").count().collect())

    machine = fit_factorization_machine(
        Ragged.of(sample["terms"]),
        sample["toxic"].to_numpy(),
        len(vocabulary),
        settings.machine,
    )
    clean_sample_rate, toxic_sample_rate = (
        min(1, settings.texts_per_label / label_counts.get(label, 1))
        for label in (0, 1)
    )
    return ToxicityModel(
        vocabulary,
        replace(
            machine, bias=machine.bias + math.log(clean_sample_rate / toxic_sample_rate)
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Only the text column is used. A text with no in-vocabulary terms, such as an empty one, is scored by the bias alone.
    """
    return annotate(documents, model.score, "score double, predicted int")


def hash_terms(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's distinct terms. A term is a lowercased sequence of consecutive letters."""
    letters = split_letters(texts)
    terms = Ragged(
        letters.items, np.append(np.flatnonzero(letters.items == 0), len(letters.items))
    )
    positions = np.arange(len(letters.items)) - np.repeat(
        terms.offsets[:-1], terms.sizes()
    )
    hashes = terms.totals(
        mix_bits(letters.items | (positions.view(np.uint64) << 21)), np.uint64
    ) >> (64 - _TERM_BITS)
    packed_keys = (letters.owners()[terms.offsets[:-1]] << _TERM_BITS) | hashes.view(
        np.int64
    )
    packed_keys = np.sort(packed_keys[terms.sizes() > 1])
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return Ragged(
        packed_keys & ((1 << _TERM_BITS) - 1),
        np.searchsorted(packed_keys, np.arange(len(texts) + 1) << _TERM_BITS),
    )


def _term_lists(texts: pa.Array) -> dict[str, pa.Array]:
    return {"terms": hash_terms(texts).to_arrow()}


def _lookup_term_ids(terms: Ragged, vocabulary: np.ndarray) -> Ragged:
    term_ids = pc.index_in(terms.items, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return Ragged(term_ids, terms.offsets).where(term_ids >= 0)


def _sample_per_label(labels: DataFrame, rows_per_label: int) -> DataFrame:
    label_dfs = [
        labels.where(col("toxic") == label).orderBy(xxhash64("doc_id"), "doc_id")
        for label in (0, 1)
    ]
    clean_df, toxic_df = (df.limit(rows_per_label) for df in label_dfs)
    return clean_df.unionByName(toxic_df)


def _collect_unique_examples(examples: DataFrame) -> pa.Table:
    """Collect one example per id so duplicates cannot exceed the sample limit, sorted for a deterministic order."""
    return (
        examples.groupBy("doc_id", "toxic")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )


def _select_vocabulary(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    toxic_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    terms_df = examples.select("toxic", explode("terms").alias("term"))
    counts_df = (
        terms_df.groupBy("term")
        .agg(count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        .where("texts > 1")
    )
    counts_df = materialize(counts_df)
    chi_squared = F.pow(col("toxic") - toxic_rate * col("texts"), 2) / col("texts")
    discriminative_df = counts_df.orderBy(chi_squared.desc(), "term").limit(
        settings.telling_terms
    )
    frequent_df = counts_df.orderBy(desc("texts"), "term").limit(settings.common_terms)
    return np.unique(
        discriminative_df.unionByName(frequent_df)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )
