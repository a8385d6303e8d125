"""Synthetic labelled examples for training the PII detector when no annotated data is available.

Random values are injected between words from the corpus: PII values, whose spans are therefore known, and non-PII
hard negatives. All values are synthetic.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    replace,
    sequence,
    split,
    substring,
    transform,
    xxhash64,
)

from barwright.llm.columns import (
    complex_literal,
    let,
    uniform,
    sanitize_text,
    tokenize_words,
)
from barwright.llm.pii_spans import (
    PREFILTER_PATTERN,
    extract_digits,
    luhn_remainder,
    span,
)
from barwright.sources.scratch import materialize


class FormatFamily(NamedTuple):
    """Format templates and context prefixes for one PII kind, or for hard negatives if ``kind`` is None."""

    kind: str | None
    formats: tuple[str, ...]
    leads: tuple[str, ...]


# Each placeholder in a template expands to a random character from its alphabet. A trailing "!" is a Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

FORMAT_FAMILIES = (
    FormatFamily(
        "email",
        (
            "~~~.~~~~@~~~~.org",
            "~~é~~##@~~~~~.fr",
            "~~~~ [at] ~~~~~~ [dot] com",
            "~~~##(at)~~~.~~~~.de",
        ),
        ("", "", "mail ", "contact: "),
    ),
    FormatFamily(
        "ip",
        (
            "%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
            "2001:%%%::%%%%:%%",
            "fe80::%%%:%%%%:%%%%",
        ),
        ("", "address "),
    ),
    FormatFamily(
        "card",
        (
            "4###.####.####.###!",
            "5##############!",
            "3### ###### ####!",
            "4###-####-####-###!",
        ),
        ("", "card "),
    ),
    FormatFamily(
        "card",
        ("4### #### #### ####", "5###############"),
        ("card ", "Visa: ", "card number "),
    ),
    FormatFamily(
        "phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ### #######",
            "+# (###) ###-####",
            "0# ## ## ## ##",
        ),
        ("", "", "call ", "Tel: "),
    ),
    FormatFamily(
        "phone",
        ("###-####", "##########", "0##/#######", "0### ### ####", "### ### ###"),
        ("call ", "phone: ", "fax "),
    ),
    FormatFamily("id", ("###-##-####",), ("", "SSN ", "social security: ")),
    FormatFamily(
        "iban",
        (
            "^^## #### #### #### #### ##",
            "^^##^^^^##############",
            "^^## ^^^^ #### #### ##",
        ),
        ("", "IBAN "),
    ),
    FormatFamily(
        "secret",
        ("%" * 16, "%" * 24, "%" * 32, "%" * 40, "%" * 64, "*" * 20, "^#" * 20),
        ('token = "', "api_key: ", "password=", "Bearer "),
    ),
    FormatFamily(
        "secret",
        ("~~_" + "*" * 36, "*" * 40, "*" * 30 + "/" + "*" * 12 + "="),
        ("", "secret "),
    ),
    FormatFamily(
        None,
        (
            "20##-0#-1#",
            "1#/0#/19##",
            "2#.0#.20##",
            "0#-1#-20##",
            "19##-20##",
            "20##-0#-2# 1#:3#:0#",
        ),
        ("", "date: "),
    ),
    FormatFamily(
        None,
        (
            "# ### ###",
            "#.###.###",
            "#####.##",
            "########",
            "##########",
            "### ### ###",
            "#.#######",
        ),
        ("", "total "),
    ),
    FormatFamily(
        None,
        (
            "#" * 12,
            "#" * 14,
            "#" * 16,
            "#" * 20,
            "####-####-####",
            "#### #### #### ####",
        ),
        ("", "", "order "),
    ),
    FormatFamily(
        None,
        (
            "978-#-###-#####-#",
            "^^-20##-######",
            "##.#.#####.###",
            "3##.###.##.4##",
            "^^##^^^^####",
        ),
        ("", "part "),
    ),
    FormatFamily(
        None,
        ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        ("", "commit ", "checksum: "),
    ),
    FormatFamily(
        None,
        (
            "~~~~~-~~~-~~~~~~-20##",
            "/~~~~/~~~~~~/#####/~~~",
            "~~~~~~_~~~~_~~~~_v#",
            "~" * 16 + "#",
        ),
        ("", "page "),
    ),
    FormatFamily(
        None,
        (
            "~~~~~@#.##.#",
            "1#:##:##",
            "#:#:#",
            "# # ## ## # ##",
            "## ## ## ##",
            "(19##) ###-###",
        ),
        ("", "version "),
    ),
    FormatFamily(
        None,
        ("###-####", "###-###-####", "###-##-####", "##########"),
        ("order ", "invoice: ", "serial ", "ticket "),
    ),
)

# Suffixes appended to a value. In lists and tables, a value is often followed by another number.
ENDINGS = (" ", " ", " ", ". ", ", ", '" ', "\n", " 100200300400500600700 ")

PASSAGE_WORDS = 12

_FAMILY_SCHEMA = "struct<kind: string, formats: array<string>, leads: array<string>>"


def generate_synthetic_examples(
    documents: DataFrame, examples: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate about ``examples`` rows, each with a short ``text`` and its ground-truth ``spans``.

    Context words come from up to ``examples`` documents. Words that could be real PII are dropped, as they would
    be unlabelled. Values are also injected into an empty passage, so an empty corpus still yields examples.
    """
    passages = materialize(_sample_passages(documents, examples, seed))
    replica_ids = explode(
        sequence(lit(1), lit(max(1, round(examples / passages.count()))))
    )
    families = complex_literal(
        [family._asdict() for family in FORMAT_FAMILIES], f"array<{_FAMILY_SCHEMA}>"
    )
    samples = passages.withColumn("use", replica_ids).withColumn(
        "key", xxhash64("draw", "use")
    )
    samples = samples.withColumn("family", _random_element(families, "family"))

    split_idx = _random_index(F.size("words") + 1, "cut", "key")
    prefix = _random_element(col("family.leads"), "lead")
    left_context = array_join(array_append(F.slice("words", 1, split_idx), prefix), " ")
    right_context = concat(
        _random_element(lit(list(ENDINGS)), "end"),
        array_join(F.slice("words", split_idx + 1, PASSAGE_WORDS), " "),
    )
    parts = samples.select(
        "family.kind",
        left_context.alias("opening"),
        _generate_value().alias("value"),
        right_context.alias("closing"),
    )
    injected_span = span(
        col("kind"), length("opening"), length("opening") + length("value")
    )
    spans = F.filter(array(injected_span), lambda s: s.kind.isNotNull())
    return parts.select(
        concat("opening", "value", "closing").alias("text"), spans.alias("spans")
    )


def _sample_passages(documents: DataFrame, max_passages: int, seed: int) -> DataFrame:
    """Sample ``words`` at a random offset in each of up to ``max_passages`` documents, plus one empty passage."""
    tokenized = documents.select(
        tokenize_words(sanitize_text()).alias("words"),
        uniform(seed, "doc_id", "text").alias("draw"),
    )
    passage = F.slice(
        "words", _random_index(F.size("words"), "start", "draw") + 1, PASSAGE_WORDS
    )
    non_pii_words = F.filter(passage, lambda word: ~word.rlike(PREFILTER_PATTERN))
    passages = tokenized.where(
        col("draw") < max_passages / max(documents.count(), 1)
    ).withColumn("words", non_pii_words)
    empty_passage = documents.sparkSession.range(1).select(
        complex_literal([], "array<string>"), lit(1.0)
    )
    return passages.orderBy("draw").limit(max_passages).union(empty_passage)


def _generate_value() -> Column:
    alphabets = complex_literal(PLACEHOLDERS, "map<string, string>")

    def fill_placeholder(char: Column, i: Column) -> Column:
        alphabet = coalesce(alphabets[char], char)
        return substring(
            alphabet, _random_index(length(alphabet), "character", "key", i) + 1, 1
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_remainder(concat(extract_digits(value), lit("0")))
        ) % 10
        return replace(value, lit("!"), check_digit.cast("string"))

    template_chars = split(_random_element(col("family.formats"), "format"), "")
    return let(
        array_join(transform(template_chars, fill_placeholder), ""), with_check_digit
    )


def _random_index(size: Column, salt: str, *keys: Column | str) -> Column:
    return (uniform(salt, *keys) * size).cast("int")


def _random_element(options: Column, salt: str) -> Column:
    return options[_random_index(F.size(options), salt, "key")]
