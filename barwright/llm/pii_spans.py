"""Array expressions for PII span detection: rule-based matching, candidate generation and feature extraction.

A span is a struct of ``kind``, ``start`` and ``stop``. Offsets are zero-based code points, with ``stop`` exclusive.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from barwright.llm.columns import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "id", "iban", "secret")

CONTEXT_CHARS = 32


class Rule(NamedTuple):
    """A regex and a validation check. Matches that pass the check are always treated as PII."""

    pattern: str
    check: Callable[[Column], Column]


def extract_digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string modulo 10, which is 0 for a valid number."""
    reversed_digits = transform(
        regexp_extract_all(reverse(digits), lit("."), 0),
        lambda digit: digit.cast("int"),
    )
    terms = transform(
        reversed_digits,
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _is_card(match: Column) -> Column:
    return length(extract_digits(match)).between(12, 19) & (
        luhn_remainder(extract_digits(match)) == 0
    )


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


# The leading lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear and
# stack depth constant on long runs of letters or digits.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": Rule(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": Rule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(extract_digits(match)).between(9, 15),
    ),
}

# High-recall patterns. They also match dates, prices and serial numbers, and overlap each other and the rules.
CANDIDATE_PATTERNS = {
    "email": (
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[\[(](?i:at)[\])] ?)[\p{L}\p{N}-]++"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\p{L}\p{N}-]++)++"
    ),
    "ip": r"(?<![\w:])\p{XDigit}{1,4}+(?::{1,2}+\p{XDigit}{1,4}+){2,7}+",
    "card": r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    "id": r"(?<![0-9])[0-9]{2,4}-[0-9]{2,3}-[0-9]{2,4}(?![0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}",
}

# Text must contain at least one of these characters to match any rule or candidate pattern.
PREFILTER_PATTERN = r"[0-9@:(\[]"

# Context keywords that typically precede PII (PERSONAL_CUES) or non-PII numbers and codes (NEUTRAL_CUES).
PERSONAL_CUES = (
    "call",
    "phone",
    "tel",
    "mobile",
    "fax",
    "contact",
    "mail",
    "card",
    "visa",
    "ssn",
    "social",
    "passport",
    "iban",
    "account",
    "token",
    "key",
    "secret",
    "password",
    "bearer",
    "address",
)
NEUTRAL_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "checksum",
    "page",
    "price",
    "total",
    "serial",
    "ticket",
    "model",
    "part",
    "date",
    "since",
    "about",
)


def find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches, with ``start``, ``stop``, ``value`` and ``before``/``after`` context.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda stop, i: struct(
                (stop - length(values[i])).alias("start"),
                stop.alias("stop"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def rule_spans(text: Column) -> Column:
    """Return the spans of rule matches that pass validation. Invalid matches are dropped and not rescanned."""

    def apply_rule(kind: str, rule: Rule) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.check(match.value)
        )
        return transform(
            valid_matches, lambda match: span(lit(kind), match.start, match.stop)
        )

    return concat(*(apply_rule(kind, rule) for kind, rule in RULES.items()))


def candidates(text: Column) -> Column:
    """Return a ``span`` and its ``features`` for each match of ``CANDIDATE_PATTERNS``."""

    def find_candidates(kind: str, pattern: str) -> Column:
        return transform(
            find_matches(text, pattern),
            lambda match: match.withField("kind", lit(kind)),
        )

    def featurize(match: Column) -> Column:
        return struct(
            span(match.kind, match.start, match.stop).alias("span"),
            _extract_features(match).alias("features"),
        )

    return transform(
        concat(
            *(
                find_candidates(kind, pattern)
                for kind, pattern in CANDIDATE_PATTERNS.items()
            )
        ),
        featurize,
    )


def span(kind: Column, start: Column, stop: Column) -> Column:
    """Build a span struct."""
    return struct(kind.alias("kind"), start.alias("start"), stop.alias("stop"))


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then by their kind's position in ``PII_KINDS``."""
    kinds = lit(list(PII_KINDS))
    keyed = transform(
        spans, lambda s: struct(s.start, array_position(kinds, s.kind), s.alias("span"))
    )
    return sort_array(keyed).span


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start offset. For identical ranges, keep the first."""
    keyed = transform(spans, lambda s, i: struct(s.start, -s.stop, i, s.alias("span")))

    def keep_outermost(sorted_spans: Column, max_stops: Column) -> Column:
        return F.filter(
            sorted_spans, lambda s, i: s.stop > coalesce(get(max_stops, i - 1), lit(0))
        )

    return let(
        sort_array(keyed).span,
        lambda arr: let(
            prefix_scan(arr.stop, greatest),
            lambda max_stops: keep_outermost(arr, max_stops),
        ),
    )


def _extract_features(match: Column) -> Column:
    value = match.value
    before = match.before
    after = match.after
    digit_group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda group: length(group)
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    format_features = [
        *(match.kind == kind for kind in PII_KINDS),
        length(value),
        *map(
            count_matches,
            (
                "[0-9]",
                r"\p{Ll}",
                r"\p{Lu}",
                " ",
                r"\.",
                "-",
                "/",
                ":",
                "[()]",
                "[A-Za-z][0-9]",
                "[a-z][A-Z]",
            ),
        ),
        size(digit_group_lengths),
        get(digit_group_lengths, 0),
        get(digit_group_lengths, 1),
        try_element_at(digit_group_lengths, lit(-1)),
        array_max(digit_group_lengths),
        value.startswith("+"),
        value.startswith("0"),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(r"\p{L}{2}$"),
        _is_card(value),
    ]
    context_features = [
        is_preceded_by(PERSONAL_CUES),
        is_preceded_by(NEUTRAL_CUES),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"[\p{L}\p{N}][./-]?\z"),
        after.rlike(r"^[./:-]?[\p{L}\p{N}]"),
        after.rlike("^ [0-9]"),
    ]
    return array(
        *(
            coalesce(feature.cast("double"), lit(0.0))
            for feature in format_features + context_features
        )
    )
