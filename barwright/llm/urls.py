"""URL filtering with a broadcast trie of allow and block rules."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from barwright.llm.columns import sanitize_text, with_struct_fields

ALLOW = "allow"
BLOCK = "block"

# Limit the total length of the rules because the trie is broadcast.
MAX_RULE_CHARS = 16 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# A trie node is a dict mapping the next host label or path segment to a child. Two non-string sentinel keys link
# a host node to its path trie, and a path node to its rules, keyed by the prefix the next segment must match.
_PATHS_KEY = 0
_RULES_KEY = 1


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any port
    or user name. The path follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    The longest host takes precedence, then the longest path, then block over allow. If no rule matches, ``rule``
    is null and the verdict is ``default``. No shuffle is required.
    """
    _validate_verdict(default)
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        host_path_pairs = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [
            longest_match(trie.value, host, path) or (None, default)
            for host, path in host_path_pairs
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    return with_struct_fields(parsed_df, match_rules_udf("host", "path"))


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Index rules by reversed host labels, then by path segments."""
    root, total_chars = {}, 0
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        if not host or path[:1] not in ("", "/"):
            raise ValueError(
                f"A rule needs a host, and a path that is empty or starts with '/': {host!r}, {path!r}"
            )
        total_chars += len(host) + len(path)
        if total_chars > MAX_RULE_CHARS:
            raise ValueError(
                f"The rules are longer than {MAX_RULE_CHARS} characters in all"
            )
        host = host.encode().lower().decode()
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS_KEY, *segments, _RULES_KEY):
            node = node.setdefault(key, {})
        if verdict == BLOCK or prefix not in node:
            node[prefix] = (host + path, verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the longest matching rule, or ``None`` if no rule matches."""
    node, best_match = trie, None
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        if _PATHS_KEY in node:
            best_match = _longest_path_match(node[_PATHS_KEY], path) or best_match
    return best_match


def _longest_path_match(node: dict, path: str) -> tuple[str, str] | None:
    best_match = None
    for segment in path.split("/"):
        rules = node.get(_RULES_KEY, {})
        # Iterate over the smaller set: this node's rules or the segment's prefixes.
        candidates = (
            rules
            if len(rules) <= len(segment)
            else (segment[:length] for length in range(len(segment) + 1))
        )
        if matches := [
            prefix
            for prefix in candidates
            if prefix in rules and segment.startswith(prefix)
        ]:
            best_match = rules[max(matches, key=len)]
        if (node := node.get(segment)) is None:
            break
    return best_match


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
