"""URL parsing, allow/block rule matching and lexical feature extraction."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from careledger.llm.columns import let, null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`, or '' if absent."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to `?` or `#`, or '' if absent."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block", rule),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, ranked), lit(None).cast("struct<name:string, verdict:string>")
    )


def extract_suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the host's top-level domain (without the port) and the path's file extension, each '' if absent."""
    return {
        "host_suffix": regexp_extract(host, r"\.([^.:]{1,63})\.?(?::[0-9]*)?$", 1),
        "file_suffix": lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    }


def extract_lexical_features(
    url: Column, host: Column, path: Column
) -> dict[str, Column]:
    """Return the numeric lexical features of a URL. All features are non-null."""
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "url_digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, "%"),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits, using the run lengths of the sorted characters as counts."""

    def find_run_ends(chars: Column) -> Column:
        run_ends = transform(
            chars, lambda char, i: when(~char.eqNullSafe(get(chars, i + 1)), i + 1)
        )
        return array_compact(run_ends)

    def entropy_from_runs(run_ends: Column) -> Column:
        counts = transform(
            run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(0))
        )
        probabilities = transform(
            counts, lambda count: count / element_at(run_ends, -1)
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(let(sort_array(split(text, "")), find_run_ends), entropy_from_runs)
