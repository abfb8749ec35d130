"""URL allowlist and blocklist filtering by host and path, using only built-ins and no join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from touchline.llm.bloom_cascade import BloomCascade
from touchline.llm.frames import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Capping rule length also caps the number of distinct host label counts and path lengths.
_LONGEST_HOST, _LONGEST_PATH = 253, 2048


@dataclass(frozen=True)
class _RuleLengths:
    """The distinct host label counts and path lengths (in characters) found in the rules."""

    labels: list[int]
    path_lengths: list[int]

    def keys(self, host: Column, path: Column) -> Column:
        """Return a URL's candidate rule keys: each host suffix + path prefix of these lengths."""
        labels, lengths = (
            lit(v).cast("array<int>") for v in (self.labels, self.path_lengths)
        )
        domains = array_distinct(
            transform(
                labels, lambda n: call_function("substring_index", host, lit("."), -n)
            )
        )
        lengths = F.filter(lengths, lambda n: n <= length(path))
        prefixes = transform(lengths, lambda n: left(path, n))
        return flatten(
            transform(
                domains, lambda name: transform(prefixes, lambda p: concat(name, p))
            )
        )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule` and its `verdict`.

    Each row of `rules` has a `verdict` ("allow" or "block"), a `host` and a `path`. A rule matches
    URLs on that host or its subdomains by path prefix. The longest match takes precedence, with
    ties broken by the longer host. A rule with conflicting verdicts blocks. If no rule matches,
    `rule` is null and the verdict is `default`.

    The rules are compiled into two Bloom filter cascades. One identifies rules among the candidate
    keys of these specific pages, and the other separates block rules from allow rules. Cascades are
    embedded in the query plan, so more than `rules_per_pass` rules require multiple passes.

    A null URL, or one without `://`, has an empty host and path. Rows are evaluated independently,
    including duplicates. A null rule path is treated as empty, and an incomplete or overlong rule
    raises ValueError. Existing columns of the same name are overwritten, and empty input returns
    an empty result.
    """
    rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    lengths, count = _validate_rule_shapes(rules)
    rules = rules.withColumn("key", concat("host", "path"))

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    pages = pages.withColumns(
        {"host": _ascii_lower(host), "path": path, "rule": lit(None)}
    )
    keys = lengths.keys(col("host"), col("path"))
    passes = max(1, -(-count // rules_per_pass))
    for pass_index in range(passes):
        batch = rules.where(pmod(xxhash64("key"), lit(passes)) == pass_index)
        pages = _with_best_rule(
            materialize(pages, "pages") if pass_index else pages, batch, keys
        )
    verdict = coalesce("rule.verdict", lit(default))
    return pages.withColumns({"rule": col("rule.key"), "verdict": verdict})


def _with_best_rule(pages: DataFrame, rules: DataFrame, keys: Column) -> DataFrame:
    """Update the `rule` struct where a page's `keys` match a higher-precedence rule in `rules`."""
    rule_cascade = BloomCascade.build(rules, pages.select(explode(keys).alias("key")))
    block_cascade = BloomCascade.build(rules.where(col("verdict") == "block"), rules)

    def build_rule_struct(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            when(block_cascade.contains(key), "block")
            .otherwise("allow")
            .alias("verdict"),
        )

    best_match = array_max(
        transform(F.filter(keys, rule_cascade.contains), build_rule_struct)
    )
    return pages.withColumn("rule", greatest("rule", best_match))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _validate_rule_shapes(rules: DataFrame) -> tuple[_RuleLengths, int]:
    """Validate the rules and return their distinct lengths and the rule count."""
    is_valid = (
        col("verdict").isin("allow", "block")
        & col("host").rlike(rf"\A[^/]{{1,{_LONGEST_HOST}}}\z")
        & col("path").rlike(rf"(?s)\A(/.{{0,{_LONGEST_PATH - 1}}})?\z")
    )
    label_counts, path_lengths, n_invalid, n_rules = rules.agg(
        collect_set(when(is_valid, size(split("host", r"\.")))),
        collect_set(when(is_valid, length("path"))),
        count_if(~is_valid.eqNullSafe(True)),
        F.count("*"),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a verdict, a host or a path that starts with '/'."
        )
    return _RuleLengths(sorted(label_counts), sorted(path_lengths)), n_rules
