"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_row_counts
from touchline.llm.bloom_cascade import BloomCascade
from touchline.llm.queries import URL_RULES, read_table, url_verdicts
from touchline.llm.url_filter import filter_urls

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
COLUMNS = "page_id", "host", "path", "rule", "verdict"


def expected_url_verdict(url: str | None, rules, default: str = "allow") -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_filters_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "x://com?/en/",
    ]
    urls += [
        "https://WWW.Example.COM/en/a?b#c",
        "https://m.www.example.com/en/",
        "a://É.NET/fr/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com/en",
    ]
    urls += [
        "http://example.com:80/en/",
        "http://a.net/es/?u=http://b.org/",
        "a://net/fr/\nx",
    ]
    urls += [
        "http://" + "a." * 50_000 + "example.com/en/" + "b/" * 50_000,
        "x://com/",
        "x://com/",
    ]
    rows = [(n // 2 or None, url) for n, url in enumerate(urls)]
    pages_df = spark.createDataFrame(rows, PAGES)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "key", "a.b"], lit(1))
    )
    result_df = filter_urls(pages_df, spark.createDataFrame(URL_RULES, RULES))
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        (n, *expected_url_verdict(url, URL_RULES)) for n, url in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|EvalPython", plan)


def test_resolves_overlapping_rules_across_two_passes(spark):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        path = "".join(f"/{rng.choice('xyz')}" for _ in range(rng.randint(0, 3)))
        return ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4))), path

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(400)
    ]
    rows = [(n, "http://" + "".join(random_host_and_path())) for n in range(2000)]
    pages_df = spark.createDataFrame(rows, PAGES)
    result_df = filter_urls(
        pages_df, spark.createDataFrame(rules, RULES), "block", rules_per_pass=250
    )
    expected = Counter(
        (n, *expected_url_verdict(url, rules, "block")) for n, url in rows
    )
    assert collect_row_counts(result_df, *COLUMNS) == expected


def test_bloom_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(20_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(
        universe_df.where("id % 20 = 0"), universe_df, hashes=3
    )
    assert len(cascade.levels) >= 4
    assert universe_df.where(
        cascade.contains(col("key")) != (col("id") % 20 == 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="bytes"):
        BloomCascade.build(universe_df, universe_df, max_bytes=1000)


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.com/")], PAGES)
    rules_df = spark.createDataFrame(URL_RULES, RULES)
    assert filter_urls(pages_df.limit(0), rules_df).collect() == []
    assert collect_row_counts(
        filter_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == {(None, "allow"): 1}
    invalid_rules = [(None, "com", "/"), ("block", None, "/"), ("block", "com", "en")]
    with pytest.raises(ValueError, match="3 rules"):
        filter_urls(
            pages_df,
            spark.createDataFrame([*invalid_rules, ("block", "com", None)], RULES),
        )


def test_url_verdicts_match_reference_on_full_table(large):
    pages = (
        read_table(large.spark, large.folder, "pages")
        .select("page_id", "url")
        .collect()
    )
    expected = Counter(
        (page_id, *expected_url_verdict(url, URL_RULES)) for page_id, url in pages
    )
    assert collect_row_counts(url_verdicts(large.spark, large.folder), "*") == expected
