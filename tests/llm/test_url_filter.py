"""Test Bloom filter cascades against exact sets and URL verdicts against brute force. URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from demandlab.errors import InputError
from demandlab.llm.bloom_cascade import build_cascade, fingerprint
from demandlab.llm.url_filter import drop_blocked, classify_urls
from demandlab.runtime import create_small_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.test/x/",
        "://",
        "http://a.test",
        "http://a.test?/x/",
        "HTTP://A.Test/X/",
    ),
    *(
        "http://a.test:80/x/",
        "http://ba.test/x/#y",
        "http://É.test/",
        "http://a.test./x/",
    ),
    *("http://c.example/?to=http://a.test/x/", "http://a.test/x/\n" + "y" * 100_000),
]


def make_rules(spark, rows):
    return create_small_dataframe(
        spark, rows, "verdict string, host string, path string"
    )


def brute_force_match_url(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + (prefix or "")), len(domain), verdict, domain + (prefix or ""))
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_cascade_is_exact_on_known_keys_and_sized_by_member_count(spark):
    keys = spark.range(200_000).select(
        "id", fingerprint(col("id").cast("string")).alias("key")
    )
    cascade = build_cascade(keys.filter("id % 100 = 0"), keys)
    table = keys.toArrow()
    matched_ids = table["id"].filter(
        pa.array(cascade.holds(table["key"].combine_chunks()))
    )
    assert sorted(matched_ids.to_pylist()) == list(range(0, 200_000, 100))
    assert len(cascade.levels) >= 3
    assert sum(level.words.value.nbytes for level in cascade.levels) < 4 * 2000
    with pytest.raises(InputError, match="more than 1000 bytes"):
        build_cascade(keys, keys, max_bytes=1000)


def test_applies_longest_matching_rule_without_join_or_shuffle(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            [*rng.choices("abc", k=rng.randint(0, 3)), rng.choice(["test", "example"])]
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/x/", "/yé"], k=rng.randint(1, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(60)
    ]
    rules += [
        ("allow", "a.test", "/x/"),
        ("block", "a.test", "/x/"),
        ("block", "b.example", None),
    ]
    urls = [
        f"https://{random_host()}{random_path()}?q=1" for _ in range(3000)
    ] + EDGE_CASE_URLS * 2
    pages = create_small_dataframe(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )
    pages = pages.select(
        "*", *(lit(1).alias(name) for name in (*CONFLICTING_COLUMNS, "verdict"))
    )

    classified = classify_urls(pages, make_rules(spark, rules))
    expected = [(url, *brute_force_match_url(url, rules)) for url in urls]
    assert sort_rows(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert not re.search(
        "Join|Exchange", classified._jdf.queryExecution().executedPlan().toString()
    )

    allowed = drop_blocked(pages, make_rules(spark, rules))
    assert allowed.dtypes == pages.dtypes
    assert sort_rows(allowed.select("url")) == sort_rows(
        row[:1] for row in expected if row[-1] == "allow"
    )


def test_uses_default_verdict_without_rules_and_rejects_malformed_rules(spark):
    pages = create_small_dataframe(
        spark, [(url,) for url in EDGE_CASE_URLS], "url string"
    )
    classified = classify_urls(pages, make_rules(spark, []), default="block")
    assert classified.select("rule", "verdict").collect() == [(None, "block")] * len(
        EDGE_CASE_URLS
    )
    for rule in [
        ("deny", "a.test", "/"),
        ("block", None, "/"),
        ("block", "a.test", "x"),
    ]:
        with pytest.raises(InputError):
            classify_urls(pages, make_rules(spark, [rule]))
