import math
import re
from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.execution import create_local_dataframe
from millrace.llm.queries import judged_page_urls
from millrace.llm.url_features import byte_entropy, lexical_features, parse_url_parts
from millrace.llm.url_filters import (
    RULES_SCHEMA,
    filter_urls,
    fit_url_model,
    classify_urls,
    with_matching_rule,
)
from tests.llm.corpus import random_words, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def reference_split_url(url):
    _, has_scheme, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    return (host.encode().lower().decode(), slash + path) if has_scheme else ("", "")


def reference_match_rule(url, rules):
    """Return the longest matching rule and its verdict, or (None, None) if no rule matches."""
    host, path = reference_split_url(url)
    matches = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return max(matches)[2:] if matches else (None, None)


def make_synthetic_urls(count, seed):
    """Generate synthetic (url, blocked) rows. One blocked pattern differs from an allowed one only by its TLD."""
    rng, rows = Random(seed), []
    for site, page in zip(
        random_words(count, seed), random_words(count, seed + 1), strict=True
    ):
        token = f"{rng.getrandbits(96):x}"
        candidates = [
            (f"https://{site}.test/{page}", False),
            (f"https://www.{site}.test/news/{page}.html", False),
            (f"http://{site}.test/{page}?page={rng.randrange(9)}", False),
            (f"https://{site}.invalid/{page}", True),
            (f"https://{token}.test/{page}", True),
            (f"https://{site}.test/{page}?s={token}&a=1&b=2&c=3", True),
            (f"https://{site}.test{f'/{page}/next' * rng.randint(3, 6)}", True),
        ]
        rows.append(rng.choice(candidates))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_local_dataframe(
            spark,
            make_synthetic_urls(3000, 1) + [(None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        ),
        1500,
    )


@pytest.mark.parametrize("inline_rules", [100, 0])
def test_selects_longest_matching_rule_with_and_without_inlining(spark, inline_rules):
    rules = [
        ("net", "/", "block"),
        ("b.net", "/en/", "allow"),
        ("a.b.net", "/e", "block"),
        ("b.org", "", "allow"),
        ("org", "/fr/", "allow"),
        ("org", "/fr/", "block"),
        ("é.com", "/Ü", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("co", "m", "block"),
        ("com", "/", "maybe"),
    ]
    hosts = [
        "",
        *"net B.NET a.b.net ab.net x.a.b.net b.net:80 b.org c.org é.com É.com com".split(),
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/x",
        "/fr/a?b",
        "?/en/",
        "#/en/",
        "/Über",
        "/x\n/en/",
        "/go?u=http://b.net/",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)] + [
        None,
        "",
        "b.net/en/",
    ] * 2
    parsed_df = create_local_dataframe(spark, zip(urls), "url string").withColumns(
        parse_url_parts(col("url"))
    )
    rules_df = create_local_dataframe(
        spark, [*rules, *invalid_rules, ("B.org", None, "allow")], RULES_SCHEMA
    )
    assert_same_rows(
        with_matching_rule(parsed_df, rules_df, inline_rules).select(
            "url", "host", "path", "rule", "rule_verdict"
        ),
        [
            (url, *reference_split_url(url), *reference_match_rule(url, rules))
            for url in urls
        ],
    )


def test_extracts_lexical_features(spark):
    url = "http://a-1.b.test:80/x/22/x?k=v&long=%41#c=d"
    parsed_df = create_local_dataframe(spark, [(url,)], "url string").withColumns(
        parse_url_parts(col("url"))
    )
    expected = {
        "url_length": 44,
        "host_length": 13,
        "host_digit_ratio": 3 / 13,
        "path_digit_ratio": 2 / 7,
        "host_depth": 2,
        "host_hyphens": 1,
        "host_extras": 1,
        "path_depth": 3,
        "repeated_steps": 1,
        "longest_step": 2,
        "parameters": 2,
        "longest_parameter": 8,
        "escapes": 1,
        "url_entropy": -sum(n / 44 * math.log2(n / 44) for n in Counter(url).values()),
    }
    assert parsed_df.withColumns(lexical_features()).select(
        *expected
    ).first().asDict() == pytest.approx(expected)
    assert byte_entropy(pa.array(["", "aaa", "abab", "é", ""])).to_pylist() == [
        0,
        0,
        1,
        1,
        0,
    ]


def test_model_classifies_held_out_urls_without_shuffle(spark, model):
    classified_df = classify_urls(
        create_local_dataframe(
            spark, make_synthetic_urls(1000, 7), LABELLED_URL_SCHEMA
        ),
        create_local_dataframe(spark, [], RULES_SCHEMA),
        model,
    )
    classified_pdf = classified_df.toPandas()
    assert ((classified_pdf.verdict == "block") == classified_pdf.blocked).mean() > 0.98
    assert (
        classified_pdf[classified_pdf.host.str.endswith(".invalid")].verdict == "block"
    ).all()
    assert classified_pdf.block_score.between(
        0, 1
    ).all() and "Exchange hashpartitioning" not in physical_plan(classified_df)


def test_rules_override_model_on_edge_case_rows(spark, model):
    benign_url = "https://babeceda.test/gufoceda"
    crawler_trap_url = "https://a.test" + "/again" * 200_000
    urls = [
        benign_url,
        benign_url,
        "https://b.invalid/ok",
        "https://b.invalid/x",
        "https://no.test/a",
        crawler_trap_url,
        None,
        "",
        "://",
    ]
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, enumerate(urls), "id int, url string"),
        "row",
        "rule",
        "features",
    )
    rules_df = create_local_dataframe(
        spark, [("invalid", "/ok", "allow"), ("no.test", "/", "block")], RULES_SCHEMA
    )
    classified = sorted(classify_urls(pages_df, rules_df, model).collect())
    assert [row.verdict for row in classified[:6]] == ["allow"] * 3 + ["block"] * 3
    assert [row.rule for row in classified] == [
        None,
        None,
        "invalid/ok",
        None,
        "no.test/",
    ] + [None] * 4
    assert {
        (row.host, row.path, row.verdict is None, row.row) for row in classified[6:]
    } == {("", "", False, "own row")}
    assert (
        sorted(filter_urls(pages_df, rules_df, model).where("id < 6").collect())
        == sorted(pages_df.collect())[:3]
    )
    assert classify_urls(pages_df.limit(0), rules_df, model).count() == 0


def test_job_uses_only_rules_when_labels_are_empty(spark, table_dir, tmp_path):
    create_local_dataframe(spark, [], LABELLED_URL_SCHEMA).write.parquet(
        f"{tmp_path}/labelled"
    )
    create_local_dataframe(
        spark, [("a.test", "/", "block")], RULES_SCHEMA
    ).write.parquet(f"{tmp_path}/rules")
    data_dir = table_dir(
        "pages",
        [
            {"page_id": 1, "url": "http://a.test/"},
            {"page_id": 2, "url": "http://b.test/"},
        ],
    )
    classified_df = judged_page_urls(
        spark, data_dir, f"{tmp_path}/rules", f"{tmp_path}/labelled"
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict", "block_score"),
        [(1, "block", 0.0), (2, "allow", 0.0)],
    )
