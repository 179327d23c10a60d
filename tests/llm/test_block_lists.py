"""Tests for published block list formats, checked against brute-force matching. All rules and URLs are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logkiln.llm.block_lists import parse_block_list
from logkiln.llm.url_filters import (
    classify_urls,
    compile_pattern_rules,
    build_rule_index,
)
from tests.support import collect_rows

PATTERNS_BY_REASON = {
    None: [
        "||a.example^",
        "/ad/",
        "a$5.html",
        "@@||a.example^$Document,popup",
        "/x$~script,1p",
        "$domain=a.example",
    ],
    "blank": [""],
    "comment": ["[List 2.0]", "! a##b", "# hosts", "#", "#####", "## section"],
    "element": [
        "##.banner",
        "###top",
        "a.example,b.example#@#div[href$=x]",
        "a.example#?#p:has(a)",
    ],
    "regular_expression": [r"/ad\d+\.gif/", "/ad[0-9]/$document"],
    "embedded": [
        "||b.example^$third-party",
        "||b.example^$document,3p",
        "/x$script,image",
    ],
    "unknown_option": ["/x$removeparam=id", "/x$~document", "/x$domain=a.*"],
    "no_pattern": ["@@", "||$important"],
    "cancelled": [
        "||c.example^",
        "||c.example^$badfilter",
        "/y$doc,important",
        "/y$important,badfilter,doc",
    ],
}


def make_block_list_df(spark, lines):
    return spark.createDataFrame(
        [(line, "own") for line in lines], "pattern string, rule string"
    )


def get_verdicts(spark, lines, urls):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    return [
        row[1]
        for row in collect_rows(
            classify_urls(
                pages_df, compile_pattern_rules(make_block_list_df(spark, lines))
            ),
            "page_id",
            "verdict",
        )
    ]


def test_parses_each_line_to_rule_or_skip_reason(spark):
    expected = [
        (line, reason) for reason, lines in PATTERNS_BY_REASON.items() for line in lines
    ] * 2 + [("a/" * 100_000, None)]
    hosts_lines = ["0.0.0.0 d.example\te.example  # two\r", "127.0.0.1 c.example"]
    parsed_df = parse_block_list(
        make_block_list_df(
            spark, [*(f" {line}\r" for line, _ in expected), None, *hosts_lines]
        )
    )
    expected += [
        ("", "blank"),
        ("||d.example^", None),
        ("||e.example^", None),
        ("||c.example^", "cancelled"),
    ]
    assert collect_rows(parsed_df, "rule", "skipped") == sorted(expected)
    assert collect_rows(parse_block_list(make_block_list_df(spark, []))) == []


def test_applies_hosts_and_document_rules_but_ignores_embedded_content_rules(spark):
    lines = [
        "0.0.0.0 a.example",
        "||b.example^$document",
        "||c.example^$script",
        "d.example##.ad",
    ]
    urls = [
        "http://www.a.example/",
        "http://b.example:80/",
        "http://c.example/",
        "http://d.example##.ad",
    ]
    assert get_verdicts(spark, lines, urls) == ["block", "block", "allow", "allow"]


def test_verdicts_with_rule_options_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"{stem}{number}" for stem in ("ad", "AD") for number in range(12)]

    def random_host(max_labels):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))

    rules = []
    for _ in range(120):
        domains = {random_host(3): rng.random() < 0.6 for _ in range(rng.randint(0, 3))}
        flags = [flag for flag in ("important", "match-case") if rng.random() < 0.3]
        rules.append(
            (
                rng.random() < 0.4,
                rng.choice(["/", ""]) + rng.choice(words) + "/",
                flags,
                domains,
            )
        )

    def format_rule(is_exception, pattern, flags, domains):
        domain_list = "|".join(
            "~" * (not is_included) + domain for domain, is_included in domains.items()
        )
        return f"{'@@' * is_exception}{pattern}${','.join(['doc', *flags] + [f'domain={domain_list}'] * bool(domain_list))}"

    def brute_force_verdict(host, path):
        matches = []
        for is_exception, pattern, flags, domains in rules:
            matching_domains = [
                domain
                for domain in domains
                if f".{host.lower()}".endswith(f".{domain}")
            ]
            applies_to_host = (
                domains[max(matching_domains, key=len)]
                if matching_domains
                else not any(domains.values())
            )
            if applies_to_host and (
                pattern in path
                if "match-case" in flags
                else pattern.lower() in path.lower()
            ):
                matches.append(("important" in flags, is_exception))
        return "allow" if max(matches, default=(False, True))[1] else "block"

    url_parts = [
        (rng.choice([str.lower, str.upper])(random_host(4)), f"/{rng.choice(words)}/")
        for _ in range(2000)
    ]
    expected = [brute_force_verdict(*parts) for parts in url_parts]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    assert get_verdicts(spark, [format_rule(*rule) for rule in rules], urls) == expected
    assert min(expected.count("block"), expected.count("allow")) > 400


def test_indexes_domain_restricted_common_pattern_by_domain(spark):
    urls_df = spark.range(2000).selectExpr(
        "concat('https://site', id, '.example/news/') as url"
    )
    patterns_df = spark.range(1000).selectExpr(
        "concat('/news/$domain=site', id, '.example|x', id, '.example') as pattern"
    )
    # If indexed by its pattern token, each rule would be evaluated against every URL.
    assert build_rule_index(compile_pattern_rules(patterns_df), urls_df).agg(
        count("*"), F.sum("urls")
    ).first() == (2000, 1000)
