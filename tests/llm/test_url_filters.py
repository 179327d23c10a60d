"""Test URL filters against a brute-force reference implementation. All URLs and rules are synthetic."""

import random
import re
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from logkiln.llm.queries import SITE_RULES, page_verdicts
from logkiln.llm.url_filters import (
    DEFAULT_BLOCK_PATTERNS,
    drop_blocked,
    classify_urls,
    compile_rules_from_lists,
    compile_pattern_rules,
    build_rule_index,
    compile_site_rules,
)
from logkiln.session import settings
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    get_executed_plan,
    read_sample_table,
)
from tests.support import get_data_folder, collect_rows

RESULT_COLUMNS = ["page_id", "host", "path", "rule", "pattern", "verdict"]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://WWW.Example.NET/en/",
        "x://é.İ.net/\n",
    ),
    *(
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://example.net:80/",
        "http://a.com?b.net/",
    ),
    *(
        "http://a.com/http://b.net/",
        "http://a.org#/fr/",
        "http://a.org/fr",
        "http://" + "a." * 50_000 + "net/",
    ),
]


def pattern_matches(pattern, url):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(?:@@)?(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    regex_by_metachar = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
    regex = "".join(
        regex_by_metachar.get(char) or re.escape(char) for char in body
    ) + r"\Z" * len(end_anchor)
    regex = re.compile(regex, re.ASCII | re.IGNORECASE | re.DOTALL)
    if start_anchor != "||":
        return bool(regex.match(url) if start_anchor else regex.search(url))
    host_match = re.search("://([^/?#]*)", url)
    label_offsets = (
        [
            host_match.start(1),
            *(i + 1 for i in range(*host_match.span(1)) if url[i] == "."),
        ]
        if host_match
        else []
    )
    return any(regex.match(url, offset) for offset in label_offsets)


def reference_verdict(url, site_rules, patterns):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    site_matches = [
        (len(domain + path_prefix), action, domain + path_prefix)
        for action, domain, path_prefix in site_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    matched_patterns = [
        (p.startswith("@@"), len(p), p)
        for p in patterns
        if url is not None and pattern_matches(p, url)
    ]
    _, action, rule = max(site_matches, default=[None] * 3)
    is_exception, _, pattern = max(matched_patterns, default=[True, 0, None])
    return host, path, rule, pattern, action or ("allow" if is_exception else "block")


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_random_rules_match_reference_with_broadcast_disabled(spark):
    rng = random.Random(5)
    words = ["ad", "ads", "bad", "net", "en", "x1", "EN"]

    def random_text(separators, max_words):
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, max_words))
        )

    def random_host():
        return random_text([".", ".", "-"], 3)[:-1]

    urls = [
        f"http://{random_host()}/{random_text([*'//-_.?=&#%é+(', ''], 5)}"
        for _ in range(1500)
    ] + EDGE_CASE_URLS[:-1]
    site_rules = [
        (
            rng.choice(["allow", "block"]),
            random_host().lower(),
            "/" + random_text(["/", ""], 2),
        )
        for _ in range(100)
    ]
    prefixes = ["", "", "/", "||", "||", "|http://", "^", "@@/", "@@||"]
    separators = [*"/.-_?=^^**é+(", ""]
    suffixes = ["", "", "|"]
    patterns = [
        rng.choice(prefixes)
        + random_text(separators, 2)
        + random_text(separators, 1)
        + rng.choice(suffixes)
        for _ in range(300)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(
            classify_urls(
                make_pages_df(spark, urls),
                compile_rules_from_lists(spark, site_rules, patterns),
            ),
            *RESULT_COLUMNS,
        )
    assert actual == [
        (page_id, *reference_verdict(url, site_rules, patterns))
        for page_id, url in enumerate(urls)
    ]
    assert min(len({row[column] for row in actual}) for column in (3, 4)) > 30


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    rules_df = compile_rules_from_lists(
        spark, SITE_RULES * 2, ["||a.*.b.*.c.*.d^", "||a.org^"]
    )
    pages_df = make_pages_df(spark, EDGE_CASE_URLS).withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, *RESULT_COLUMNS[1:], "token"], lit("own")
        )
    )
    classified_df = classify_urls(pages_df.union(pages_df), rules_df)
    expected = [
        (page_id, *reference_verdict(url, SITE_RULES, ["||a.org^"]))
        for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    assert collect_rows(classified_df, *RESULT_COLUMNS) == [
        row for row in expected for _ in range(2)
    ]
    assert set(collect_rows(classified_df, "token", "kept")) == {("own", "own")}
    allowed_df = drop_blocked(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns
    assert collect_rows(allowed_df, "page_id", "verdict") == [
        (row[0], "own") for row in expected if row[-1] == "allow"
    ]


def test_invalid_rules_match_nothing_and_empty_inputs_are_accepted(spark):
    site_rules = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("deny", "net", ""),
        ("block", "net", "/?"),
    ]
    site_rules = spark.createDataFrame(
        [*site_rules, ("block", "ORG", None)], "action string, host string, path string"
    )
    patterns_df = spark.createDataFrame(
        [(None,), (" ",), ("! net",), ("@@",), ("||",)], "pattern string"
    )
    rules_df = compile_site_rules(site_rules).union(compile_pattern_rules(patterns_df))
    pages_df = make_pages_df(spark, ["x://a.net/?", "x://a.org"])
    assert collect_rows(
        classify_urls(pages_df, rules_df), "page_id", "rule", "verdict"
    ) == [(0, None, "allow"), (1, "org", "block")]
    assert (
        collect_rows(
            classify_urls(pages_df, compile_rules_from_lists(spark, [], [])), "verdict"
        )
        == [("allow",)] * 2
    )
    assert (
        collect_rows(classify_urls(pages_df.limit(0), rules_df), *RESULT_COLUMNS) == []
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls_df = spark.range(2000).selectExpr(
        "concat('https://site', id, '.example.com/news/', id % 2) as url"
    )
    sites_df = spark.range(5000).selectExpr(
        "'block' action", "concat('site', id, '.example.com') host", "'/' path"
    )
    pattern_rules_df = compile_rules_from_lists(
        spark, [], ["/news/1|", "te7.example.c", "mple*ews"]
    )
    index_df = build_rule_index(
        compile_site_rules(sites_df).union(pattern_rules_df), urls_df
    )
    index_entries = collect_rows(index_df.where("not is_site"), "rule", "token", "urls")
    assert index_entries == [
        ("/news/1|", "1", 1000),
        ("mple*ews", "*mple", 2000),
        ("te7.example.c", "example", 2000),
    ]
    # The index needs one regex evaluation per URL, where brute force would need 5,000.
    assert index_df.where("is_site").agg(count("*"), F.sum("urls")).first() == (
        5000,
        2000,
    )


def test_rules_without_complete_token_are_not_evaluated_on_every_url(spark):
    hash_expr = "substr(sha2(string(id), 256), 1, 12)"
    pages_df = spark.range(2000).selectExpr(
        "id as page_id", f"concat('https://example.com/x', {hash_expr}, 'y/z') as url"
    )
    rules_df = compile_pattern_rules(
        spark.range(1000, 6000).selectExpr(f"concat({hash_expr}, '*z') as pattern")
    )
    # Brute force would need ten million regex evaluations to find the 1,000 matches.
    assert build_rule_index(rules_df, pages_df).agg(F.sum("urls")).first()[0] < 1100
    assert collect_rows(drop_blocked(pages_df, rules_df), "page_id") == [
        (page_id,) for page_id in range(1000)
    ]


def test_ngram_index_finds_all_matches_for_rules_with_short_literals(spark):
    rng = random.Random(8)
    alphabet = "abAB1/.-|éÉ\N{GRINNING FACE}"
    urls = [
        "".join(rng.choices(f"{alphabet}*^\n", k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    urls += ["http://пример.рф/", "http://рф.example/", *EDGE_CASE_URLS]
    bodies = [
        "".join(rng.choices(alphabet.replace("|", "**^"), k=rng.randint(1, 7)))
        for _ in range(200)
    ]
    # With two wildcards, the reference regex search would be too slow on the very long URL.
    patterns = [
        body
        for body in bodies
        if body.count("*") < 2 and not re.search(r"^\*|[aA.^]\*", body)
    ] + ["^^", "a|b"]
    site_rules = [("block", "рф", "/")]
    rules_df = compile_rules_from_lists(spark, site_rules, patterns)
    pages_df = make_pages_df(spark, urls)
    index_tokens = {
        token
        for (token,) in collect_rows(build_rule_index(rules_df, pages_df), "token")
    }
    assert {len(token) - 1 for token in index_tokens if token.startswith("*")} == {
        1,
        2,
        3,
        4,
    } and "" in index_tokens
    actual = collect_rows(classify_urls(pages_df, rules_df), *RESULT_COLUMNS)
    assert actual == [
        (page_id, *reference_verdict(url, site_rules, patterns))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[4] for row in actual}) > 50


def test_page_verdicts_classifies_all_pages_without_python_udfs_or_cross_joins(spark):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        verdicts_df = page_verdicts(spark, get_data_folder("sf0.1"))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(verdicts_df)]),
    )
    pages = read_sample_table("pages", "sf0.1")
    expected = [
        (
            page["page_id"],
            *reference_verdict(page["url"], SITE_RULES, DEFAULT_BLOCK_PATTERNS),
        )
        for page in pages
    ]
    assert collect_rows(verdicts_df, *RESULT_COLUMNS) == sorted(expected)
