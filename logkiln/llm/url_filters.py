"""Filter URLs against large allow and block lists, using only DataFrame functions.

Testing every rule against every URL would require a cross join. However, a rule contains complete *tokens* (runs of
ASCII letters and digits) that every matching URL must also contain. Each rule is indexed by its rarest token among the
URLs. An equi-join on the token then yields a few candidate rules per URL, and only their regexes are evaluated.

A rule such as ``banner*ads`` can match in the middle of words, so it has no complete token. It is indexed by the rarest
*fragment* (character n-gram) of its literal text instead, and URLs are split into only the fragment lengths in use.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from logkiln.functions.columns import ColumnOrName
from logkiln.llm.block_lists import IMPORTANT, MATCH_CASE, parse_block_list
from logkiln.operators.grouping import first_per_group, lookup
from logkiln.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate advertising, tracking, adult, gambling and spam sites.
BLOCKED_HOST_WORDS = "ads adserver adult betting casino escort pills poker porn spam tracker viagra warez xxx".split()
# Pages without prose: logins, shopping carts, per-session and per-comment duplicates, and binary downloads.
BLOCKED_PAGE_PATTERNS = (
    """/wp-admin/ /wp-login.php /cgi-bin/ /login^ /logout^ /cart^ /checkout^
    ^sessionid= ^phpsessid= ^replytocom= .apk| .dmg| .exe| .iso| .torrent|""".split()
)
DEFAULT_BLOCK_PATTERNS = [
    *(
        template.format(word)
        for word in BLOCKED_HOST_WORDS
        for template in ("||{}.", "||{}-", "-{}.*/")
    ),
    *BLOCKED_PAGE_PATTERNS,
    "@@||adult-education.",
]

# Fragment length (shorter if a rule has no literal that long), and the prefix that distinguishes fragments from tokens.
FRAGMENT_CHARS, _FRAGMENT_MARK = 4, "*"
# Added to every URL's tokens so that rules without any literal text still join.
_MATCH_ALL_TOKEN = ""
_HOST_ANCHOR_REGEX = r"(?>.*?://)(?:[^/?#]*?\.)??"
_SEPARATOR_REGEX = r"(?:[^\w.%-]|\z)"
_RULE_COLUMNS = ["is_site", "is_important", "rule", "action", "regex"]


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?``, ``#`` or the end; empty if none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host to a ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_fragments(
    text: ColumnOrName, length: int, char_class: str = "."
) -> Column:
    fragments = regexp_extract_all(
        _ascii_lower(text), lit(f"(?s)(?=({char_class}{{{length}}}))."), 1
    )
    return transform(fragments, lambda fragment: concat(lit(_FRAGMENT_MARK), fragment))


def _url_tokens(url: ColumnOrName, fragment_lengths: Sequence[int]) -> Column:
    tokens = regexp_extract_all(_ascii_lower(url), lit("[a-z0-9]+"), 0)
    fragments = (_extract_fragments(url, length) for length in sorted(fragment_lengths))
    return array_distinct(concat(tokens, *fragments, lit([_MATCH_ALL_TOKEN])))


def _complete_tokens(pattern: ColumnOrName) -> Column:
    """Extract tokens, skipping those at an unanchored end or next to a wildcard, which may be partial URL tokens."""
    return regexp_extract_all(
        _ascii_lower(pattern), lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    )


def _rule_tokens(anchored_text: Column, literal_text: Column) -> Column:
    """Return the complete tokens of ``anchored_text``, falling back to the longest fragments of ``literal_text``."""
    fragments = (
        _extract_fragments(literal_text, length, "[^*^]")
        for length in range(FRAGMENT_CHARS, 0, -1)
    )
    candidates = (
        when(size(tokens) > 0, tokens)
        for tokens in (_complete_tokens(anchored_text), *fragments)
    )
    return array_distinct(coalesce(*candidates, lit([_MATCH_ALL_TOKEN]))).alias(
        "tokens"
    )


def _stored(rule_tokens: DataFrame) -> tuple[DataFrame, int, Column]:
    """Materialize rules keyed by ``token``; return them, their row count and an expression for a ``url``'s join keys."""
    fragment_length = when(
        col("token").startswith(_FRAGMENT_MARK), F.length("token") - len(_FRAGMENT_MARK)
    )
    rule_tokens, (count, lengths) = materialize_with_metric(
        rule_tokens, struct(F.count("*"), collect_set(fragment_length))
    )
    return rule_tokens, count, _url_tokens("url", lengths)


def _escape_regex(text: ColumnOrName, but: str = "") -> Column:
    return regexp_replace(text, rf"[\p{{Punct}}&&[^ {but}]]", r"\\$0")


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``action``, ``host`` and ``path`` columns. Each rule is named by its host plus path.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path; a null path matches any.
    Rows without a valid host or a known action, or with ``?`` or ``#`` in the path, are dropped.
    """
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    regex_parts = [
        lit(f"(?s)^{_HOST_ANCHOR_REGEX}(?i:"),
        _escape_regex(host),
        lit(r")(?=[/?#]|\z)"),
        _escape_regex(path),
    ]
    return rules.filter(
        col("action").isin(ALLOW, BLOCK)
        & host.rlike(r"^[^/?#]+\z")
        & ~path.rlike("[?#]")
    ).select(
        lit(True).alias("is_site"),
        lit(False).alias("is_important"),
        concat(host, path).alias("rule"),
        "action",
        concat(*regex_parts).alias("regex"),
        _rule_tokens(concat(lit("||"), host, lit("^"), path), concat(host, path)),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile block list rules from a ``pattern`` column, excluding those that ``parse_block_list`` skips.

    A pattern can match anywhere in a URL. ``*`` matches any text, and ``^`` matches the end or any character except
    ASCII letters, digits and ``_.%-``. A ``|`` anchors the pattern to the URL's start or end, and a leading ``||`` to
    the start of the host or of one of its labels. A pattern blocks unless an ``@@`` prefix makes it an exception.

    Options follow a ``$``. Without ``match-case``, ASCII letters match case-insensitively. An ``important`` pattern
    takes precedence over all non-important ones. ``domain=a.example|~b.a.example`` restricts a pattern to certain hosts
    and their subdomains, with the longest matching domain taking precedence.
    """
    valid_rules = parse_block_list(rules).filter(isnull("skipped"))
    # Compile each rule once per included domain, so that it can be indexed by a token of that domain.
    domain, start, body, end = map(col, ("domain", "start", "body", "end"))
    valid_rules = valid_rules.withColumn(
        "domain", explode_outer(F.filter("domains", lambda name: ~name.startswith("~")))
    )
    # Use an atomic group per segment between wildcards to avoid backtracking; a later match never beats the first.
    body_regex = replace(_escape_regex(body, but="*^"), lit("*"), lit(")(?>.*?"))
    body_regex = replace(body_regex, lit("^"), lit(_SEPARATOR_REGEX))
    flags = when(array_contains("options", MATCH_CASE), "(?s)^").otherwise("(?is)^")
    prefix = (
        when(start == "||", _HOST_ANCHOR_REGEX).when(start == "|", "").otherwise(".*?")
    )
    suffix = when(end == "|", r"\z)").otherwise(")")
    return valid_rules.select(
        lit(False).alias("is_site"),
        array_contains("options", IMPORTANT).alias("is_important"),
        "rule",
        when(col("is_exception"), ALLOW).otherwise(BLOCK).alias("action"),
        concat(
            flags,
            _build_host_lookaheads(domain, "domains"),
            lit("(?>"),
            prefix,
            body_regex,
            suffix,
        ).alias("regex"),
        _rule_tokens(
            concat_ws(
                "*", concat(start, body, end), concat(lit("||"), domain, lit("^"))
            ),
            body,
        ),
    )


def _build_host_lookaheads(domain: Column, domains: ColumnOrName) -> Column:
    """Build lookaheads that require a host in ``domain`` (any host if null) and outside its excluded subdomains."""

    def build_lookahead(operator: str, names: Column) -> Column:
        return concat(
            lit(f"(?{operator}{_HOST_ANCHOR_REGEX}(?i:"),
            _escape_regex(names, but="|"),
            lit(r")(?:[/?#:]|\z))"),
        )

    def is_excluded_subdomain(name: Column) -> Column:
        is_subdomain = translate(name, "~", ".").endswith(concat(lit("."), domain))
        return name.startswith("~") & (domain.isNull() | is_subdomain)

    excluded = translate(
        array_join(F.filter(domains, is_excluded_subdomain), "|"), "~", ""
    )
    return concat_ws(
        "",
        build_lookahead("=", domain),
        when(excluded != "", build_lookahead("!", excluded)),
    )


def compile_rules_from_lists(
    spark: SparkSession, sites: Sequence[tuple[str, str, str]], patterns: Sequence[str]
) -> DataFrame:
    """Compile site and pattern rules from small in-memory lists. Large lists should be read as DataFrames instead."""
    single_row_df = spark.range(1, numPartitions=1)
    site = explode(
        lit([list(site) for site in sites]).cast("array<array<string>>")
    ).alias("site")
    sites_df = single_row_df.select(site).selectExpr(
        "site[0] as action", "site[1] as host", "site[2] as path"
    )
    patterns_df = single_row_df.select(
        explode(lit(list(patterns)).cast("array<string>")).alias("pattern")
    )
    return compile_site_rules(sites_df).union(compile_pattern_rules(patterns_df))


def build_rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one row per compiled rule, keyed by its rarest ``token`` in ``urls``, with ties broken by rule count."""
    candidates, _, url_tokens = _stored(
        rules.select(*_RULE_COLUMNS, explode("tokens").alias("token"))
    )
    url_tokens_df = urls.select(explode(url_tokens).alias("token"))
    url_tokens_df = lookup(
        url_tokens_df, candidates.select("token").distinct(), ["token"], "left_semi"
    )
    occurrences = url_tokens_df.selectExpr("token", "1 as urls", "0 as rules").union(
        candidates.selectExpr("token", "0", "1")
    )
    counts = occurrences.groupBy("token").agg(
        F.sum("urls").alias("urls"), F.sum("rules").alias("rules")
    )
    return first_per_group(
        lookup(candidates, counts, ["token"]), _RULE_COLUMNS, ["urls", "rules", "token"]
    ).drop("rules")


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching site ``rule``, best matching ``pattern`` and ``verdict``.

    The longest matching site rule takes precedence, and block wins a tie. If no site rule matches, an exception
    overrides a blocking pattern of equal or lower importance, and a URL that matches nothing is allowed. The longest
    deciding pattern is reported, with ties going to the one that sorts last.

    URLs are matched in full regardless of length, and each distinct URL only once. A null URL gets an empty host and
    path and is allowed. All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through unless their names collide with an output column.
    """
    urls = materialize(pages.select("url").dropna().distinct())
    rule_index, rule_count, url_tokens = _stored(build_rule_index(rules, urls))
    url_tokens_df = urls.withColumn("token", explode(url_tokens))
    matches = lookup(url_tokens_df, rule_index, ["token"], size=rule_count).filter(
        regexp_like("url", "regex")
    )
    is_site = col("is_site")
    rule_length = F.length("rule")
    is_block = col("action") == BLOCK
    best_matches = matches.groupBy("url").agg(
        F.max(when(is_site, struct(rule_length, is_block, "rule", "action"))).alias(
            "site"
        ),
        F.max(
            when(
                ~is_site,
                struct("is_important", ~is_block, rule_length, "rule", "action"),
            )
        ).alias("other"),
    )
    verdict = "coalesce(site.action, other.action) as verdict"
    best_matches = best_matches.selectExpr(
        "url", "site.rule", "other.rule as pattern", verdict
    )
    parsed_pages = pages.drop("rule", "pattern", "verdict").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return lookup(parsed_pages, best_matches, ["url"], "left").withColumn(
        "verdict", coalesce("verdict", lit(ALLOW))
    )


def drop_blocked(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    blocked_urls = (
        classify_urls(pages.select("url").distinct(), rules)
        .filter(col("verdict") == BLOCK)
        .select("url")
    )
    return lookup(
        pages.select("url", struct("*").alias("page")),
        blocked_urls,
        ["url"],
        "left_anti",
    ).select("page.*")
