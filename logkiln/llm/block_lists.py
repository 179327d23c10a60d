"""Parser for published block lists in Adblock filter syntax or hosts file format.

These lists are designed for browsers. Many rules hide page elements or block embedded resources, and do not apply
to the page's own URL. Such rules are tagged with a skip reason so that list maintainers can see which are in effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Filter options that target the page itself, first-party requests and third-party requests.
DOCUMENT_OPTIONS = ["all", "doc", "document"]
FIRST_PARTY_OPTIONS = ["1p", "first-party", "~3p", "~third-party"]
THIRD_PARTY_OPTIONS = ["3p", "third-party", "~1p", "~first-party"]
# Filter options that target resources a page embeds or opens.
RESOURCE_TYPE_OPTIONS = """css font frame image media object other ping popup script stylesheet subdocument websocket xhr
    xmlhttprequest""".split()
IMPORTANT = "important"
MATCH_CASE = "match-case"
CANCELS = "badfilter"

_KNOWN_OPTIONS = [
    *DOCUMENT_OPTIONS,
    *FIRST_PARTY_OPTIONS,
    *RESOURCE_TYPE_OPTIONS,
    *(f"~{resource_type}" for resource_type in RESOURCE_TYPE_OPTIONS),
    IMPORTANT,
    MATCH_CASE,
    CANCELS,
]
_HOSTS_LINE_PATTERN = r"^(?:0\.0\.0\.0|127\.0\.0\.1|::1?)[ \t]+([^#]*[^#\s])"
_RULE_PARTS_PATTERN = (
    r"(?s)^(@@)?(\|{0,2})(.*?)(\|?)(?:\$(~?[\w-]++(?:[=,][^$]*+)?))?\z"
)
_DOMAIN_OPTION_PATTERN = r"(?:^|,)domain=([\w.~|-]+)(?:,|\z)"


def parse_block_list(lines_df: DataFrame) -> DataFrame:
    """Parse each row's ``pattern`` into a ``rule`` and its components, with any skip reason in ``skipped``.

    The components are ``is_exception``, the ``start`` and ``end`` anchors, the ``body`` between them, the sorted
    ``options`` and the ``domains`` they list. Each hostname in a hosts file line becomes a rule ``||hostname^``.

    The skip reasons are ``blank`` (including null), ``element`` (element hiding), ``comment``, ``regular_expression``,
    ``embedded`` (applies only to subresources), ``unknown_option``, ``no_pattern``, and ``cancelled`` for both a
    ``badfilter`` rule and the rule it disables. Duplicate rows are preserved, lines are never truncated, empty input
    produces empty output, and other columns are ignored.
    """
    line = coalesce(btrim("pattern", lit(" \t\r\n")), lit(""))
    hostnames = split(regexp_extract(line, _HOSTS_LINE_PATTERN, 1), r"\s+")
    host_rules = transform(
        hostnames, lambda hostname: concat(lit("||"), hostname, lit("^"))
    )
    rules_df = lines_df.select(
        explode(
            when(line.rlike(_HOSTS_LINE_PATTERN), host_rules).otherwise(array(line))
        ).alias("rule")
    )

    exception_prefix, start, body, end, options = (
        regexp_extract("rule", _RULE_PARTS_PATTERN, group_index)
        for group_index in range(1, 6)
    )
    rules_df = rules_df.withColumns(
        {
            "is_exception": exception_prefix == "@@",
            "start": start,
            "body": body,
            "end": end,
            "options": sort_array(array_remove(split(lower(options), ","), "")),
            "domains": array_remove(
                split(regexp_extract(lower(options), _DOMAIN_OPTION_PATTERN, 1), r"\|"),
                "",
            ),
        }
    )
    join_key = struct(
        "is_exception",
        "start",
        "body",
        "end",
        array_remove("options", CANCELS).alias("options"),
    )
    rules_df = rules_df.withColumn("identity", join_key)
    cancelled_df = rules_df.filter(array_contains("options", CANCELS)).selectExpr(
        "identity", "true as is_cancelled"
    )
    rules_df = rules_df.join(cancelled_df.distinct(), "identity", "left")
    return rules_df.withColumn("skipped", _skip_reason()).drop(
        "identity", "is_cancelled"
    )


def _skip_reason() -> Column:
    def has_any_option(options: list[str]) -> Column:
        return arrays_overlap("options", lit(options))

    rule, body = col("rule"), col("body")
    has_unknown_option = exists(
        array_except("options", lit(_KNOWN_OPTIONS)),
        lambda option: ~option.rlike(_DOMAIN_OPTION_PATTERN),
    )
    return (
        when(rule == "", "blank")
        .when(rule.rlike(r"^[^/|@!#\s]*#[@?$%]{0,2}#(?!#*(?:\s|\z))"), "element")
        .when(rule.rlike(r"^(?:[!#]|\[.*\]\z)"), "comment")
        .when(body.rlike(r"^/(?=.*/\z).*[\\\[{]"), "regular_expression")
        .when(
            has_any_option(THIRD_PARTY_OPTIONS)
            | (
                has_any_option(RESOURCE_TYPE_OPTIONS)
                & ~has_any_option(DOCUMENT_OPTIONS)
            ),
            "embedded",
        )
        .when(has_unknown_option, "unknown_option")
        .when((body == "") & (size("domains") == 0), "no_pattern")
        .when(col("is_cancelled"), "cancelled")
    )
