"""Tests for the request data mart, using synthetic log lines."""

import pytest

from logkiln.plans.mart import ReferentialIntegrityError, RequestMart
from tests.support import (
    access_line,
    make_lines_df,
    make_listing_df,
    collect_rows,
    stopped_at,
)

FIRST = "logs/1/access.log"
SECOND = "logs/2/access.log"


def test_surrogate_keys_are_stable_across_retries_and_referential_integrity_is_enforced(
    spark, destination
):
    lines_without_timestamp = [access_line("-", url) for url in ("/a", "/z/1")]
    lines_df = make_lines_df(
        spark, {FIRST: [access_line(url="/z/1")], SECOND: lines_without_timestamp}
    )
    mart = RequestMart(spark, destination)
    mart.load(lines_df, make_listing_df(spark, [FIRST]), 1)
    with stopped_at("/facts/"):
        mart.load(lines_df, make_listing_df(spark, [SECOND]), 2)
    RequestMart(spark, destination).load(
        lines_df, make_listing_df(spark, [FIRST, SECOND]), 3
    )
    pages_df = mart.usage().filter("dimension = 'page'").drop("dimension", "last_seen")
    assert collect_rows(pages_df) == [
        ("/a", 2, "/a", 2, 1),
        ("/z/1", 1, "/z/{id}", 1, 2),
    ]

    mart.members.merge(mart.members.read().filter("member = '/a'"))
    with pytest.raises(ReferentialIntegrityError, match="page has the id 2"):
        mart.load(lines_df, make_listing_df(spark, [SECOND]), 4)
    assert mart.facts.read().count() == 3
