"""Attribution of orders to external referrers. The input is ``records.requests``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    translate,
    when,
    zeroifnull,
)

from logkiln.functions.times import HOUR, add_seconds, utc_day
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.records import LOG_ORDER, TIME_ORDER, filter_timestamped
from logkiln.scratch import materialize

DIRECT_SOURCE = "(direct)"


def order_source_attribution(
    requests: DataFrame, site: str, order_path: str, lookback: int = 168 * HOUR
) -> DataFrame:
    """Return daily orders per ``source`` under first-touch, last-touch and linear attribution.

    An order is a 2xx request for ``order_path``. A touch is a request whose referer host differs from ``site``. An
    order is attributed to the touches from its IP address in the ``lookback`` seconds up to and including the order
    itself, or to ``DIRECT_SOURCE`` if there are none.

    Touches are numbered per IP address, so each order covers a contiguous range. Its credit is added at the start of
    the range and subtracted after the end, so a running sum replaces a range join between orders and touches.
    """
    timeline = materialize(_build_touch_timeline(requests, site, order_path, lookback))
    orders = materialize(
        timeline.filter("day is not null")
        .groupBy("ip", "day", *LOG_ORDER)
        .agg(expr("min(touches) + 1 as first"), expr("max(touches) as last"))
    )
    referred_orders = orders.filter("first <= last").withColumn(
        "share", expr("1 / (last - first + 1)")
    )
    credit_deltas = referred_orders.selectExpr(
        "ip",
        "day",
        "stack(3, first, 1, share, 1, 0, last, 0, 0d, 0, 1, last + 1, -1, -share, 0, 0)"
        " as (touches, orders, share, first_touch_orders, last_touch_orders)",
    )
    order_days = explode(
        sequence(utc_day("event_time"), utc_day(add_seconds("event_time", lookback)))
    ).alias("day")
    touches = timeline.filter("source is not null").select(
        "ip", order_days, "touches", "source"
    )
    touches = lookup(
        touches,
        referred_orders.select("ip", "day").distinct(),
        ["ip", "day"],
        "left_semi",
    )

    single_touch_cols = ["first_touch_orders", "last_touch_orders"]
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("orders", "share", *single_touch_cols)
    ]
    by_touch = credit_deltas.unionByName(touches, allowMissingColumns=True).groupBy(
        "ip", "day", "touches"
    )
    running = {"open_orders": (F.sum, "orders"), "shared_orders": (F.sum, "share")}
    credited = with_running_aggregates(
        by_touch.agg(F.max("source").alias("source"), *sums),
        ["ip", "day"],
        ["touches"],
        running,
    )

    credit_cols = [*single_touch_cols, "shared_orders"]
    direct_orders = orders.filter("first > last").select(
        "day", lit(DIRECT_SOURCE), *map(lit, (1, 1, 1.0))
    )
    source_credits = (
        credited.filter("open_orders > 0")
        .select("day", "source", *credit_cols)
        .union(direct_orders)
    )
    return source_credits.groupBy("day", "source").agg(
        *(F.sum(name).alias(name) for name in credit_cols)
    )


def _build_touch_timeline(
    requests: DataFrame, site: str, order_path: str, lookback: int
) -> DataFrame:
    """Return touches (``source`` set), orders (``day`` set) and lookback starts, with a running ``touches`` count per IP."""
    host = regexp_extract("referer", "(?i)^https?://([^/:?#]*)", 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    is_order = (col("path") == order_path) & col("status").startswith("2")
    marker_cols = {
        "source": when(~host.isin("", site), host),
        "day": when(is_order, utc_day("event_time")),
    }
    events = (
        filter_timestamped(requests)
        .withColumns(marker_cols)
        .dropna("all", subset=list(marker_cols))
    )
    events = materialize(
        events.select("ip", *TIME_ORDER, *marker_cols, lit(True).alias("is_request"))
    )
    window_start_cols = {
        "event_time": add_seconds("event_time", -lookback),
        "source": lit(None),
        "is_request": lit(False),
    }
    timeline = events.union(
        events.filter("day is not null").withColumns(window_start_cols)
    )
    is_touch = isnotnull("source").cast("int")
    return with_running_aggregates(
        timeline,
        ["ip"],
        ["event_time", "is_request", *LOG_ORDER],
        {"touches": (F.sum, is_touch)},
    )
