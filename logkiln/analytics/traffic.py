"""Traffic volume, top URLs, spikes and concurrency. The input is ``records.requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
)

from logkiln.functions import urls
from logkiln.functions.numbers import array_median, sum_or_zero
from logkiln.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    time_bucket,
    period_start,
    utc_day,
)
from logkiln.operators.grouping import lookup, top_k
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.records import TIME_ORDER, line_may_contain, filter_timestamped
from logkiln.scratch import materialize

# Sentinel for response times too large to represent exactly. It exceeds the entire supported date range.
UNBOUNDED_SECONDS = 10**14


def traffic_hourly(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors, distinct clients, bytes and response times for each UTC hour with traffic."""
    return (
        filter_timestamped(requests)
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            count_if(urls.is_client_error()).alias("client_errors"),
            count_if(urls.is_server_error()).alias("server_errors"),
            countDistinct("ip").alias("clients"),
            sum_or_zero("size").alias("bytes"),
            avg("response_time").alias("mean_response_time"),
            F.max("response_time").alias("max_response_time"),
        )
    )


def status_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests by day, method and status class, with all subtotals; ``*`` marks a rolled-up dimension.

    The cube expands its input eightfold, so requests are pre-aggregated per client.
    """
    dimensions = {
        "day": coalesce(utc_day("event_time").cast("string"), lit("untimed")),
        "method": col("method"),
        "status_class": urls.status_class(),
    }
    per_client = (
        requests.withColumns(dimensions)
        .groupBy(*dimensions, "ip")
        .agg(F.count("*").alias("hits"), F.sum("response_time").alias("seconds"))
    )
    cube = per_client.cube(*dimensions).agg(
        F.sum("hits").alias("requests"),
        countDistinct("ip").alias("clients"),
        (F.sum("seconds") / F.sum("hits")).alias("mean_response_time"),
    )
    return cube.fillna("*", list(dimensions))


def top_urls_daily(requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most requested URLs per day across all files. Ties are broken by earliest request that day."""
    hits = materialize(
        filter_timestamped(requests)
        .groupBy(utc_day("event_time").alias("day"), "url")
        .agg(
            F.count("*").alias("hits"),
            countDistinct("source_file").alias("files"),
            F.min(struct(*TIME_ORDER)).alias("first"),
        )
    )
    ranked = top_k(hits, ["day"], [desc("hits"), "first"], k, "url_rank")
    totals = hits.groupBy("day").agg(F.sum("hits").alias("all_hits"))
    return ranked.join(totals, "day").selectExpr(
        "day", "url_rank", "url", "hits", "hits / all_hits as share", "files"
    )


def top_query_values(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values, such as search terms, for each route and query parameter."""
    with_query = requests.filter(line_may_contain(requests, "?"))
    params = with_query.select(
        "route", "ip", explode(split(urls.extract_query("url"), "&")).alias("piece")
    )
    name, value = (get(split("piece", "=", 2), index) for index in (0, 1))
    value_counts = (
        params.filter("piece != ''")
        .groupBy(
            "route",
            urls.form_decode(name).alias("parameter"),
            urls.form_decode(coalesce(value, lit(""))).alias("value"),
        )
        .agg(F.count("*").alias("uses"), countDistinct("ip").alias("clients"))
    )
    ranked = top_k(
        value_counts, ["route", "parameter"], [desc("uses"), "value"], k, "value_rank"
    )
    return ranked.select("route", "parameter", "value_rank", "value", "uses", "clients")


def traffic_spikes(
    requests: DataFrame,
    min_requests: int = 10,
    min_history: int = 3,
    min_score: float = 5.0,
    history_days: int = 7,
) -> DataFrame:
    """Detect hours in which a route receives far more requests than in the same hour of the preceding days.

    The ``score`` is the distance from the historical median, in units of the median absolute deviation (at
    least 1). An hour without requests counts as 0, unless the whole site has no logs for that day.
    """
    hourly = filter_timestamped(requests).groupBy(
        "route", period_start("event_time", HOUR).alias("hour")
    )
    counts = materialize(hourly.agg(F.count("*").alias("requests"))).withColumn(
        "day", time_bucket("hour", DAY)
    )

    following_days = sequence(col("day") + 1, col("day") + history_days)
    history_lengths = (
        counts.select("day").distinct().select(explode(following_days).alias("day"))
    )
    history_lengths = history_lengths.groupBy("day").agg(
        F.count("*").cast("int").alias("length")
    )

    history_window = (
        Window.partitionBy("route", hour_of_day("hour"))
        .orderBy("day")
        .rangeBetween(-history_days, -1)
    )
    candidates = counts.withColumn(
        "seen", collect_list("requests").over(history_window)
    )
    candidates = candidates.filter(col("requests") >= min_requests)
    deviations = transform("history", lambda count: F.abs(count - col("baseline")))
    return (
        lookup(
            candidates, history_lengths.filter(col("length") >= min_history), ["day"]
        )
        .withColumn(
            "history", expr("concat(seen, array_repeat(0L, length - size(seen)))")
        )
        .withColumn("baseline", array_median("history"))
        .withColumn("spread", array_median(deviations))
        .withColumn("score", expr("(requests - baseline) / greatest(spread, 1)"))
        .filter(col("score") > min_score)
        .select("route", "hour", "requests", "baseline", "spread", "score")
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return the peak number of concurrent requests per day and the time it was first reached.

    Uses a sweep line: requests start on whole seconds, so each contributes +1 at its start and -1 at its end,
    rounded up to a whole second. These deltas are aggregated per second before sorting.
    """
    start = unix_seconds("event_time")
    whole_seconds = greatest(
        coalesce(ceil("exact_latency").cast("bigint"), lit(UNBOUNDED_SECONDS)), lit(1)
    )
    boundaries = posexplode(array(start, start + whole_seconds)).alias(
        "is_end", "second"
    )
    per_second = (
        filter_timestamped(requests.filter("response_time > 0"))
        .select("response_time", boundaries)
        .groupBy("second")
        .agg(
            expr("count_if(is_end = 0) as started"),
            expr("count_if(is_end = 1) as ended"),
            expr("sum(response_time) filter (where is_end = 0) as busy_seconds"),
        )
    )
    concurrency = with_running_aggregates(
        per_second, [], ["second"], {"in_flight": (F.sum, expr("started - ended"))}
    )
    return (
        concurrency.filter("started > 0")
        .withColumn("at", timestamp_seconds("second"))
        .groupBy(utc_day("at").alias("day"))
        .agg(
            F.sum("started").alias("requests"),
            F.sum("busy_seconds").alias("busy_seconds"),
            F.max("in_flight").alias("peak_in_flight"),
            expr("max_by(at, struct(in_flight, -second)) as peak_at"),
        )
    )
