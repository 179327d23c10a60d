"""Tests that evaluate the models on held-out traffic or on synthetic logs with known ground truth."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from logkiln.models import effects, forecast, root_causes, segments, templates, unusual
from logkiln.operators import records
from logkiln.queries.inputs import TRAINING_CUTOFF, read_requests
from logkiln.scratch import materialize
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    access_line,
    app_line,
    at,
    get_data_folder,
    make_lines_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def requests(spark):
    return materialize(read_requests(spark, get_data_folder("sf0.1")))


def earlier():
    return col("event_time") < TRAINING_CUTOFF


def test_risk_model_ranks_held_out_failures_and_is_calibrated(requests):
    scored_pdf = effects.server_error_risk(requests, TRAINING_CUTOFF).toPandas()
    num_failures = scored_pdf.failed.sum()
    num_successes = (~scored_pdf.failed).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.failed].mean() - (num_failures + 1) / 2
    ) / num_successes
    assert len(scored_pdf) == requests.where(~earlier()).count()
    assert roc_auc >= 0.65
    assert 0.5 <= scored_pdf.risk.mean() / scored_pdf.failed.mean() <= 2


def test_response_time_model_outperforms_global_median_baseline(requests):
    scored_pdf = effects.expected_response_times(requests, TRAINING_CUTOFF).toPandas()
    [(median,)] = collect_rows(requests.where(earlier()).agg(F.median("response_time")))

    def mean_absolute_log_error(predicted):
        return np.abs(
            np.log(predicted + 0.001) - np.log(scored_pdf.response_time + 0.001)
        ).mean()

    assert mean_absolute_log_error(
        scored_pdf.expected_time
    ) <= 0.75 * mean_absolute_log_error(median)


def test_forecast_outperforms_route_mean_baseline(requests):
    hourly_pdf = (
        forecast.traffic_forecast(requests, TRAINING_CUTOFF).toArrow().to_pandas()
    )
    recent_df = requests.where(
        earlier()
        & (unix_seconds("event_time") >= TRAINING_CUTOFF.timestamp() - 28 * 86_400)
    )
    route_means = {
        route: count / (28 * 24)
        for route, count in collect_rows(recent_df.groupBy("route").count())
    }
    assert (
        set(hourly_pdf.groupby("route").hour.nunique()) == {168}
        and hourly_pdf.hour.min() == TRAINING_CUTOFF
    )
    assert (hourly_pdf.forecast - hourly_pdf.actual).abs().mean() <= 0.85 * (
        hourly_pdf.route.map(route_means) - hourly_pdf.actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (effects.server_error_risk, "risk"),
        (effects.expected_response_times, "expected_time"),
    ],
)
def test_predictions_have_no_label_leakage_and_cover_unseen_routes(
    spark, model, prediction
):
    history = [
        access_line(n, f"/p{n % 3}", 500 if n % 7 == 0 else 200, rt=n % 3)
        for n in range(60)
    ]

    def predict(status, response_time):
        holdout_lines = [
            access_line(100, url, status, response_time)
            for url in ("/p0", "/never-seen")
        ]
        scored_df = model(
            records.requests(
                make_lines_df(spark, {ACCESS_FILE: history + holdout_lines})
            ),
            at(100),
        )
        return dict(collect_rows(scored_df, "pos", prediction))

    baseline = predict(200, 0)
    assert len(baseline) == 2 and all(0 <= value <= 1 for value in baseline.values())
    assert predict(500, 99) == pytest.approx(baseline)


def test_requests_after_cutoff_change_actuals_but_not_forecast(spark):
    history = [access_line(-3600 * n) for n in range(1, 150)] + [
        access_line(-(10**8), "/old")
    ] * 100

    def forecast_hourly(holdout_lines):
        forecast_df = forecast.traffic_forecast(
            records.requests(
                make_lines_df(spark, {ACCESS_FILE: history + holdout_lines})
            ),
            at(0),
        )
        return np.array([row[2:] for row in collect_rows(forecast_df)])

    no_traffic = forecast_hourly([])
    with_traffic = forecast_hourly([access_line(0)] * 50 + [access_line(7 * 86_400)])
    assert len(no_traffic) == 2 * 168 and (
        no_traffic[:, 0].sum(),
        with_traffic[:, 0].sum(),
    ) == (0, 50)
    assert with_traffic[:, 1] == pytest.approx(no_traffic[:, 1])


def test_forecast_downweights_old_days_and_ignores_clock_reset_timestamps(spark):
    history = [access_line(-3600 * n) for n in range(1, 35 * 24)]
    history += [access_line(-3600 * n, "/old") for n in range(29 * 24, 35 * 24)]
    history += [access_line(-3600 * n, "/recent") for n in range(1, 6 * 24 + 1)]

    def forecast_weekly_totals(lines):
        forecast_df = forecast.traffic_forecast(
            records.requests(make_lines_df(spark, {ACCESS_FILE: lines})), at(0)
        )
        return dict(collect_rows(forecast_df.groupBy("route").sum("forecast")))

    totals = forecast_weekly_totals(history)
    assert 0 < totals["/old"] < totals["/recent"] < totals["/"]
    assert forecast_weekly_totals(
        history + [access_line(-8 * 10**8 - 86_400 * n) for n in range(99)]
    ) == pytest.approx(totals)


def test_segments_explain_at_least_half_of_the_variance(requests):
    clients_pdf = segments.client_segments(requests).toPandas()
    features = clients_pdf[["client_error_share", "post_share"]].join(
        np.log(clients_pdf[["requests", "paths"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(clients_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clients_pdf.segment) == set(range(5))
    assert within_cluster_sse <= 0.5 * (features**2).to_numpy().sum()


def test_similar_clients_are_assigned_to_same_segment(spark):
    lines = [
        access_line(ip=f"10.0.0.{n}", status=404 if n < 2 else 200) for n in range(7)
    ]
    clients_df = segments.client_segments(
        records.requests(make_lines_df(spark, {ACCESS_FILE: lines}))
    )
    labels = [segment for _, segment in collect_rows(clients_df, "ip", "segment")]
    assert labels == [labels[0]] * 2 + [1 - labels[0]] * 5


def test_mined_templates_match_ground_truth_and_reconstruct_messages(spark):
    rng = random.Random(6)
    words = ["oak", "elm", "ash", "fir", "yew", "box"]
    expected_templates = {
        None: "",
        "server started": "server started",
        "server stopped": "server stopped",
    }
    for _ in range(60):
        expected_templates[
            f"lookup for {rng.choice(words)} gave {rng.randrange(99)} hits"
        ] = "lookup for <*> gave <*> hits"
        expected_templates[f"moved {rng.choice(words)} next to {rng.choice(words)}"] = (
            "moved <*> next to <*>"
        )
    messages = [*expected_templates, *expected_templates, "server xyzzy started"]
    expected_templates[messages[-1]] = "server <*> started"

    events_df = records.events(
        make_lines_df(
            spark, {APP_FILE: [app_line(message=message) for message in messages]}
        )
    )
    mined_rows = collect_rows(
        templates.mine_message_templates(events_df), "pos", "template", "parameters"
    )
    for message, (_, template, parameters) in zip(messages, mined_rows, strict=True):
        assert template == expected_templates[message]
        assert template.replace("<*>", "{}").format(*json.loads(parameters)) == (
            message or ""
        )


def test_injected_anomalous_sessions_are_flagged_with_correct_aspect(spark):
    rng = random.Random(8)
    journey = ["home", "browse", "view", "basket", "pay", "done"]

    def make_session_lines(
        session_id, actions=journey, gap_seconds=30.0, error_rate=0.02
    ):
        times = np.cumsum([gap_seconds * rng.lognormvariate(0, 0.3) for _ in actions])
        levels = ["ERROR" if rng.random() < error_rate else "INFO" for _ in actions]
        return [
            app_line(*event, session_id=session_id)
            for event in zip(times, actions, levels)
        ]

    lines = [line for i in range(400) for line in make_session_lines(f"normal{i}")]
    lines += (
        make_session_lines("backwards", journey[::-1])
        + make_session_lines("robot", gap_seconds=0.01)
        + make_session_lines("failing", error_rate=1)
    )
    scores_df = unusual.unusual_sessions(
        records.events(make_lines_df(spark, {APP_FILE: lines}))
    )
    ranked_rows = sorted(
        collect_rows(scores_df, "score", "session_id", "main_aspect", "is_unusual")
    )
    expected_anomalies = {
        ("backwards", "order", True),
        ("robot", "timing", True),
        ("failing", "error", True),
    }
    assert {row[1:] for row in ranked_rows[-3:]} == expected_anomalies
    assert sum(row[3] for row in ranked_rows[:-3]) <= 4


def test_injected_root_cause_ranks_first(spark):
    rng = random.Random(9)
    lines_by_file = {APP_FILE: []}
    for i in range(3000):
        second = 2 * i // 3
        host = rng.choice(["web-1", "web-2"])
        path = rng.choice(["/pay", "/pay", "/find"])
        in_outage = 600 <= second < 1200 and (host, path) == ("web-2", "/pay")
        failed = in_outage or rng.random() < 0.02
        ip = f"10.0.{i // 250}.{i % 250}"
        line = access_line(
            second,
            path,
            500 if failed else 200,
            ip=ip,
            agent=rng.choice(["a/1", "b/2"]),
        )
        lines_by_file.setdefault(f"logs/2025-03-03/{host}/access.log", []).append(line)
        if failed:
            error = {"type": "StoreDown" if in_outage else "Glitch"}
            lines_by_file[APP_FILE].append(
                app_line(
                    second,
                    level="ERROR",
                    metadata={"ip": ip, "endpoint": path},
                    error=error,
                )
            )

    causes_df = root_causes.incident_root_causes(
        records.counted(make_lines_df(spark, lines_by_file))
    )
    top_causes = collect_rows(
        causes_df.where("cause_rank = 1"),
        "started_at",
        "ended_at",
        *root_causes.DIMENSIONS,
    )
    assert top_causes == [(at(600), at(1200), "web-2", "/pay", "*", "StoreDown")]
