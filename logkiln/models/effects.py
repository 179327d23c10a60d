"""Predict a request's failure probability and expected response time.

Both models are additive on a log scale: an intercept plus one effect per feature value. Effects are fitted one
feature at a time on the residuals of the previous features, and are shrunk towards zero where data is sparse.
An unseen route therefore falls back to its section, and an unseen section to the site-wide baseline. Training
scans the requests once and then uses aggregates per feature combination; the effects remain DataFrames, so
there is no limit on the number of routes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from logkiln.functions import urls
from logkiln.functions.times import hour_of_day, timestamp_literal
from logkiln.operators.records import LOG_ORDER, filter_timestamped
from logkiln.scratch import materialize, materialize_with_metric

# Pseudo-counts for shrinkage: each effect is fitted as if this many extra failures or requests matched the prediction.
PRIOR_FAILURES = 5.0
PRIOR_REQUESTS = 3.0

# Added to response times before taking logarithms, since many are logged as 0.
TIME_OFFSET = 0.001


def add_features(requests: DataFrame) -> DataFrame:
    """Add the derived feature columns. All are known at request time, so nothing leaks from the response."""
    return requests.withColumns(
        {
            "section": urls.extract_section("route"),
            "software": urls.extract_agent_product("agent"),
            "hour": hour_of_day("event_time"),
        }
    )


@dataclass(frozen=True)
class EffectsModel:
    """An additive model: an intercept and, per feature, a lookup table from feature value to ``effect``."""

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        totals: DataFrame,
        features: list[str],
        intercept: float,
        effect_agg: Column,
    ) -> EffectsModel:
        """Fit the features in order. ``effect_agg`` aggregates one feature value's totals, given their current ``score``."""
        model = cls(intercept, {})
        for feature in features:
            effects_df = materialize(
                model.with_score(totals)
                .groupBy(feature)
                .agg(effect_agg.alias("effect"))
            )
            model = cls(intercept, model.effects | {feature: effects_df})
        return model

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: the intercept plus the effects of the row's feature values. Unseen values contribute zero."""
        df = df.withColumn("score", lit(self.intercept))
        for feature, effects_df in self.effects.items():
            df = df.join(effects_df, feature, "left").withColumn(
                "score", expr("score + zeroifnull(effect)")
            )
            df = df.drop("effect")
        return df


def fit_failure_model(requests: DataFrame) -> EffectsModel:
    """Fit the log server error rate. ``requests`` must have the columns from ``add_features``."""
    features = ["section", "route", "method", "software"]
    totals, base_rate = materialize_with_metric(
        requests.groupBy(*features).agg(
            count("*").alias("n"), count_if(urls.is_server_error()).alias("failures")
        ),
        expr("(zeroifnull(sum(failures)) + 0.5d) / (zeroifnull(sum(n)) + 1)"),
    )
    observed = F.sum("failures")
    expected = expr("sum(n * exp(score))")
    effect_agg = log((observed + PRIOR_FAILURES) / (expected + PRIOR_FAILURES))
    return EffectsModel.fit(totals, features, math.log(base_rate), effect_agg)


def fit_response_time_model(requests: DataFrame) -> EffectsModel:
    """Fit the mean log response time, which is robust to a few slow outliers."""
    features = ["section", "route", "method", "hour"]
    log_time = log(col("response_time") + TIME_OFFSET)
    # Values with more than 308 digits parse as infinity, so exclude them from training.
    requests = requests.filter(col("response_time") < math.inf)
    totals, mean_log_time = materialize_with_metric(
        requests.groupBy(*features).agg(
            count("*").alias("n"), F.sum(log_time).alias("log_time")
        ),
        expr("coalesce(sum(log_time) / sum(n), 0d)"),
    )
    effect_agg = expr("sum(log_time - n * score)") / (F.sum("n") + PRIOR_REQUESTS)
    return EffectsModel.fit(totals, features, mean_log_time, effect_agg)


def _train_test_split(
    requests: DataFrame, cutoff: datetime, label_col: str
) -> tuple[DataFrame, DataFrame]:
    is_test = (col("event_time") >= timestamp_literal(cutoff)).alias("is_later")
    columns = [
        *LOG_ORDER,
        "section",
        "route",
        "method",
        "software",
        "hour",
        label_col,
        is_test,
    ]
    features_df = materialize(
        add_features(filter_timestamped(requests)).select(*columns)
    )
    return features_df.filter("not is_later"), features_df.filter("is_later")


def server_error_risk(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on requests before ``cutoff``; return the predicted ``risk`` and actual ``failed`` flag for the rest."""
    train_df, test_df = _train_test_split(requests, cutoff, "status")
    risk = least(exp("score"), lit(1.0))
    scored_df = fit_failure_model(train_df).with_score(test_df)
    return scored_df.select(
        *LOG_ORDER, urls.is_server_error().alias("failed"), risk.alias("risk")
    )


def expected_response_times(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on requests before ``cutoff``; predict the ``expected_time`` in seconds for the rest."""
    train_df, test_df = _train_test_split(requests, cutoff, "response_time")
    expected_time = greatest(exp("score") - TIME_OFFSET, lit(0.0))
    scored_df = fit_response_time_model(train_df).with_score(test_df)
    return scored_df.select(
        *LOG_ORDER, "route", "response_time", expected_time.alias("expected_time")
    )
