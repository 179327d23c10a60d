"""Helpers for inspecting a job's shuffles and sorts when its tables are too large to broadcast."""

import base64
import random
from unittest import mock

from pyspark.sql import DataFrameWriter

from logkiln.session import settings

# With AQE disabled, the physical plan is a single tree and omits the shuffle that rebalances output files.
_NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_incompressible_texts(count, length):
    """Generate random test strings that shuffle compression cannot shrink."""
    rng = random.Random(1)
    return [
        base64.b64encode(rng.randbytes(length)).decode()[:length] for _ in range(count)
    ]


def _flatten_plan(node):
    children = node.children()
    return [
        node,
        *(
            descendant
            for index in range(children.size())
            for descendant in _flatten_plan(children.apply(index))
        ),
    ]


def run_and_capture_plan_nodes(spark, job):
    """Run ``job`` and return its DataFrame and the physical plan nodes, including those of intermediate writes."""
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def execute(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plan_nodes.extend(_flatten_plan(execution.executedPlan()))

    def execute_and_write(writer, *args, **kwargs):
        execute(writer._df)
        original_write(writer, *args, **kwargs)

    with settings(spark, _NO_BROADCAST_NO_AQE_CONF), mock.patch.object(
        DataFrameWriter, "parquet", execute_and_write
    ):
        execute(result_df := job())
    return result_df, plan_nodes


def sum_shuffle_bytes(plan_nodes):
    metrics = (node.metrics().get("shuffleBytesWritten") for node in plan_nodes)
    return sum(metric.get().value() for metric in metrics if metric.isDefined())
