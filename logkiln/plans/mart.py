"""Incrementally loaded star schema of requests for SQL queries and dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, when

from logkiln.functions import urls
from logkiln.operators import records
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_row_number
from logkiln.plans.tables import select_with_day, daily_table
from logkiln.scratch import materialize, materialize_with_count
from logkiln.sinks.table import Table
from logkiln.sources.folder import filter_lines_by_files

# Maps each dimension to the request column that holds its natural key.
DIMENSIONS = {"client": "ip", "page": "path", "software": "agent"}
MEASURES = [
    *records.LOG_ORDER,
    "event_time",
    "method",
    "status",
    "size",
    "response_time",
]


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension member."""


def _unpivot_dimensions(columns: list[str], value_name: str) -> Column:
    """Unpivot ``columns`` into one row per ``dimension``, with the value in ``value_name``."""
    pairs = zip(DIMENSIONS, columns)
    return inline(
        array(
            *(
                struct(lit(dim).alias("dimension"), F.col(col).alias(value_name))
                for dim, col in pairs
            )
        )
    )


class RequestMart:
    """Star schema in ``<destination>/mart``: ``facts`` partitioned by day and ``members`` partitioned by dimension.

    Each fact has the ``MEASURES`` and a ``<dimension>_id`` foreign key per dimension. The surrogate key ``member_id``
    never changes, so saved queries and extracts stay valid. A member's ``parent`` is the subnet for a client and the
    route for a page.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.facts = daily_table(spark, f"{destination}/mart/facts")
        self.members = Table(
            spark, f"{destination}/mart/members", partition_by=["dimension"]
        )
        self._ids = [f"{dimension}_id" for dimension in DIMENSIONS]

    def load(self, lines: DataFrame, files: DataFrame, load_number: int) -> None:
        """Load the requests from ``files``, replacing any facts previously loaded from them.

        New dimension members are written first, and facts only after their foreign keys are validated. The tables
        therefore stay consistent, and a load can safely be repeated or retried after an interruption.
        """
        files, file_count = materialize_with_count(
            files.select("source_file").distinct()
        )
        requests = records.requests(filter_lines_by_files(lines, files)).select(
            *MEASURES, *DIMENSIONS.values()
        )
        facts = materialize(
            lookup(requests, files, ["source_file"], "left_semi", file_count)
        )
        self._add_members(facts, load_number)
        members = self.members.read()
        member_counts = self._sizes()
        for (dimension, key_column), id_column in zip(DIMENSIONS.items(), self._ids):
            ids = (
                members.filter(F.col("dimension") == dimension)
                .select("member", "member_id")
                .toDF(key_column, id_column)
            )
            facts = lookup(
                facts, ids, [key_column], "left", member_counts.get(dimension, 0)
            )
        self.facts.merge(
            select_with_day(facts, [*MEASURES, *self._ids]),
            remove=files,
            check=partial(self._verify, members),
        )

    def usage(self) -> DataFrame:
        """Return every dimension member with its fact count and latest event time."""
        usage = self.facts.read().select(
            _unpivot_dimensions(self._ids, "member_id"), "event_time"
        )
        usage = usage.groupBy("dimension", "member_id").agg(
            count("*").alias("n"), F.max("event_time").alias("latest")
        )
        columns = ["dimension", "member", "member_id", "parent", "first_load"]
        member_usage = self.members.read().join(
            usage, ["dimension", "member_id"], "left"
        )
        return member_usage.selectExpr(
            *columns, "zeroifnull(n) as requests", "latest as last_seen"
        )

    def _sizes(self) -> dict[str, int]:
        """Return the member count per dimension. IDs are consecutive from 1, so the maximum ID is the count."""
        return dict(self.members.read().groupBy("dimension").max("member_id").collect())

    def _add_members(self, requests: DataFrame, load_number: int) -> None:
        dimension = F.col("dimension")
        member_id = F.col("member_id")
        new_members = requests.select(
            _unpivot_dimensions(list(DIMENSIONS.values()), "member")
        ).distinct()
        if self.members.exists():
            new_members = new_members.join(
                self.members.read(), new_members.columns, "left_anti"
            )
            member_id += sum(
                when(dimension == dim, max_id).otherwise(0)
                for dim, max_id in self._sizes().items()
            )
        parent = when(dimension == "client", urls.subnet_of("member"))
        parent = parent.when(dimension == "page", urls.extract_route("member"))
        new_members = with_row_number(
            new_members, ["dimension"], ["member"], "member_id"
        )
        self.members.merge(
            new_members.withColumns(
                {
                    "member_id": member_id,
                    "parent": parent,
                    "first_load": lit(load_number),
                }
            )
        )

    def _verify(self, members: DataFrame, facts: DataFrame) -> None:
        foreign_keys = facts.select(
            _unpivot_dimensions(self._ids, "member_id")
        ).distinct()
        unique_keys = members.groupBy(*foreign_keys.columns).count().filter("count = 1")
        if violation := foreign_keys.join(
            unique_keys, foreign_keys.columns, "left_anti"
        ).first():
            raise ReferentialIntegrityError(
                f"not exactly one {violation.dimension} has the id {violation.member_id}"
            )
