"""Map-side pre-aggregation of well-formed lines, so that Spark receives a few rows per file instead of one per line.

This module only counts. Any line that is not clearly a valid request or event is passed through to
``records.classify``, as is every application error. ``summaries.summaries`` accepts and merges both row types.

Arrow processes a whole batch at a time, and its RE2 regexes run in linear time.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json

from logkiln.functions import access_format, app_format
from logkiln.functions.keys import ACCESS, APP

# A row with a ``facet`` is a partial count: ``hits`` occurrences of ``name`` in that summary facet, the first of them
# at ``pos``. Rows of the ``counts`` facet also carry their latency sum, in ``millionths``.
PARTIAL_COUNTS_SCHEMA = "source_file string, pos bigint, line string, facet string, name string, hits bigint, millionths bigint"
MILLION = 10**6

_ROW_SCHEMA = pa.schema(
    {
        "passage": pa.int64(),
        "pos": pa.int64(),
        "line": pa.string(),
        "facet": pa.string(),
        "name": pa.string(),
        "hits": pa.int64(),
        "millionths": pa.int64(),
    }
)


def _request_pattern(method_char_class: str, url_char_class: str) -> str:
    """Build the access log regex with replacements for ``\\w`` and ``\\S``, which are ASCII-only in RE2."""
    named_groups = ("url", "status", "response_time")
    group_prefixes = (
        f"(?P<{name}>" if name in named_groups else "(?:"
        for name in access_format.CAPTURE_GROUPS
    )
    pattern = re.sub(r"\(", lambda _: next(group_prefixes), access_format.LINE_PATTERN)
    return "^" + pattern.replace(r"\w", method_char_class).replace(
        r"\S", url_char_class
    )


_STRICT_REQUEST_REGEX = _request_pattern(r"\w", r"[^\p{Z}\t-\r\x{85}]")
_LOOSE_REQUEST_REGEX = _request_pattern("[^ ]", "[^ ]")


def _comma_separated_pattern(item: str) -> str:
    return f" *(?:{item} *(?:, *{item} *)*)?"


def _json_object_pattern(value: str) -> str:
    return r"\{" + _comma_separated_pattern(rf'"[^"\\\x00-\x1f]*" *: *{value}') + r"\}"


# Match a JSON object of scalars, flat objects and flat arrays, with no escaped keys, surrogates, exponents or huge numbers.
_JSON_STRING_REGEX = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u(?:[0-9a-cefA-CEF][[:xdigit:]]|[dD][0-7])[[:xdigit:]]{2})*"'
_JSON_SCALAR_REGEX = (
    rf"(?:{_JSON_STRING_REGEX}|-?(?:0|[1-9][0-9]{{0,18}})(?:\.[0-9]+)?|true|false|null)"
)
_STRICT_OBJECT_REGEX = (
    "^"
    + _json_object_pattern(
        rf"(?:{_JSON_SCALAR_REGEX}|{_json_object_pattern(_JSON_SCALAR_REGEX)}|\[{_comma_separated_pattern(_JSON_SCALAR_REGEX)}\])"
    )
    + r"\r?$"
)

# The fields to aggregate, and a regex that detects objects where one of them may be duplicated or have the wrong type.
_EVENT_SCHEMA = pa.schema(
    {"level": pa.string(), "action": pa.string(), "duration_ms": pa.float64()}
)
_IRREGULAR_FIELD_REGEX = "|".join(
    [
        '"(?:level|action)" *: *[^ "]',
        '"duration_ms" *: *[^ 0-9-]',
        *(f'"{name}".*"{name}"' for name in _EVENT_SCHEMA.names),
    ]
)


def tallied(chunks: pa.Table, lines: pa.Table, top_urls: int) -> pa.Table:
    """Replace the well-formed ``lines`` of the given file ``chunks`` with partial counts and pass the rest through.

    Each line has ``pos``, ``line`` and ``passage``, the index of its chunk. The result follows
    ``PARTIAL_COUNTS_SCHEMA``, with ``passage`` in place of ``source_file``. Each chunk has a ``log_type`` and an
    ``is_whole`` flag, set if it covers its entire file. For such a file, only the ``top_urls`` most requested URLs
    are kept, plus any URL whose count a pass-through line may increase.
    """
    log_types = chunks["log_type"].take(lines["passage"])
    is_access, is_app = (
        pc.equal(log_types, log_type).fill_null(False) for log_type in (ACCESS, APP)
    )
    requests, raw_access_lines = _parse_requests(lines.filter(is_access))
    events, raw_app_lines = _events(lines.filter(is_app))
    tables = [
        _ROW_SCHEMA.empty_table(),
        _count_by_facet(requests, "counts", "status"),
        _prune_rare_urls(
            _count_by_facet(requests, "top_urls", "url"),
            chunks["is_whole"].to_numpy(),
            raw_access_lines,
            top_urls,
        ),
        _count_by_facet(events, "counts", "level"),
        _count_by_facet(events, "actions", "action"),
        raw_access_lines,
        raw_app_lines,
        lines.filter(pc.invert(pc.or_(is_access, is_app))),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _parse_requests(lines: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Parse the well-formed requests, and return them along with the remaining raw lines."""
    groups = pc.extract_regex(lines["line"], _STRICT_REQUEST_REGEX)
    url, status, seconds = (
        pc.struct_field(groups, name) for name in ("url", "status", "response_time")
    )
    is_number = pc.match_substring_regex(seconds, r"^[0-9]{1,18}(?:\.[0-9]{1,18})?$")
    return _divided(
        lines,
        pc.if_else(is_number, seconds, None).cast(pa.float64()),
        url=url,
        status=status,
    )


def _events(lines: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Parse the well-formed non-ERROR events, and return them along with the remaining raw lines."""
    content = lines["line"].cast(pa.binary())
    is_object, is_irregular = (
        pc.match_substring_regex(content, pattern)
        for pattern in (_STRICT_OBJECT_REGEX, _IRREGULAR_FIELD_REGEX)
    )
    is_well_formed = pc.and_not(is_object, is_irregular).fill_null(False)
    well_formed = lines.filter(is_well_formed)
    fields = (
        _parse_json_fields(well_formed["line"].combine_chunks())
        if len(well_formed)
        else _EVENT_SCHEMA.empty_table()
    )
    level = fields["level"].fill_null(app_format.DEFAULT_LEVEL)
    action = fields["action"].fill_null(app_format.DEFAULT_ACTION)
    duration = pc.if_else(
        pc.equal(level, app_format.ERROR_LEVEL),
        None,
        fields["duration_ms"].fill_null(0.0),
    )
    events, raw_lines = _divided(well_formed, duration, level=level, action=action)
    return events, pa.concat_tables(
        [raw_lines, lines.filter(pc.invert(is_well_formed))]
    )


def _parse_json_fields(json_lines: pa.Array) -> pa.Table:
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(json_lines)], json_lines), "\n"
    )[0].as_buffer()
    return json.read_json(
        pa.BufferReader(buffer),
        json.ReadOptions(use_threads=False, block_size=buffer.size + 1),
        json.ParseOptions(
            explicit_schema=_EVENT_SCHEMA, unexpected_field_behavior="ignore"
        ),
    )


def _divided(
    lines: pa.Table, latency: pa.ChunkedArray, **fields: pa.ChunkedArray
) -> tuple[pa.Table, pa.Table]:
    """Split lines into records whose ``latency`` sums exactly (a small integer number of millionths) and the rest."""
    millionths = pc.round(pc.multiply(latency, MILLION))
    is_exact = pc.and_(
        pc.less(pc.abs(latency), MILLION),
        pc.equal(pc.divide(millionths, MILLION), latency),
    )
    is_exact = is_exact.fill_null(False)
    millionths = pc.if_else(is_exact, millionths, 0.0).cast(pa.int64())
    records = pa.table(
        {
            "passage": lines["passage"],
            "pos": lines["pos"],
            "millionths": millionths,
            **fields,
        }
    )
    return records.filter(is_exact), lines.filter(pc.invert(is_exact))


def _count_by_facet(records: pa.Table, facet: str, field: str) -> pa.Table:
    aggregates = [("pos", "min"), ("pos", "count"), ("millionths", "sum")]
    renames = {
        field: "name",
        "pos_min": "pos",
        "pos_count": "hits",
        "millionths_sum": "millionths",
    }
    counts = (
        records.group_by(["passage", field], use_threads=False)
        .aggregate(aggregates)
        .rename_columns(renames)
    )
    counts = counts.append_column("facet", pa.repeat(facet, len(counts)))
    return counts if facet == "counts" else counts.drop_columns("millionths")


def _prune_rare_urls(
    url_counts: pa.Table, is_whole: np.ndarray, raw_lines: pa.Table, top_urls: int
) -> pa.Table:
    """Drop URLs that cannot reach the top: in a whole file, a URL absent from ``raw_lines`` gains no more hits."""
    raw_urls = pc.struct_field(
        pc.extract_regex(raw_lines["line"], _LOOSE_REQUEST_REGEX), "url"
    )
    raw_url_groups = pa.table(
        {"passage": raw_lines["passage"], "name": raw_urls}
    ).group_by(["passage", "name"], use_threads=False)
    url_counts = url_counts.join(
        raw_url_groups.aggregate([([], "count_all")]),
        ["passage", "name"],
        use_threads=False,
    )
    url_counts = url_counts.sort_by(
        [("passage", "ascending"), ("hits", "descending"), ("pos", "ascending")]
    )
    chunk_ids = url_counts["passage"].to_numpy()
    rank = np.arange(len(url_counts)) - np.searchsorted(chunk_ids, chunk_ids)
    may_gain_hits = ~is_whole[chunk_ids] | url_counts["count_all"].is_valid().to_numpy()
    return url_counts.drop_columns("count_all").filter(
        pa.array((rank < top_urls) | may_gain_hits)
    )
