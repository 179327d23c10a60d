"""Fallback to Python's JSON decoder for the rare inputs that Spark's parsers reject or parse incorrectly.

Spark rejects nesting deeper than 1,000 levels, numbers over 1,000 digits and keys over 50,000 characters, and it
keeps duplicate keys inside a value that is parsed as a string. Decoding here is linear in the input length.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# RFC 8259 allows parsers to limit nesting depth. Each level uses a few hundred bytes of worker memory.
MAX_DEPTH = 250_000


class RawNumber(str):
    """A JSON number kept as its source text, since converting very long numbers takes quadratic time."""


class _RawToken(str):
    """A token that ``to_text`` emits verbatim."""


_TYPE_NAMES = {
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def decode_json_where(
    condition: Column, text: Column, convert: Callable[[Any], list], element_type: str
) -> Column:
    """Decode ``text`` and apply ``convert`` to produce an array of ``element_type``.

    Returns null for invalid JSON and for rows that do not satisfy ``condition``. Only text from matching rows is sent
    to Python workers. Executors must have this package; see ``distribute_package``.
    """
    result_type = DataType.fromDDL(f"array<{element_type}>")
    arrow_type = to_arrow_type(result_type)

    def decode_record(payload: bytes) -> list | None:
        try:
            value = decode(payload.decode(errors="replace"))
        except (ValueError, RecursionError):
            return None
        return convert(value)

    def read_rare_json(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), arrow_type)
        return pa.array(
            [
                None if payload is None else decode_record(payload)
                for payload in batch.to_pylist()
            ],
            arrow_type,
        )

    return arrow_udf(read_rare_json, result_type)(when(condition, text.cast("binary")))


def decode(text: str) -> Any:
    """Decode exactly one strict JSON value or raise ``ValueError``. Duplicate keys keep the last value."""
    decoder = json.JSONDecoder(
        parse_int=_parse_number, parse_float=_parse_number, parse_constant=_parse_number
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # Retry with the pure-Python scanner, which is slower but does not use the C stack.
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(original_limit + 2 * MAX_DEPTH)
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _parse_number(text: str) -> RawNumber:
    if not (text.isascii() and text[-1].isdigit()):
        raise ValueError(f"not a JSON number: {text}")
    return RawNumber(text)


def get_json_type(value: Any) -> str:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object`` for a decoded value."""
    return _TYPE_NAMES[type(value)]


def to_text(value: Any) -> str | None:
    """Return strings and None as is, and other values as compact JSON. Unpaired surrogates become ``?``, as in Spark."""
    if value is None:
        return None
    return (
        (value if isinstance(value, str) else _dump_compact_json(value))
        .encode(errors="replace")
        .decode()
    )


def _dump_compact_json(value: Any) -> str:
    """Serialize to compact JSON without recursion, preserving the source text of numbers."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, (dict, list)):
            is_object = isinstance(value, dict)
            entries = (
                [(key, _RawToken(":"), value[key]) for key in value]
                if is_object
                else zip(value)
            )
            parts = [part for entry in entries for part in (_RawToken(","), *entry)][1:]
            opening, closing = map(_RawToken, "{}" if is_object else "[]")
            stack += [closing, *reversed(parts), opening]
        else:
            is_serialized = isinstance(value, (RawNumber, _RawToken))
            chunks.append(
                value if is_serialized else json.dumps(value, ensure_ascii=False)
            )
    return "".join(chunks)
