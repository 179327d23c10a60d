"""Column expressions for parsing URLs, IP addresses, HTTP status codes and user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    startswith,
    substring,
    substring_index,
    url_decode,
    when,
)

from logkiln.functions.columns import ColumnOrName

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def extract_path(url: ColumnOrName) -> Column:
    """Return the part of the URL before the first ``?``."""
    return substring_index(url, "?", 1)


def extract_query(url: ColumnOrName) -> Column:
    """Return the query string after the first ``?``, or null if there is none."""
    return get(split(url, r"\?", 2), 1)


def extract_route(url: ColumnOrName) -> Column:
    """Return the path with numeric segments normalized: ``/item/7/reviews?page=2`` becomes ``/item/{id}/reviews``."""
    return regexp_replace(extract_path(url), r"(?<![^/])[0-9]+(?![^/])", "{id}")


def extract_section(route: ColumnOrName) -> Column:
    """Return the route through its second slash: ``/help/`` for any subpage, ``/help`` for the page itself."""
    return regexp_extract(route, r"^/?[^/]*/?", 0)


def form_decode(text: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX`` once. A ``%`` outside a valid escape is preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM emits a single U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    return url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def subnet_of(ip: ColumnOrName) -> Column:
    """Return ``a.b.c.0/24`` for a valid IPv4 address, otherwise ``invalid``."""
    is_valid_ipv4 = regexp_like(
        ip, lit(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z")
    )
    return when(
        is_valid_ipv4, concat(substring_index(ip, ".", 3), lit(".0/24"))
    ).otherwise("invalid")


def extract_agent_product(user_agent: ColumnOrName) -> Column:
    """Return the first product/version token of a user agent."""
    return substring_index(user_agent, " ", 1)


def status_class(status: ColumnOrName = "status") -> Column:
    """Return the status class, such as ``2xx`` or ``5xx``, from the first character of a status string of any length."""
    return concat(substring(status, 1, 1), lit("xx"))


def is_client_error(status: ColumnOrName = "status") -> Column:
    return startswith(status, lit("4"))


def is_server_error(status: ColumnOrName = "status") -> Column:
    return startswith(status, lit("5"))


def is_error(status: ColumnOrName = "status") -> Column:
    return is_client_error(status) | is_server_error(status)
