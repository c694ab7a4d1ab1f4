"""URL host extraction and canonicalization. Malformed URLs never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    sort_array,
    split,
    when,
)

from tellerlake.functions import ColumnOrName, as_column

# Captures the scheme, host, port, path and query of an absolute URL. User info and the fragment are ignored.
_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)

# Tracking parameters identify the traffic source rather than the requested resource.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercased host without a trailing dot, or null if there is no host."""
    return nullif(rtrim(lower(_extract_url_part(url, _HOST)), lit(".")), lit(""))


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if there is no host.

    The scheme and host are lowercased, an empty path becomes ``/`` and query parameters are sorted.
    User info, default ports, tracking parameters and the fragment are dropped.
    """
    scheme = lower(_extract_url_part(url, _SCHEME))
    port = _extract_url_part(url, _PORT)
    path = _extract_url_part(url, _PATH)
    has_custom_port = (port != "") & ~concat_ws(":", scheme, port).isin(
        "http:80", "https:443"
    )
    raw_params = split(_extract_url_part(url, _QUERY), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    base_url = concat(
        scheme,
        lit("://"),
        concat_ws(":", url_host(url), when(has_custom_port, port)),
        coalesce(nullif(path, lit("")), lit("/")),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(url_host(url).isNotNull(), concat_ws("?", base_url, query))


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(rtrim(as_column(url)), _URL_PATTERN, group)
