"""URL keys and hosts.

URL key of an http(s) URL: the scheme, any ``#fragment`` and any ``:port``
dropped, the host lower-cased, path and query kept as written, an empty path
made ``/``.  ``https://WWW.A.example:8080/x?y#z`` has the key
``www.a.example/x?y``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, authority (host and optional port) and the rest up to any fragment.
URL_PATTERN = r"(?s)^(?i:https?)://([^/?#]*)([^#]*)"


def _parts(url: Column):
    authority = F.regexp_extract(url, URL_PATTERN, 1)
    rest = F.regexp_extract(url, URL_PATTERN, 2)
    host = F.lower(F.regexp_replace(authority, r":[0-9]*\z", ""))
    return host, rest


def is_http_url(url: Column) -> Column:
    return F.coalesce(url.rlike(r"^(?i:https?)://"), F.lit(False))


def url_key(url: Column) -> Column:
    """URL key of an http(s) URL; null for anything else."""
    host, rest = _parts(url)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(is_http_url(url), F.concat(host, path))


def url_host(url: Column) -> Column:
    """Lower-cased host of an http(s) URL, without port; null for anything else."""
    host, _ = _parts(url)
    return F.when(is_http_url(url), host)


def key_host(key: Column) -> Column:
    """Host part of a URL key: its text before the first ``/``."""
    return F.substring_index(key, "/", 1)
