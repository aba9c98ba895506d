"""The few per-value Python helpers behind the library's pandas UDFs.

They are the steps with no JVM-side SQL function: Unicode NFC, HTML5
character-reference decoding, and percent-decoding that keeps invalid UTF-8
sequences as written.  This module is pickled by value, so executors need no
installed copy of the library to run them.
"""

from __future__ import annotations

import html
import sys
import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEX = frozenset("0123456789abcdefABCDEF")


def _each(parts: pd.Series, change) -> pd.Series:
    """Each string of each list changed; a missing or empty list gives null."""
    return parts.map(lambda found: None if found is None or len(found) == 0 else [change(part) for part in found])


def nfc_parts(parts: pd.Series) -> pd.Series:
    return _each(parts, lambda part: unicodedata.normalize("NFC", part))


def unescape_parts(parts: pd.Series) -> pd.Series:
    return _each(parts, html.unescape)


def _is_hex(s: str) -> bool:
    return len(s) == 2 and s[0] in _HEX and s[1] in _HEX


def percent_decode_one(path):
    """Decode %XX runs whose bytes are valid UTF-8, keep invalid bytes as written, then NFC."""
    if path is None:
        return None
    if "%" in path:
        out = []
        i, n = 0, len(path)
        while i < n:
            if path[i] == "%" and _is_hex(path[i + 1 : i + 3]):
                j = i
                tokens = []
                while path[j : j + 1] == "%" and _is_hex(path[j + 1 : j + 3]):
                    tokens.append(path[j : j + 3])
                    j += 3
                decoded = unquote_to_bytes("".join(tokens)).decode("utf-8", errors="surrogateescape")
                b = 0
                for ch in decoded:
                    if "\udc80" <= ch <= "\udcff":
                        out.append(tokens[b])
                        b += 1
                    else:
                        out.append(ch)
                        b += len(ch.encode("utf-8"))
                i = j
            else:
                out.append(path[i])
                i += 1
        path = "".join(out)
    return unicodedata.normalize("NFC", path)


def percent_decode_series(paths: pd.Series) -> pd.Series:
    return paths.map(percent_decode_one)
