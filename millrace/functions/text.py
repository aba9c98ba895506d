"""Column expressions for words and lines of text.

Word rule used by every text job: put the text in Unicode NFC, lower-case it
with the locale-independent Unicode mapping, and take each maximal run of
letters (general category L*) and marks (M*).  Everything else separates
words.

NFC has no JVM-side SQL function, so it is the one step done in Python, as an
Arrow-batched pandas UDF.  It gets only the few characters of a text that NFC
can change, so that its memory doesn't grow with the texts.  Lower-casing and tokenizing stay in the JVM
(``lower`` uses Java's full, context-aware mapping, e.g. a final capital
sigma becomes a final small sigma) inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import pyudf

# A word: a maximal run of Unicode letters and marks (Java regex syntax).
WORD_PATTERN = r"[\p{L}\p{M}]+"


# Characters that NFC may change or join to the one before: marks, those that a newer Unicode version
# may have made marks, parts of Hangul syllables, and letters and signs with another standard form.
_UNSETTLED = (
    r"\p{M}\p{Cn}\u0374-\u0387\u0958-\u095F\u09DC-\u09DF\u0A33-\u0A36\u0A59-\u0A5E\u0B5C\u0B5D\u0F43-\u0F69"
    r"\u1100-\u11FF\u1F71-\u1F7D\u1FBB-\u2001\u2126-\u212B\u2329\u232A\u2ADC\uF900-\uFAFF\uFB1D-\uFB4F"
    r"\x{1D15E}-\x{1D164}\x{1D1BB}-\x{1D1C0}\x{2F800}-\x{2FA1F}"
)
# All of them are above U+02FF, so one comparison settles most characters.
_UNSETTLED = rf"[\u0300-\x{{10FFFF}}&&[{_UNSETTLED}]]"
# A run of them with the character they may join.
NFC_PATTERN = f"(?s)(?:(?!{_UNSETTLED}).)?{_UNSETTLED}+"

_nfc_parts = F.pandas_udf(pyudf.nfc_parts, T.ArrayType(T.StringType()))


def replace_parts(text: Column, pattern: str, replaced: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced in order; as it is where ``replaced`` is null."""
    between = F.split(text, pattern, -1)
    joined = F.array_join(F.zip_with(between, replaced, lambda b, r: F.concat(b, F.coalesce(r, F.lit("")))), "")
    return F.when(replaced.isNotNull(), joined).otherwise(text)


def nfc(text: Column | str) -> Column:
    """Unicode NFC of each string; nulls stay null."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.when(t.rlike(_UNSETTLED), F.regexp_extract_all(t, F.lit(NFC_PATTERN), 0))
    return replace_parts(t, NFC_PATTERN, _nfc_parts(parts))


def normalized(text: Column | str) -> Column:
    """NFC, then locale-independent lower case."""
    return F.lower(nfc(F.col(text) if isinstance(text, str) else text))


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; empty for null or empty text."""
    return F.coalesce(
        F.regexp_extract_all(normalized(text), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def words_of_normalized(norm_text: Column) -> Column:
    """Words of text that is already NFC and lower-cased."""
    return F.coalesce(
        F.regexp_extract_all(norm_text, F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def split_lines(body: Column | str) -> Column:
    """Lines of ``body``: split at LF, one trailing CR removed from each piece.

    A final empty piece after the last line ending is not a line, and a null
    or empty body has no lines.  The result is an array, so that
    ``posexplode`` numbers lines from 0 in file order.
    """
    b = F.col(body) if isinstance(body, str) else body
    pieces = F.split(b, "\n", -1)
    # Drop the empty piece that follows a final line ending.
    trimmed = F.when(
        b.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    no_cr = F.transform(trimmed, lambda s: F.regexp_replace(s, r"\r\z", ""))
    return F.when(b.isNull() | (b == ""), F.array().cast("array<string>")).otherwise(no_cr)


def utf8_length(text: Column | str) -> Column:
    """Number of UTF-8 bytes of a string."""
    t = F.col(text) if isinstance(text, str) else text
    return F.octet_length(t).cast("bigint")
