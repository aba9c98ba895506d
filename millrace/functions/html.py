"""Expressions over raw HTML: visible text, links and anchor text.

These are pattern rules, not a full HTML parser.  They cover what crawled
pages contain in practice: script and style elements (whose bodies can hold
tag-like text), comments (which can hold links), tags of any case broken over
lines, and character references.  All of it runs as JVM regular expressions
except decoding of named character references, which needs the HTML5 entity
table and is done by an Arrow-batched pandas UDF over the references alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import pyudf
from millrace.functions.text import replace_parts
from millrace.functions.urls import key_host, url_key

# Elements removed with their content, and comments.
HIDDEN_PATTERN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
# Any tag.
TAG_PATTERN = r"(?s)<[^>]*>"
# Character references: named, decimal and hexadecimal.
ENTITY_PATTERN = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);"
# Page text: hidden parts, tags and entities, any case.
MARKUP_PATTERN = HIDDEN_PATTERN + r"|<[^>]*>|" + ENTITY_PATTERN
# An a tag with an href in double or single quotes (the quotes are captured).
LINK_PATTERN = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*')"""
# An a element: its href (with quotes) and its content up to the closing tag, in which other links may begin.
ANCHOR_PATTERN = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*')[^>]*>(?=(.*?)</a\s*>)"""
# The first title element.
TITLE_PATTERN = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
# White space collapsed in extracted text (Unicode spaces and no-break space included).
SPACE_RUN = r"[\s\p{Zs}\x1C-\x1F\x85\u00A0\u2028\u2029]+"


def page_text(html: Column) -> Column:
    """HTML with scripts, styles, comments, tags and entities replaced by one space each."""
    return F.regexp_replace(html, MARKUP_PATTERN, " ")


def without_hidden(html: Column) -> Column:
    """HTML with script and style elements and comments replaced by a space."""
    return F.regexp_replace(html, HIDDEN_PATTERN, " ")


# What may be a character reference, also without its final semicolon.
REFERENCE_PATTERN = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"

_unescape_parts = F.pandas_udf(pyudf.unescape_parts, T.ArrayType(T.StringType()))


def decode_entities(text: Column) -> Column:
    """Decode HTML5 character references (named, decimal, hexadecimal)."""
    parts = F.when(text.contains("&"), F.regexp_extract_all(text, F.lit(REFERENCE_PATTERN), 0))
    return replace_parts(text, REFERENCE_PATTERN, _unescape_parts(parts))


def collapse_spaces(text: Column) -> Column:
    """Runs of white space to one space, ends trimmed."""
    return F.regexp_replace(F.regexp_replace(text, SPACE_RUN, " "), r"^ | \z", "")


def visible_text(html: Column) -> Column:
    """Decoded visible text: hidden parts and tags removed, references decoded, spaces collapsed."""
    stripped = F.regexp_replace(without_hidden(html), TAG_PATTERN, " ")
    return collapse_spaces(decode_entities(stripped))


def title_text(html: Column) -> Column:
    """Decoded text of the first title element outside scripts and comments; null when missing or empty."""
    shown = without_hidden(html)
    raw = F.when(shown.rlike(TITLE_PATTERN), F.regexp_extract(shown, TITLE_PATTERN, 1))
    t = collapse_spaces(decode_entities(F.regexp_replace(raw, TAG_PATTERN, "")))
    return F.when(t != "", t)



def href_target(href: Column, source_host: Column) -> Column:
    """Link target of an href: the URL key of an absolute http(s) href, source host
    plus the href (fragment dropped) for a root-relative one, else null."""
    root_relative = href.startswith("/") & ~href.startswith("//")
    return (
        F.when(href.rlike(r"^(?i:https?)://"), url_key(href))
        .when(root_relative, F.concat(source_host, F.substring_index(href, "#", 1)))
    )


def link_targets(html: Column, source_key: Column) -> Column:
    """Array of link targets of a page (repeats kept), from a tags outside scripts, styles and comments."""
    quoted = F.regexp_extract_all(without_hidden(html), F.lit(LINK_PATTERN), 1)
    host = key_host(source_key)
    targets = F.transform(quoted, lambda q: href_target(F.substring(q, F.lit(2), F.length(q) - 2), host))
    return F.filter(targets, lambda t: t.isNotNull())


def anchors(html: Column, source_key: Column) -> Column:
    """Array of ``struct(target, text)`` for a elements outside scripts, styles and comments.

    ``text`` is the raw element content (tags still in it, references not yet decoded).
    """
    cleaned = without_hidden(html)
    quoted = F.regexp_extract_all(cleaned, F.lit(ANCHOR_PATTERN), 1)
    content = F.regexp_extract_all(cleaned, F.lit(ANCHOR_PATTERN), 2)
    host = key_host(source_key)
    pairs = F.arrays_zip(quoted.alias("q"), content.alias("c"))
    return F.filter(
        F.transform(
            pairs,
            lambda p: F.struct(
                href_target(F.substring(p["q"], F.lit(2), F.length(p["q"]) - 2), host).alias("target"),
                p["c"].alias("text"),
            ),
        ),
        lambda s: s["target"].isNotNull(),
    )
