"""HTML handling with built-in regular-expression functions.

Pages are read the way an HTML parser would for the parts the jobs need:
comments, scripts and styles are not markup, ``<meta>`` attributes may come in
any order, case and quoting, and entity references in values are decoded.
Everything here is a JVM-side expression; no page leaves the executors.
"""

from __future__ import annotations

import functools
import json
from html.entities import html5

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelink.functions.reuse import by_column_name

# One start or end tag; values may be quoted and then hold '>', and a bare value may hold quotes.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>"""

# Comments, scripts, styles (each possibly unclosed) and tags from left to right; <meta> tags are group 1.
MARKUP = (r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"
          rf"|(<meta\s{TAG_REST})|</?[a-z]{TAG_REST}")

# One name=value attribute, the value double-quoted, single-quoted or bare.
ATTRIBUTE = r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""

# A character reference after its ampersand: hexadecimal, decimal, or named with its semicolon.
REFERENCE = r"^#[xX]0*([0-9A-Fa-f]+);?|^#0*([0-9]+);?|^([A-Za-z][A-Za-z0-9]*;)"

# Names that are also read without a semicolon, the longest first. In attributes none that a letter, digit or '=' follows.
OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
OPEN_REFERENCE, OPEN_IN_ATTRIBUTE = f"^({OPEN_NAMES})", f"^({OPEN_NAMES})(?![=A-Za-z0-9])"

# What browsers show for the control characters 128 to 159: those of Windows-1252, where it has one.
WINDOWS_CHARACTERS = [bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)]

# Tags that survive cleaning of a client label, written lower-case without attributes.
SIMPLE_TEXT_TAGS = ("b", "em", "i", "strong", "u")


@functools.cache
def _named_characters(application: str) -> Column:
    """The characters that HTML names, by name with its semicolon if it needs one."""
    return F.from_json(F.lit(json.dumps(html5)), "map<string,string>")


def _character(digits: Column, base: int) -> Column:
    """The character of a code point written in ``base`` without leading zeros; the replacement character for one that is none."""
    code = F.when(F.length(digits) > 7, -1).otherwise(F.conv(digits, base, 10).cast("int"))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return (F.when(code.between(128, 159), F.get(F.lit(WINDOWS_CHARACTERS), code - 128))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")))


def decode_entities(text: Column, attribute: bool = False) -> Column:
    """Replace every character reference once, in one pass; unknown ones stay as they are.

    Some names need no semicolon. In an ``attribute`` they do before a letter,
    digit or '=', so that links with parameters such as '&copy=' stay intact.
    """
    names = _named_characters(SparkContext._active_spark_context.applicationId)

    def decoded(part: Column) -> Column:
        whole = F.regexp_extract(part, REFERENCE, 0)
        hexadecimal, decimal, name = (F.regexp_extract(part, REFERENCE, group) for group in (1, 2, 3))
        character = (F.when(hexadecimal != "", _character(hexadecimal, 16)).when(decimal != "", _character(decimal, 10))
                     .when(name != "", F.try_element_at(names, name)))
        opened = F.regexp_extract(part, OPEN_IN_ATTRIBUTE if attribute else OPEN_REFERENCE, 1)
        return F.coalesce(F.concat(character, F.substring(part, F.length(whole) + 1, F.length(part))),
                          F.when(opened != "", F.concat(F.try_element_at(names, opened), F.substring(part, F.length(opened) + 1, F.length(part)))),
                          F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.when(~F.contains(text, F.lit("&")), text).otherwise(
        F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), decoded), "")))


def _attribute_values(tag: Column) -> tuple[Column, Column]:
    names = F.transform(F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 1), lambda n: F.lower(n))
    double = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 2)
    single = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 3)
    bare = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 4)
    values = F.zip_with(F.zip_with(double, single, lambda a, b: F.concat(a, b)), bare, lambda a, b: F.concat(a, b))
    return names, values


def _first_attribute(names: Column, values: Column, name: str) -> Column:
    return F.get(values, F.array_position(names, F.lit(name)).cast("int") - 1)


@by_column_name
def meta_properties(html: Column) -> Column:
    """Array of struct(property, content) for every real ``<meta>`` with a property attribute.

    Elements are in document order. ``property`` is the decoded value lower-cased;
    ``content`` is the decoded value, '' when the attribute is missing. ``name=``
    attributes never count.
    """
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(MARKUP), 1), "")

    # One transform per step: within a single one, every use of an attribute would search the tag again.
    def attributes(tag: Column) -> Column:
        names, values = _attribute_values(tag)
        return F.struct(names.alias("names"), values.alias("values"))

    def raw(tag: Column) -> Column:
        return F.struct(_first_attribute(tag["names"], tag["values"], "property").alias("property"),
                        F.coalesce(_first_attribute(tag["names"], tag["values"], "content"), F.lit("")).alias("content"))

    def decoded(tag: Column) -> Column:
        return F.struct(F.lower(decode_entities(tag["property"], attribute=True)).alias("property"),
                        decode_entities(tag["content"], attribute=True).alias("content"))

    named = F.filter(F.transform(F.transform(tags, attributes), raw), lambda m: m["property"].isNotNull())
    return F.transform(named, decoded)


def meta_content(meta: Column, prop: str) -> Column:
    """Content of the first element of ``meta`` whose property equals ``prop`` ignoring case."""
    return F.get(F.filter(meta, lambda m: m["property"] == F.lit(prop.lower())), 0)["content"]


@by_column_name
def clean_label(source: Column) -> Column:
    """Clean a client label as simple text.

    b, em, i, strong and u stay, lower-case and without attributes; script and
    style elements vanish with their content; other tags vanish but keep their
    text. Entities are decoded and the text re-escaped (& < >), white-space runs
    become one space and the ends are trimmed.
    """
    out = F.regexp_replace(source, r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)", "")
    for tag in SIMPLE_TEXT_TAGS:
        out = F.regexp_replace(out, rf"(?i)<{tag}(?:\s{TAG_REST}|>)", f"\u0001{tag}\u0002")
        out = F.regexp_replace(out, rf"(?i)</{tag}\s*>", f"\u0001/{tag}\u0002")
    out = F.regexp_replace(out, rf"</?[A-Za-z]{TAG_REST}|<[!?][^>]*>", "")
    out = decode_entities(out)
    out = F.replace(out, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit(" "), F.lit("&nbsp;"))
    out = F.regexp_replace(out, "\u0001", "<")
    out = F.regexp_replace(out, "\u0002", ">")
    return F.btrim(F.regexp_replace(out, r"\s+", " "), F.lit(" "))


def playlist_creator(full_title: Column) -> Column:
    """First ASCII word followed by white space and 'on' in a playlist title, or null."""
    found = F.regexp_extract(full_title, r"([A-Za-z0-9_]+)(?=\s+on)", 1)
    return F.when(found != "", found)
