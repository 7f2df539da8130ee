"""Extract tags and attributes from malformed HTML.

Saved pages aren't well formed, so Spark's XML functions reject them. These patterns follow the HTML
tokenization rules for tags and never backtrack over consumed text. Matching takes linear time in
the page length and doesn't grow the stack, regardless of where the page is truncated.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
)

# The character references that occur in labels; the ampersand must be decoded last.
CHARACTER_REFERENCES = {
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}

_SPACE = r" \t\n\r\f"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_ATTRIBUTE_SEPARATOR = rf"[{_SPACE}/]*+"
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_TAG_NAME = rf"<[A-Za-z][^{_SPACE}/>]*+"
_TAG_REST = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"

_COMMENT = r"<!(?=--)(?:[^-]++|-(?!->))*+"
_SCRIPT_NAME = rf"(?i:script)(?=[{_SPACE}/>])"
_SCRIPT = rf"<{_SCRIPT_NAME}{_TAG_REST}(?:[^<]++|<(?!/{_SCRIPT_NAME}))*+"


def _tag_prefix_pattern(attribute_name: str) -> str:
    """Build a regex matching a tag from its start through the first attribute name that matches."""
    name = rf"(?i:{re.escape(attribute_name)})(?=[{_SPACE}/>=])"
    return rf"{_TAG_NAME}(?:{_ATTRIBUTE_SEPARATOR}(?!{name}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}{name}"


def _class_attribute_pattern(css_class: str) -> str:
    escaped_class = re.escape(css_class)
    quoted = (rf"{q}(?:[^{q}]*[{_SPACE}])?{escaped_class}[{_SPACE}{q}]" for q in "\"'")
    return rf"{_tag_prefix_pattern('class')}{_EQUALS}(?:{'|'.join(quoted)}|{escaped_class}[{_SPACE}>])"


def _next_tag_pattern(css_class: str) -> str:
    """Build a regex capturing the next tag with `css_class`, skipping comments and scripts."""
    other_tag = (
        rf"(?!{_class_attribute_pattern(css_class)})(?:{_TAG_NAME}{_TAG_REST}|<)"
    )
    return rf"(?:[^<]++|</|{_COMMENT}|{_SCRIPT}|{other_tag})*+({_TAG_NAME}{_TAG_REST}>)"


def extract_tags_by_class(html: Column, css_class: str) -> Column:
    """Extract complete start tags with `css_class` in order, ignoring comments and scripts."""
    return regexp_extract_all(
        coalesce(html, lit("")), lit(rf"\G{_next_tag_pattern(css_class)}"), 1
    )


def extract_nth_tag_by_class(html: Column, css_class: str, n: int) -> Column:
    """Return the nth (1-based) match of `extract_tags_by_class`, or empty or null if missing."""
    return regexp_extract(html, rf"\A(?:{_next_tag_pattern(css_class)}){{{n}}}", 1)


def extract_attribute(tag: Column, name: str) -> Column:
    """Extract an attribute's decoded value from a start tag, or null if the attribute is absent."""
    value_pattern = (
        rf"""(?:{_EQUALS}["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}>]*+))?"""
    )
    value = get(
        regexp_extract_all(
            tag, lit(rf"\A{_tag_prefix_pattern(name)}{value_pattern}"), 1
        ),
        0,
    )
    for entity, character in CHARACTER_REFERENCES.items():
        value = replace(value, lit(entity), lit(character))
    return value
