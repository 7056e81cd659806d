"""Extract the title and description from HTML pages.

Page HTML is by far the largest column, so it is matched in the JVM and only the two short results
are sent to Python for entity decoding. The patterns consume one HTML token at a time and never
backtrack: they run in linear time and stop at the target element.
"""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dateline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML whitespace, listed explicitly because character classes with \s are much slower in Java.
_WHITESPACE = r" \t\n\f\r"
_NAME_END = f"(?=[{_WHITESPACE}/>])"
_ATTRIBUTE_SEPARATOR = f"[{_WHITESPACE}/]*+"
_EQUALS = f"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_UNQUOTED_VALUE = f"[^{_WHITESPACE}>]*+"
_VALUE = f"""(?:"[^"]*+"?+|'[^']*+'?+|{_UNQUOTED_VALUE})"""
_ATTRIBUTE = f"{_ATTRIBUTE_SEPARATOR}[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = f"(?:{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"

# Matches one markup token. Tag-like text inside a token is not treated as a tag.
_MARKUP = "|".join(
    [
        r"<!--(?:-?>|.*?(?:-->|\z))",
        r"<[!?][^>]*+>?+",
        rf"<(?:script|style){_NAME_END}(?:{_ATTRIBUTE})*+[{_WHITESPACE}/]++(?<=/)>",
        rf"<script{_NAME_END}{_ATTRIBUTES}.*?(?=</script{_NAME_END}|\z)",
        rf"<style{_NAME_END}{_ATTRIBUTES}.*?(?=</style{_NAME_END}|\z)",
        rf"</?+[a-z][^{_WHITESPACE}/>]*+{_ATTRIBUTES}>?+",
        r"</[^>]*+>?+",
    ]
)
_HTML_TOKEN = f"[^<]++|{_MARKUP}|<"


def _head_prefix_pattern(element: str) -> str:
    """Build a regex matching everything before the first ``element`` in an explicit ``<head>``."""
    head_start = f"<head{_NAME_END}"
    head_end = f"</head{_NAME_END}"
    skip_to_head = f"(?:(?!{head_start})(?:{_HTML_TOKEN}))*+{head_start}{_ATTRIBUTES}>"
    skip_token = f"(?!{head_end})(?:{_HTML_TOKEN})|{skip_to_head}"
    return rf"(?is)\A{skip_to_head}(?:(?!{element})(?:{skip_token}))*+"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching a tag's attributes through the first attribute name ``name``."""
    name_pattern = f"{_ATTRIBUTE_SEPARATOR}{name}(?=[{_WHITESPACE}/>=])"
    return f"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


_TITLE_TAG = f"<title{_NAME_END}{_ATTRIBUTES}>"
_TITLE_CONTENT = f"(?:(?!</(?:title|head){_NAME_END})(?:{_HTML_TOKEN}))*+"
_TITLE = f"{_head_prefix_pattern(_TITLE_TAG)}{_TITLE_TAG}({_TITLE_CONTENT})"

_IS_DESCRIPTION = (
    f"""{_EQUALS}(?-i:"description"|'description'|description(?=[{_WHITESPACE}>]))"""
)
_DESCRIPTION_TAG = f"<meta{_NAME_END}{_attribute_prefix_pattern('name')}{_IS_DESCRIPTION}{_ATTRIBUTES}>"
_CAPTURED_VALUE = (
    f"""(?:{_EQUALS}["']?+((?<=")[^"]*+|(?<=')[^']*+|{_UNQUOTED_VALUE}))?"""
)
_DESCRIPTION = f"{_head_prefix_pattern(_DESCRIPTION_TAG)}<meta{_attribute_prefix_pattern('content')}{_CAPTURED_VALUE}"


def extract_page_title(page: Column) -> Column:
    """Return the text of the first ``<title>`` in the head, or null if there is none."""
    content = _extract_first_match(page, _TITLE)
    return decode_entities(F.regexp_replace(content, f"(?is)(?=<)(?:{_MARKUP})", ""))


def extract_page_description(page: Column) -> Column:
    """Return the content of the head's first ``<meta>`` named exactly ``description``, or null."""
    return decode_entities(_extract_first_match(page, _DESCRIPTION))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass."""
    return F.arrow_udf(_unescape, StringType())(text)


def _extract_first_match(page: Column, pattern: str) -> Column:
    # Unlike regexp_extract, this distinguishes no match (null) from an empty match.
    return F.get(F.regexp_extract_all(page, F.lit(pattern), 1), 0)


def _unescape(texts: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(texts, "&").fill_null(False)
    # Truncate numeric entities: int() rejects thousands of digits, and eight exceed any code point.
    truncated = pc.replace_substring_regex(
        texts.filter(has_ampersand), r"&#0*(\d{1,8})\d*", r"&#\1"
    )
    decoded = pa.array(map(html.unescape, truncated.to_pylist()), texts.type)
    return pc.replace_with_mask(texts, has_ampersand, decoded)
