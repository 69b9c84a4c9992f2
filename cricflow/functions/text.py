"""Text expressions that run in linear time. Lengths are measured in code points."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cricflow.functions.numeric import as_column

_SPACE = r"\p{IsWhite_Space}"

# HTML elements whose content is not part of the page's main text.
_BOILERPLATE_TAGS = ("script", "style", "nav", "footer")

# Common character entities; the ampersand comes last so that nothing is decoded twice.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def words(text: Column | str) -> Column:
    """Split the text on Unicode whitespace."""
    return F.split(text, f"{_SPACE}+")


def tokenize_lowercase(text: Column | str) -> Column:
    """Extract lowercase tokens of Unicode letters and digits; null yields an empty array."""
    tokens = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    return as_column(text).rlike("|".join(re.escape(keyword) for keyword in keywords))


def abbreviate(text: Column | str, length: int) -> Column:
    """Truncate the text to ``length`` and append "..." if it was longer."""
    truncated = F.concat(F.substring(text, 1, length), F.lit("..."))
    return F.when(F.length(text) > length, truncated).otherwise(as_column(text))


def sliding_windows(text: Column | str, size: int, step: int) -> Column:
    """Split the text into windows of up to ``size`` code points, with a stride of ``step``.

    The regex scans the text once; ``substring`` would rescan it from the start for each window.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{size}}})).{{1,{step}}}"), 1)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is malformed or does not exist."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with up to six fractional digits as UTC; null if invalid."""
    text = as_column(text)
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def extract_html_text(html: Column | str) -> Column:
    """Extract text from HTML, dropping tags, comments, scripts, styles, navigation and footers."""
    tag_pattern = "|".join(_BOILERPLATE_TAGS)
    boilerplate = rf"(?is)<!--.*?(?:-->|\z)|<({tag_pattern})(?=[\s>]).*?(?:</\1\s*>|\z)"
    text = F.regexp_replace(
        F.regexp_replace(html, boilerplate, " "), r"<[/!?a-zA-Z][^<>]*+>", " "
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, f"{_SPACE}+", " "))
