"""Bank alert mail: sender filter, body choice, HTML to text and amount/merchant extraction."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SENDER = "alerts@northbank.example"

# The alert sentence pattern: group 1 is the amount, group 2 the merchant.  It is
# tried after white space has been collapsed, and the first match wins.
ALERT_PATTERN = (
    r"(?i)(?:for|of) \$([0-9]+\.[0-9]{2}) (?:at|to|from)?\s*"
    r"([A-Za-z0-9 &/#'\-]+?)(?=(?: on your|\.|$))"
)

# Every named character reference of HTML, without its ``&``, and the characters it stands for.
NAMED = json.dumps({name: chars for name, chars in html5.items() if name.endswith(";")})
REFERENCE = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


#: What stands in a tag behind its name.  A quoted value may hold a ``>``; quotes elsewhere mean nothing.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
#: Comments, scripts and styles with their content, and tags, whichever begins first.  An unclosed script or style ends with the text.
MARKUP = (r"(?is)<!--(?:-?>|.*?--!?>)"
          rf"|<(script|style)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\z)"
          rf"|</?[a-z]{ATTRIBUTES}>|<[!?][^>]*>")


def sender_matches(sender: Column, address: str = DEFAULT_SENDER) -> Column:
    """Sender header contains the bank address, ignoring case (bare or ``Name <ADDRESS>``)."""
    return F.lower(sender).contains(address.lower())


def choose_body(text: Column, html: Column) -> Column:
    """Plain text when non-empty, else the HTML body; NULL when neither has content."""
    return F.when(F.length(text) > 0, text).when(F.length(html) > 0, html)


def _code_point_char(cp: Column) -> Column:
    """The character of a Unicode code point; U+FFFD for a number that isn't one."""
    valid = cp.between(1, 0xD7FF) | cp.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")).otherwise(F.lit("\ufffd"))


def _decoded(reference: Column) -> Column:
    """What one character reference stands for; an unknown name stays as it is."""
    code = F.when(reference.rlike("^&#[0-9]"), F.regexp_extract(reference, "([0-9]+)", 1).try_cast("bigint")).otherwise(
        F.conv(F.right(F.concat(F.lit("0" * 8), F.regexp_extract(reference, "([0-9a-fA-F]+);", 1)), F.lit(12)), 16, 10).try_cast("bigint"))
    named = F.try_element_at(F.from_json(F.lit(NAMED), "map<string,string>"), F.substring(reference, 2, 100))
    return F.when(reference.startswith("&#"), _code_point_char(code)).otherwise(F.coalesce(named, reference))


def collapse_ws(s: Column) -> Column:
    """Each run of Unicode white space (no-break space included) to one space, ends trimmed."""
    return F.trim(F.regexp_replace(s, r"(?U)\s+", " "))


def html_to_text(html: Column) -> Column:
    """Drop comments, script and style elements and all tags; decode entities; collapse space.

    Tags vanish with no separator, so ``<b>A</b>B`` reads ``AB``, as a plain
    text extraction of the document does.
    """
    return collapse_ws(decode_entities(F.regexp_replace(html, MARKUP, "")))


def decode_entities(s: Column) -> Column:
    """Decode every character reference once: ``&amp;lt;`` becomes ``&lt;``."""
    found = F.regexp_extract_all(s, F.lit(REFERENCE), F.lit(0))
    parts = F.zip_with(F.split(s, REFERENCE, -1), found, lambda gap, ref: F.concat(gap, F.coalesce(_decoded(ref), F.lit(""))))
    return F.when(s.contains("&"), F.array_join(parts, "")).otherwise(s)


def alert_body_text(text: Column, html: Column) -> Column:
    """Body choice, HTML conversion when the trimmed body starts with '<', then collapsed space."""
    body = choose_body(text, html)
    return F.when(body.rlike(r"^(?U)\s*<"), html_to_text(body)).otherwise(collapse_ws(body))


def alert_matches(body: Column) -> Column:
    return F.coalesce(body.rlike(ALERT_PATTERN), F.lit(False))


def alert_amount(body: Column) -> Column:
    """Negated captured amount: refunds and payments count as spend too."""
    return -F.regexp_extract(body, ALERT_PATTERN, 1).try_cast("decimal(18,2)")


def alert_merchant(body: Column) -> Column:
    return F.trim(F.regexp_extract(body, ALERT_PATTERN, 2))
