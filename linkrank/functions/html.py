"""Links of HTML pages as clean web addresses, in plain Python for use inside Spark tasks.

A page is read once from start to end by the tokenisation rules of the HTML standard, as far as
they decide what is a tag; no tree is built.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

Parts = tuple[str | None, str | None, str, str | None]

SPACE = r"[\t\n\f\r ]"
# An unclosed quote runs to the end of the page, so the attribute then doesn't match and the tag stays open.
ATTRIBUTE = rf"""([^\t\n\f\r />][^\t\n\f\r />=]*+)(?:{SPACE}*+={SPACE}*+("[^"]*"|'[^']*'|(?!["'])[^\t\n\f\r >]*+)|(?!{SPACE}*+=))"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:[!?]|/[^a-zA-Z>])[^>]*+"
    rf"|<(?P<tag>/?[a-zA-Z][^\t\n\f\r />]*+)(?P<attributes>(?:(?:{SPACE}|/)*+{ATTRIBUTE})*+)(?:{SPACE}|/)*+(?P<end>>?)",
    re.DOTALL,
)
ATTRIBUTES = re.compile(ATTRIBUTE)
# Elements whose content is text, whatever it looks like.
TEXT_ELEMENTS = ("title", "textarea", "style", "xmp", "iframe", "noembed", "noframes")
TEXT_END = {tag: re.compile(rf"</{tag}(?=[\t\n\f\r />])", re.IGNORECASE) for tag in TEXT_ELEMENTS}
SCRIPT_MARKS = re.compile(r"<!(?=--)|-->|</?script(?=[\t\n\f\r />])", re.IGNORECASE)
# In attributes, a name without a semicolon is no reference if a letter, digit or equals sign follows.
REFERENCE = re.compile(r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|[a-zA-Z][a-zA-Z0-9]*(?:;|(?![=a-zA-Z0-9])))")

URL_PARTS = re.compile(r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")
OUTER_SPACE = "".join(map(chr, range(33)))
LINE_SPACE = str.maketrans("", "", "\t\n\r")


def _script_end(html: str, at: int) -> int:
    """Where the script that starts at ``at`` ends; a script inside ``<!-- -->`` may hold a whole script element."""
    commented = nested = False
    for mark in SCRIPT_MARKS.finditer(html, at):
        text = mark[0].lower()
        if text == "</script":
            if not nested:
                return mark.start()
            nested = False
        elif text == "<script":
            nested = commented
        else:
            commented, nested = text == "<!", nested and text == "<!"
    return len(html)


def _attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name, character references decoded; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTES.findall(text):
        value = value[1:-1] if value[:1] in ("'", '"') else value
        found.setdefault(name.lower(), value)
    return {name: REFERENCE.sub(lambda m: unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0], value) for name, value in found.items()}


def link_values(html: str) -> tuple[str | None, list[str]]:
    """The first ``href`` of a ``base`` element, if any, and those of all ``a`` elements in page order."""
    base, links, at = None, [], 0
    while markup := MARKUP.search(html, at):
        at, tag = markup.end(), (markup["tag"] or "").lower()
        if tag and not markup["end"]:
            break
        if tag in ("a", "base"):
            href = _attributes(markup["attributes"]).get("href")
            if href is not None and tag == "a":
                links.append(href)
            elif href is not None and base is None:
                base = href
        elif tag == "script":
            at = _script_end(html, at)
        elif tag in TEXT_END:
            close = TEXT_END[tag].search(html, at)
            at = close.start() if close else len(html)
    return base, links


def _split(url: str) -> Parts:
    """Scheme, authority, path and query of a URL reference without its outer space, line breaks and fragment."""
    return URL_PARTS.match(url.strip(OUTER_SPACE).translate(LINE_SPACE)).groups()


def _address(parts: Parts) -> str | None:
    """The clean http or https address of ``parts``, or None."""
    scheme, authority, path, query = parts
    user, at, host = (authority or "").rpartition("@")
    if (scheme or "").lower() not in ("http", "https") or host[:1] in ("", ":"):
        return None
    return f"{scheme.lower()}://{user}{at}{host.lower()}{path or '/'}" + ("" if query is None else f"?{query}")


def _without_dots(path: str) -> str:
    steps, kept = path.split("/"), []
    for step in steps:
        if step == "..":
            del kept[max(1, len(kept) - 1) :]
        elif step != ".":
            kept.append(step)
    return "/".join(kept + [""] * (steps[-1] in (".", "..")))


def _resolve(reference: Parts, base: Parts) -> Parts:
    """The reference seen from ``base``, by the rules of RFC 3986."""
    scheme, authority, path, query = reference
    if scheme is None and authority is None:
        if not path:
            return base[0], base[1], base[2], base[3] if query is None else query
        if path[0] != "/":
            path = (base[2][: base[2].rfind("/") + 1] or "/") + path
        authority = base[1]
    return scheme or base[0], authority, _without_dots(path), query


def clean_address(url: str | None) -> str | None:
    """An absolute http or https URL without outer space, line breaks and fragment; None for anything else.

    Scheme and host are in lower case, and an empty path is ``/``; all else stays as written.
    """
    return None if url is None else _address(_split(url))


def page_links(address: str, html: str | None) -> list[str]:
    """Clean addresses that the page's ``a`` elements link to, in page order; ``[]`` without a page."""
    base, links = link_values(html or "")
    start = _split(address)
    if base is not None:
        start = _resolve(_split(base), start)
    found = (_address(_resolve(_split(link), start)) for link in links)
    return [link for link in found if link is not None]
