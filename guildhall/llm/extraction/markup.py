"""Semantic hints derived from an element's tag, ARIA role and class names."""

import re
from functools import lru_cache
from typing import NamedTuple


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
HEADINGS = _parse_names("h1 h2 h3 h4 h5 h6")
SECTIONS = _parse_names(
    "article aside dialog div footer form header main menu nav search section"
)
BLOCKS = (
    HEADINGS
    | SECTIONS
    | _parse_names(
        "address blockquote caption center dd details dl dt fieldset figcaption figure hgroup legend "
        "li ol p pre summary table tbody td tfoot th thead tr ul"
    )
)
LINE_BREAKS = _parse_names("br hr")
RAW_TEXT = _parse_names("iframe noembed noframes noscript script style textarea title")
_NON_TEXT_TAGS = _parse_names(
    "audio button canvas datalist object select svg template video"
)
# Void elements, inline formatting tags and implied document tags.
IGNORED = _parse_names(
    "area base col embed img input link meta param source track wbr "
    "b big code em font i s small strike strong tt u body head html"
)

# Tags, ARIA roles and class/id keywords that identify main content or boilerplate.
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form menu nav search")
_BOILERPLATE_ROLES = _parse_names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _parse_names(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation "
    "newsletter notice overlay pager pagination popular popup promo rail recommended related "
    "replies reply respond responses share sharing side sidebar signup skip social sponsor "
    "sponsored subscribe toolbar topbar trending widget widgets"
)
_HEADER_WORDS = _parse_names("head header")
_CONTENT_WORDS = _parse_names("article body content entry main post prose story text")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Ignore names that describe something other than the element ("has-sidebar", "tag-cookies") or
# are auto-generated ("x7ad3").
_MISLEADING_NAME_PATTERN = re.compile(
    r"\b(?:has|with|without|no|and|tag|category)[-_]\S*|(?<![^\W_])[A-Za-z]*+\d++[^\W_]+"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Hints(NamedTuple):
    """Semantic hints from an element's own markup. ``style`` is its first class name."""

    style: str = ""
    is_unseen: bool = False
    is_article: bool = False
    is_main: bool = False
    is_header: bool = False
    is_furniture: bool = False
    is_named_content: bool = False


@lru_cache(4_096)
def read_hints(tag: str, attributes: str) -> Hints:
    """Parse hints from a start tag's name and raw attribute string."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "").lower()
    names = _MISLEADING_NAME_PATTERN.sub(
        "", f"{classes} {attrs.get('id', '')} {tag if '-' in tag else ''}"
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    return Hints(
        style="".join(classes.split()[:1]),
        is_unseen=tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
        is_article="article" in (tag, role) or attrs.get("itemprop") == "articleBody",
        is_main="main" in (tag, role),
        is_header=tag == "header" or bool(words & _HEADER_WORDS),
        is_furniture=tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(words & _BOILERPLATE_WORDS),
        is_named_content=bool(words & _CONTENT_WORDS),
    )
