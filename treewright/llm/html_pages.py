"""Parse an HTML page into block elements and text blocks. Parsing never fails and runs in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import xxhash

from treewright.workspace import register_module_by_value

register_module_by_value(__name__)

# Elements that hold the running text of their container.
FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary ul".split()
)
FLOW_TAGS |= {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
# Elements that never belong to an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
CONTAINER_TAGS = frozenset(
    "article center div fieldset main section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = FLOW_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
BREAK_TAGS = frozenset(["br", "hr"])
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
# Elements nested deeper than this are treated only as text breaks.
MAX_DEPTH = 256

_HIDDEN_TAGS_PATTERN = (
    "audio|canvas|iframe|noscript|script|style|svg|template|textarea|title|video"
)
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Truncate to eight digits: that already exceeds any code point, and Python rejects integers with thousands of digits.
_NUMERIC_CHARREF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_ATTRIBUTES_RE = re.compile(
    r"""\s(class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)"""
)
# Captures a class, id or role name without the numeric suffix that identifies an individual post or comment.
_NAME_RE = re.compile(r"([a-z][\w-]*?)(?:[-_][0-9]{2,}+)?(?![\w-])")
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\A(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*+:\s*+none"""
)
# Keywords that mark boilerplate in a class, id or role, unless prefixed with "has-", "with-" or "no-".
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies"
    r"|share|sidebar|social|sponsor[a-z]*|subscribe)(?![a-z])"
)


@dataclass(eq=False)
class Element:
    """A block element. Its ``token`` is a hash of its path from the root.

    Each path segment consists of the tag and its first two class, id or role names. Sibling containers with the same
    segment are marked ``is_repeated`` and distinguished by position.
    """

    tag: str
    token: int
    parent: Element | None = None
    is_furniture: bool = False
    is_repeated: bool = False


@dataclass(eq=False)
class TextBlock:
    """Text between two block boundaries, with its enclosing element and its number of non-link characters."""

    text: str
    token: int
    element: Element
    n_prose_chars: int


def parse_page(markup: str | None) -> tuple[list[Element], list[TextBlock]]:
    """Return the page's elements (root first) and text blocks, both in document order."""
    root = Element("", 0)
    elements, stack, blocks = [root], [root], []
    text_buffer: list[str] = []
    siblings: dict[tuple[Element, str], list[Element]] = defaultdict(list)
    n_link_chars, in_link = 0, False
    parts = _MARKUP_RE.split(markup or "")
    # Append a sentinel <br> to flush the last block.
    for text, _, end_slash, tag, attributes in zip(
        *[iter([*parts, None, "", "br", ""])] * 5
    ):
        if text:
            text_buffer.append(
                html.unescape(
                    _NUMERIC_CHARREF_RE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            n_link_chars += in_link * len(text)
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not end_slash
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                blocks.append(
                    TextBlock(
                        text,
                        _hash_token(text, stack[-1]),
                        stack[-1],
                        max(len(text) - n_link_chars, 0),
                    )
                )
            text_buffer = []
            n_link_chars = 0
            in_link = in_link and not end_slash
            if end_slash:
                del stack[
                    next(
                        (
                            i
                            for i in range(len(stack) - 1, 0, -1)
                            if stack[i].tag == tag
                        ),
                        len(stack),
                    ) :
                ]
            elif tag in BLOCK_TAGS and len(stack) < MAX_DEPTH:
                elements.append(_open_element(tag, attributes.lower(), stack, siblings))
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
    return elements, blocks


def _open_element(
    tag: str, attributes: str, stack: list[Element], siblings: dict
) -> Element:
    while tag in IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
        stack.pop()
    segment = f"<{tag}"
    is_boilerplate = tag in BOILERPLATE_TAGS
    if tag == "header":
        is_boilerplate = all(
            ancestor.tag not in ("main", "article") for ancestor in stack
        )
    if attributes:
        names = " ".join(
            value for _, value in sorted(_NAME_ATTRIBUTES_RE.findall(attributes))
        )
        segment = " ".join([segment, *_NAME_RE.findall(names)[:2]])
        is_boilerplate |= bool(
            _BOILERPLATE_NAME_RE.search(names)
            or _HIDDEN_ATTRIBUTE_RE.search(attributes)
        )
    sibling_group = siblings[stack[-1], segment] if tag in CONTAINER_TAGS else []
    sibling_group.append(
        Element(
            tag,
            _hash_token(f"{segment} {len(sibling_group)}", stack[-1]),
            stack[-1],
            is_boilerplate,
        )
    )
    sibling_group[0].is_repeated = sibling_group[-1].is_repeated = (
        len(sibling_group) > 1
    )
    stack.append(sibling_group[-1])
    if tag in ("main", "article"):
        # Wrappers of the main content are layout regardless of their names. Some sites wrap whole pages in a form.
        for ancestor in stack:
            ancestor.is_furniture &= tag == "article" and ancestor.tag != "form"
    return stack[-1]


def _hash_token(text: str, parent: Element) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent.token) >> 1
