"""Parse HTML into a flat list of text blocks in a single pass, without building a DOM tree."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Inline elements, which do not end the current text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by the next tag of the same name. Any block element also closes <p>.
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Elements whose content is skipped: raw text that is not rendered, and elements without prose.
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Modifier classes such as "has-sidebar" describe a wrapper and must not mark it as boilerplate.
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*+")
_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_OVERLONG_NUMBER = re.compile(r"&#(?:0*+([0-9]{1,7}+)(?![0-9])|[0-9]++)")


class Block(NamedTuple):
    """A text block with its word count, link density and structural flags."""

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_article: bool
    in_header: bool
    in_furniture: bool


class _Place(NamedTuple):
    """The context of an open element: its tag and the flags set by it or its ancestors."""

    tag: str = ""
    linked: bool = False
    unseen: bool = False
    heading: bool = False
    article: bool = False
    header: bool = False
    furniture: bool = False
    form: bool = False

    def enter(self, tag: str, attribute_text: str) -> "_Place":
        pairs = (
            _ATTRIBUTE.findall(attribute_text) if tag not in ("html", "body") else ()
        )
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        hint_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        hints = {word.lower() for word in _WORD.findall(_MODIFIER.sub("", hint_text))}
        is_hidden = "hidden" in attributes or _DISPLAY_NONE.search(
            attributes.get("style", "")
        )
        is_main, is_article = (
            name in (tag, attributes.get("role")) for name in ("main", "article")
        )
        in_header = self.header or tag == "header" or "header" in hints
        in_boilerplate = (
            self.furniture
            or tag in BOILERPLATE_TAGS
            or not hints.isdisjoint(BOILERPLATE_WORDS)
        )
        return _Place(
            tag,
            self.linked or (tag == "a" and "href" in attributes),
            self.unseen or tag in HIDDEN_TAGS or bool(is_hidden),
            tag in HEADING_TAGS or (self.heading and tag in INLINE_TAGS),
            self.article or is_article or is_main,
            # Treat <main> as content regardless of its ancestors; some sites wrap it in a form.
            in_header and not is_main,
            in_boilerplate and not is_main,
            tag == "form" or (self.form and not (is_article or is_main)),
        )


class BlockParser:
    """A reusable HTML parser that caches the contexts of recurring tags across pages."""

    _REMEMBERED_TAGS = 20_000

    def __init__(self):
        self._entered = {}

    def read(self, html: str) -> list[Block]:
        """Return the text blocks in document order.

        Unmatched end tags are ignored, and an unclosed comment extends to the end of the input.
        """
        parts = _MARKUP.split(html)
        stack, open_tags = [_Place()], Counter()
        blocks, runs = [], [(parts[0], stack[0])]
        for slash, tag, attributes, text in zip(
            *(parts[start::5] for start in range(2, 6))
        ):
            if tag:
                tag = tag.lower()
                if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and runs:
                    blocks.append(_build_block(runs))
                    runs = []
                if tag == "br":
                    runs.append((" ", stack[-1]))
                elif slash:
                    _close_element(tag, stack, open_tags)
                elif tag not in VOID_TAGS and not (
                    tag in HIDDEN_TAGS and attributes.endswith("/")
                ):
                    self._open(tag, attributes, stack, open_tags)
            if text and not stack[-1].unseen:
                runs.append((text, stack[-1]))
        return [block for block in (*blocks, _build_block(runs)) if block]

    def _open(
        self, tag: str, attributes: str, stack: list[_Place], open_tags: Counter
    ) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and not stack[-1].unseen:
            _close_element("p", stack, open_tags)
        if tag == "a" or (tag in OPTIONAL_END_TAGS and stack[-1].tag == tag):
            _close_element(tag, stack, open_tags)
        cache_key = (stack[-1], tag, attributes)
        if (context := self._entered.get(cache_key)) is None:
            context = stack[-1].enter(tag, attributes)
            if len(self._entered) < self._REMEMBERED_TAGS and len(attributes) < 200:
                self._entered[cache_key] = context
        stack.append(context)
        open_tags[tag] += 1


def _close_element(tag: str, stack: list[_Place], open_tags: Counter) -> None:
    """Close the innermost open `tag` element, if any, along with its open descendants."""
    while open_tags.get(tag):
        closed_tag = stack.pop().tag
        open_tags[closed_tag] -= 1
        if closed_tag == tag:
            return


def _build_block(runs: list[tuple[str, _Place]]) -> Block | None:
    """Merge text runs into a block, taking the structural flags from the longest run."""
    words = "".join([_decode_entities(text) for text, _ in runs]).split()
    if not words:
        return None
    lengths = [len(text.strip()) for text, _ in runs]
    link_length = sum(
        [length for length, (_, context) in zip(lengths, runs) if context.linked]
    )
    context = runs[lengths.index(max(lengths))][1]
    return Block(
        " ".join(words),
        len(words),
        link_length / sum(lengths),
        context.heading,
        context.article,
        context.header,
        context.furniture or context.form,
    )


def _decode_entities(text: str) -> str:
    """Decode character references, guarding against Python's digit limit for integer parsing."""
    if "&#" in text:
        text = _OVERLONG_NUMBER.sub(lambda match: f"&#{match[1] or 0}", text)
    return unescape(text)
