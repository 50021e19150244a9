"""Synthetic labelled training data for the default block classifier.

Pages are generated from common layouts, with and without semantic markup, and filled with
placeholder words. The classifier uses only counts and structural features, so the wording does not
matter. In a template, `{+2-9}` expands to 2 to 9 words of main text, and `{-2-9}` to 2 to 9 words
of boilerplate.
"""

import random
import re

_LINK = '<a href="/">{-1-4}</a>'
_LINK_LIST = f"<ul>{f'<li>{_LINK}</li>' * 4}</ul>"
_LINK_ROW = f"<div>{_LINK} {_LINK} {_LINK}</div>"

_TITLES = ("<h1>{+1-14}</h1>", "<header><h1>{+1-14}</h1><p>{-2-9}</p></header>", "")
_PROSE = ("<p>{+25-160}</p>", '<p>{+15-60} <a href="/">{+1-5}</a> {+10-40}</p>')
_SHORT_CONTENT = (
    "<p>{+1-4}</p>",
    "<p>{+4-25}</p>",
    '<p>{+2-9} <a href="/">{+1-5}</a></p>',
    "<h2>{+1-8}</h2>",
    "<ul><li>{+1-12}</li><li>{+1-12}</li><li>{+1-12}</li></ul>",
    "<blockquote>{+5-40}</blockquote>",
)
_INLINE_BOILERPLATE = (
    '<div class="ad">{-1-60}</div>',
    "<aside><h3>{-1-4}</h3><p>{-10-80}</p></aside>",
    "<form><p>{-3-30}</p></form>",
    _LINK_ROW,
)
_MARKED_BOILERPLATE = (
    f"<nav>{_LINK_LIST}</nav>",
    "<header><h1>{-1-4}</h1><p>{-3-40}</p></header>",
    '<div class="cookie-notice">{-10-70}</div>',
    '<div class="ad">{-1-60}</div>',
    f"<aside><h3>{{-1-3}}</h3><p>{{-10-90}}</p>{_LINK_LIST}</aside>",
    '<section id="comments"><h2>{-1-2}</h2><article>{-3-150}</article><p>{-3-150}</p></section>',
    "<footer>{-2-60}</footer>",
    "<div>{-1-40}</div>",
)
_UNMARKED_BOILERPLATE = (
    _LINK_LIST,
    _LINK_ROW,
    f"{_LINK_ROW}<div>{{-1-10}}</div>{_LINK_ROW}",
)
_UNMARKED_HEADERS = ("", f"<div>{{-1-5}}</div><div>{{-3-12}}</div>{_LINK_LIST}")
_UNMARKED_FOOTERS = ("", f"{_LINK_ROW}<div>{{-2-14}}</div>")

_PLACEHOLDER = re.compile(r"\{([+-])(\d+)-(\d+)\}")
_BLOCK_TAG = re.compile(r"</?(?!a\b)\w+[^>]*>")


def generate_example_pages(count: int = 240, seed: int = 0) -> list[dict]:
    """Generate rows of `html` and the expected `main_text`, which has one line per content block."""
    rng = random.Random(seed)

    def sample_fragments(
        choices: tuple[str, ...], min_count: int, max_count: int
    ) -> str:
        return "".join(rng.choices(choices, k=rng.randint(min_count, max_count)))

    def build_marked_layout() -> str:
        body = rng.choice(_TITLES) + sample_fragments(
            3 * _PROSE + 2 * _SHORT_CONTENT + _INLINE_BOILERPLATE, 1, 9
        )
        before, after = (
            sample_fragments(_MARKED_BOILERPLATE + _UNMARKED_BOILERPLATE, 0, 4)
            for _ in range(2)
        )
        return f"{before}<article>{body}</article>{after}"

    def build_unmarked_layout() -> str:
        body = rng.choice(_TITLES[::2]) + sample_fragments(
            4 * _PROSE + _SHORT_CONTENT, 1, 7
        )
        boilerplate = 3 * _UNMARKED_BOILERPLATE + _MARKED_BOILERPLATE[:-1]
        middle = (
            sample_fragments(boilerplate, 0, 3)
            + body
            + sample_fragments(boilerplate, 0, 3)
        )
        return rng.choice(_UNMARKED_HEADERS) + middle + rng.choice(_UNMARKED_FOOTERS)

    def fill_placeholder(match: re.Match) -> str:
        word = "main" if match[1] == "+" else "other"
        return " ".join([word] * rng.randint(int(match[2]), int(match[3])))

    pages = []
    for i in range(count):
        html = _PLACEHOLDER.sub(
            fill_placeholder,
            build_marked_layout() if i % 2 else build_unmarked_layout(),
        )
        blocks = (re.sub("<[^>]*>", "", block) for block in _BLOCK_TAG.split(html))
        main_text = "\n".join(block for block in blocks if block.startswith("main"))
        pages.append({"html": html, "main_text": main_text})
    return pages
