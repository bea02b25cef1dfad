"""Visible text of one HTML element, found by its id.

The only Python step of judgment extraction: a small streaming parser over
the standard library's ``html.parser``, applied to one page at a time by
``element_text``. Everything downstream runs as Spark column expressions.

Text rules (those of common Java HTML libraries' ``Element.text()``):
entities are decoded (``&nbsp;`` becomes U+00A0), script and style content
is skipped, a space is put before every block element and at every
``<br>``, runs of ASCII whitespace collapse to one space, and the ends are
trimmed. U+00A0 and U+3000 are not whitespace here.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that HTML shows as blocks or table parts, and those it doesn't show: a space is written at both ends.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li listing main menu nav noframes ol "
    "optgroup option p plaintext pre search section summary ul xmp "
    "caption col colgroup table tbody td tfoot th thead tr "
    "head link meta noscript script style template title".split()
)
SKIPPED_TAGS = frozenset({"script", "style"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACE_RUN = re.compile("[ \t\n\v\f\r]+")
_TRIMMED = "".join(chr(c) for c in range(33))


class _ElementText(HTMLParser):
    def __init__(self, element_id: str):
        super().__init__(convert_charrefs=True)
        self.element_id = element_id
        self.found = False
        self.closed = False
        self.tag = None
        self.depth = 0
        self.skipping = 0
        self.out: list[str] = []
        self.ends_in_space = False

    def _space(self) -> None:
        if self.out and not self.ends_in_space:
            self.out.append(" ")
            self.ends_in_space = True

    def handle_starttag(self, tag, attrs):
        if self.closed:
            return
        if not self.found:
            if any(name == "id" and value == self.element_id for name, value in attrs):
                self.found = True
                self.tag = tag
                self.depth = 0 if tag in VOID_TAGS else 1
                self.closed = self.depth == 0
            return
        if tag == self.tag and tag not in VOID_TAGS:
            self.depth += 1
        if tag in BLOCK_TAGS or tag == "br":
            self._space()
        if tag in SKIPPED_TAGS:
            self.skipping += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.found and not self.closed and tag in SKIPPED_TAGS:
            self.skipping = max(0, self.skipping - 1)

    def handle_endtag(self, tag):
        if not self.found or self.closed:
            return
        if tag in BLOCK_TAGS:
            self._space()
        if tag in SKIPPED_TAGS:
            self.skipping = max(0, self.skipping - 1)
        elif tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.closed = True

    def handle_data(self, data):
        if not self.found or self.closed or self.skipping:
            return
        text = _SPACE_RUN.sub(" ", data)
        if self.ends_in_space and text.startswith(" "):
            text = text[1:]
        if text:
            self.out.append(text)
            self.ends_in_space = text.endswith(" ")


def text_of_element(html: str | None, element_id: str) -> str | None:
    """Normalised text of the first element whose id is ``element_id``; None if absent."""
    if html is None:
        return None
    parser = _ElementText(element_id)
    parser.feed(html)
    parser.close()
    if not parser.found:
        return None
    return "".join(parser.out).strip(_TRIMMED)


def element_text(html: Column | str, element_id: str = "wenshu") -> Column:
    """Column: the text of the element with id ``element_id`` in each page (NULL when absent)."""

    # Whole pages are large: Arrow would hold ten thousand of them at once in every worker, plain rows come by the hundred.
    # Declared as not deterministic, it isn't copied into filters on its result, which would parse every page twice.
    texts = F.udf(lambda page: text_of_element(page, element_id), "string", useArrow=False).asNondeterministic()
    return texts(F.col(html) if isinstance(html, str) else html)
