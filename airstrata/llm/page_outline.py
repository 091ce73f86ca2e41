"""Parse an HTML page into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Container kinds inferred from the markup. FURNITURE denotes boilerplate.
PLAIN, ARTICLE, FURNITURE = range(3)

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_TEXT_BLOCK_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary td th tr".split()
)
_CONTAINER_TAGS = set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu
    nav ol section table ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Tags, roles and class name keywords that identify main content or boilerplate.
_ARTICLE_NAMES = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Container:
    """A structural page element. Within a site, containers with the same DOM path share a ``node`` hash."""

    node: int
    parent: int
    kind: int
    in_article: bool
    children: Counter = field(default_factory=Counter)
    #: Hash of the child element sequence, which identifies the container's layout.
    style: int = 0


def parse_outline(
    site: str, html: str
) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """Return the containers, parents first, and the blocks as ``(container index, text, link character count)``."""
    parser = _OutlineParser(site)
    # HTMLParser fails on unknown marked sections, so treat them as comments like browsers do.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.containers, parser.blocks


def gist(containers: list[Container], blocks: list[tuple[int, str, int]]) -> int:
    """Hash the text outside boilerplate containers, so duplicate pages match even if their ads differ."""
    in_boilerplate = [False]
    for container in containers[1:]:
        in_boilerplate.append(
            container.kind == FURNITURE or in_boilerplate[container.parent]
        )
    content = [block for block in blocks if not in_boilerplate[block[0]]]
    return _hash(
        "\n".join(
            f"{container} {link_chars} {text}"
            for container, text, link_chars in content or blocks
        )
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


class _OutlineParser(HTMLParser):
    def __init__(self, site: str) -> None:
        super().__init__()
        self.containers = [Container(_hash(site), -1, PLAIN, False)]
        self.blocks: list[tuple[int, str, int]] = []
        # Stack of open elements as (tag, container index, is_hidden, is_link).
        self.open = [("", 0, False, False)]
        self.open_tags: Counter = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.open[-1][1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        _, _, is_hidden, is_link = self.open[-1]
        if not is_hidden:
            self.parts.append(data)
            self.linked += is_link * len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_implied(tag)
        if tag in _VOID_TAGS:
            self.parts.append(" " * (tag == "br"))
            return
        attr_map = {name: value or "" for name, value in attrs}
        _, container, is_hidden, is_link = self.open[-1]
        is_hidden |= (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if is_block and not is_hidden:
            container = self._enter(tag, attr_map, container)
        self.open.append(
            (tag, container, is_hidden, is_link or (tag == "a" and "href" in attr_map))
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            current_tag, _, is_hidden, _ = self.open[-1]
            if not is_hidden and (
                current_tag in _TEXT_BLOCK_TAGS or current_tag in _CONTAINER_TAGS
            ):
                self.end_block()
            self.open_tags[self.open.pop()[0]] -= 1
            if current_tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        """Close any open paragraph and sibling list item or cell, and flush buffered text before a new block."""
        self.handle_endtag("p")
        if self.open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.handle_endtag(self.open[-1][0])
        if not self.open[-1][2]:
            self.end_block()

    def _enter(self, tag: str, attr_map: dict[str, str], parent_index: int) -> int:
        """Add a block element to its parent's style hash and return the container index for its text."""
        parent = self.containers[parent_index]
        names = " ".join(attr_map.get(name, "") for name in ("id", "class", "role"))
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
        label = " ".join([tag, *words])
        parent.style = _hash(label, parent.style)

        is_article = tag in _ARTICLE_NAMES or attr_map.get("role") in _ARTICLE_NAMES
        # An article's classes can include topic names, so only "comment" marks it as boilerplate.
        boilerplate_words = {"comment"} if is_article else _BOILERPLATE_WORDS
        is_page_header = "header" in (tag, *words) and not (
            parent.in_article or is_article
        )
        if (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not boilerplate_words.isdisjoint(words)
        ):
            kind = FURNITURE
        elif tag in _CONTAINER_TAGS or words or (tag == "td" and not parent.in_article):
            kind = ARTICLE if is_article else PLAIN
        else:
            return parent_index
        parent.children[label] += 1
        node = _hash(f"{label} {parent.children[label]}", parent.node)
        self.containers.append(
            Container(node, parent_index, kind, parent.in_article or kind == ARTICLE)
        )
        return len(self.containers) - 1
