"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by how they affect text extraction.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
DOCUMENT_TAGS = {"html", "head", "body"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass(frozen=True)
class TagPath:
    """A tag path, stored as the parent path's index plus the last element's tag and class, id and role tokens."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()


@dataclass(frozen=True)
class Block:
    path: int
    text: str
    unlinked: str


@dataclass
class Page:
    """A parsed page. Path ids are indices into ``paths``, where parents precede children and path 0 is the body."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath(0, "body")])
    blocks: list[Block] = field(default_factory=list)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._numbers: dict[TagPath, int] = {}
        self._open = [("body", 0, False)]
        self._n_open = Counter()
        self._in_link = False
        self._parts: list[str] = []
        self._unlinked: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            unlinked = (
                text
                if len(self._unlinked) == len(self._parts)
                else " ".join("".join(self._unlinked).split())
            )
            self.page.blocks.append(Block(self._open[-1][1], text, unlinked))
        self._parts, self._unlinked = [], []

    def _enter(self, tag: str, path_id: int, is_skipped: bool) -> None:
        self._open.append((tag, path_id, is_skipped))
        self._n_open[tag] += 1

    def _leave(self) -> str:
        tag, _, is_skipped = self._open[-1]
        if not is_skipped:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, path_id, is_parent_skipped = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag in ("br", "hr") and not is_parent_skipped:
                self.end_block()
        elif is_parent_skipped or tag in SKIPPED_TAGS or is_hidden:
            self._enter(tag, path_id, True)
        elif tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            names = NAME_WORD.findall(
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            )
            tag_path = TagPath(self._open[-1][1], tag, tuple(map(str.lower, names)))
            if tag_path not in self._numbers:
                self._numbers[tag_path] = len(self.page.paths)
                self.page.paths.append(tag_path)
            self._enter(tag, self._numbers[tag_path], False)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._n_open[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if not self._in_link:
                self._unlinked.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks, decoding character references and collapsing whitespace.

    Every non-inline element and line break ends a block. Missing end tags are inferred and unmatched ones are
    ignored. A truncated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    if not TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page
