"""Parse HTML, including malformed markup, into a tree of visible blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import filterfalse

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, void elements (no end tag), and elements whose content is excluded from the page text.
BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in class, id and role attributes that indicate boilerplate (see CONTENT_WORDS for main content).
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr
    header legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popular popup
    promo rail recommended related replies reply respond search share sharing side sidebar signup skip social sponsor
    sponsored subscribe tags teaser toolbar topbar trending widget
    """.split())
# Boilerplate stems that are unambiguous even inside compound words, in English, German, French and Spanish.
BOILERPLATE_STEMS = re.compile(
    r"advert|^ads?(?:box|slot|unit|wrap)|breadcrumb|comment(?!ary)|cookie|footer|navbar|nav$|newsletter|sidebar"
    r"|anzeige|fusszeile|kommentare|kopfzeile|seitenleiste|werbung|entete|publicit(?:e|$)"
    r"|anuncio|cabecera|comentarios|publicidad"
)
# CSS classes that describe an element's state or topic rather than its purpose.
STATE_CLASS_PATTERN = re.compile(
    r"^(?:category|has|is|no|tag|with)[-_]|[-_](?:has|no|with)[-_]|[-_](?:closed|enabled|open)$"
)
# Maximum words in an aria-label. Longer labels are titles and do not indicate the element's purpose.
LABEL_WORDS = 2
CONTENT_WORDS = tuple("article body content entry main post prose story text".split())
FURNITURE_HINT, CONTENT_HINT = 1, 2
# Python rejects integers with thousands of digits; eight digits are enough to exceed the Unicode range.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """An element with ``children``, or a leaf with ``text``. The counts cover the whole subtree."""

    tag: str
    name: str = ""
    hint: int = 0
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    leaves: int = 0
    controls: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page with ``nodes`` in document order (pre-order). The root's parent index is -1."""

    title: str
    nodes: list[Node]
    parents: list[int]


@lru_cache(maxsize=4096)
def _content_hint(names: str) -> int:
    """Return the hint bitmask for these names.

    ``post-comments`` is only boilerplate, but ``post-header`` gets both flags because it may contain the headline.
    """
    hint = 0
    for name in filterfalse(STATE_CLASS_PATTERN.search, names.split()):
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        boilerplate_words = {
            word
            for word in words
            if word in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(word)
        }
        is_content = boilerplate_words <= {"header"} and any(
            word.endswith(CONTENT_WORDS) for word in words
        )
        hint |= FURNITURE_HINT * bool(boilerplate_words) | CONTENT_HINT * is_content
    return hint


def _semantic_attribute_text(tag: str, attributes: dict) -> str:
    """Concatenate the attribute values that describe an element's purpose."""
    names = [attributes.get(name) for name in ("class", "id", "role", "itemprop")]
    if (
        tag in BLOCK_TAGS
        and len((label := attributes.get("aria-label") or "").split()) <= LABEL_WORDS
    ):
        names.append(label)
    return " ".join(filter(None, names))


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _simplify_node(node: Node) -> Node:
    """Convert a text-only element to a leaf and collapse nested plain ``div`` wrappers."""
    if len(node.children) == 1:
        (child,) = node.children
        if child.tag == "text" or child.tag == "div" and not child.hint:
            node.text, node.children = child.text, child.children
    return node


class _TreeBuilder(HTMLParser):
    """Build the tree from a stack of open blocks. Elements in hidden or ignored subtrees are pushed without a node."""

    def __init__(self):
        super().__init__()
        self.root = Node("body")
        self.stack: list[tuple[str, Node | None]] = [("", self.root)]
        self.open = Counter()
        self.title, self.run, self.linked = [], [], 0
        self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while self.stack[-1][0] == "p" or self.stack[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close_element()
        parent = self.stack[-1][1]
        attributes = dict(attrs)
        if parent and tag in FORM_CONTROL_TAGS:
            parent.controls += 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if parent and tag in ("br", "hr"):
                self.run.append(" ")
        elif not parent or tag in IGNORED_TAGS or attrs and _is_hidden(attributes):
            self.open_element(tag, None)
        else:
            hint = (
                _content_hint(_semantic_attribute_text(tag, attributes)) if attrs else 0
            )
            # Inline boilerplate such as an ad gets its own node so it is classified separately from nearby text.
            # Inside <pre>, the same class names are only syntax highlighting.
            if (
                tag in BLOCK_TAGS
                or "-" in tag
                or hint == FURNITURE_HINT
                and not self.open["pre"]
            ):
                self.end_run()
                self.open_element(tag, Node(tag, attributes.get("class") or "", hint))
            if tag == "a" and "href" in attributes:
                self.link_depth = len(self.stack)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.open[tag]:
            while self.close_element() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        tag, node = self.stack[-1]
        if node:
            self.run.append(data)
            self.linked += len(data.strip()) if self.link_depth else 0
        elif tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base implementation raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def open_element(self, tag: str, node: Node | None) -> None:
        self.stack.append((tag, node))
        self.open[tag] += 1

    def close_element(self) -> str:
        tag, node = self.stack[-1]
        if node:
            self.end_run()
        self.stack.pop()
        self.open[tag] -= 1
        self.link_depth *= self.link_depth <= len(self.stack)
        if node:
            self.attach(_simplify_node(node))
        return tag

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            self.attach(
                Node(
                    "text",
                    text=text,
                    chars=len(text),
                    link_chars=min(self.linked, len(text)),
                    leaves=1,
                )
            )
        self.run, self.linked = [], 0

    def attach(self, node: Node) -> None:
        parent = self.stack[-1][1]
        parent.controls += node.controls
        if node.chars:
            parent.children.append(node)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.leaves += node.leaves


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping empty elements."""
    builder = _TreeBuilder()
    builder.feed(
        OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    builder.close()
    while len(builder.stack) > 1:
        builder.close_element()
    builder.end_run()
    nodes = []
    parents = []
    stack = [(builder.root, -1)]
    while stack:
        node, parent = stack.pop()
        stack += [(child, len(nodes)) for child in reversed(node.children)]
        nodes.append(node)
        parents.append(parent)
    return Page(" ".join("".join(builder.title).split()), nodes, parents)
