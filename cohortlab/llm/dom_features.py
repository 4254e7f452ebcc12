"""Per-node features for the content extraction model: markup, text statistics and position in the page."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortlab.llm.batches import lengths_to_offsets
from cohortlab.llm.dom import BLOCK_TAGS, FURNITURE_HINT, HEADING_TAGS, Node, Page
from cohortlab.llm.tree_crf import Forest

BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTAINER_TAGS = frozenset("article div main section".split())
TAG_IDS = {
    tag: tag_id
    for tag_id, tag in enumerate(["body", "text", *sorted(BLOCK_TAGS)], start=1)
}
# Phrases typical of notices, ads and comments.
BOILERPLATE_PHRASES = re.compile(
    r"©|all rights reserved|cookies|privacy policy|advertisement|sponsored|subscribe|newsletter|sign up|log in"
    r"|read more|related|share this|\bcomments?\b|\breply\b|(?:says|said|wrote):$|\bago$|posted by"
)
# Comment section headings and the reply link that ends each comment, in English, German, French and Spanish.
COMMENT_THREAD_TITLE = re.compile(
    r"(?i)[\d ]*(?:readers?'? )?(?:comments|kommentare|commentaires|comentarios)[\d ():]*"
)
REPLY_LINKS = frozenset("reply antworten répondre responder".split())
PHRASE_CHARS = 200
LABEL_CHARS = 40
LEAD_CHARS = 100
PROXIMITY_CHARS = 600
STORY_CHARS = 400
PREVIEW_CHARS = 500
# Weight of text inside boilerplate when searching for the element with the highest text density.
BOILERPLATE_WEIGHT = 0.003
BEFORE, ABOVE, SAME, CHILD, BELOW, AFTER = range(6)
CONTAINER, HEADING, BOXED_TEXT, TEXT = range(4)
FURNISHING, BOX, FORM, PROSE = range(4)


class NodeFeatures(NamedTuple):
    """Categorical features of a node. The ``by_*`` fields are its positions relative to the page's anchor nodes."""

    tag: int
    role: int
    shape: int
    hint: int
    is_root: bool
    is_leaf: bool
    has_class: bool
    has_controls: bool
    has_headline: bool
    set_apart: bool
    length: int
    blocks: int
    link_share: int
    prose_share: int
    stock_wording: int
    opens_with: int
    has_twin: bool
    ends_with_twins: bool
    invites_reply: bool
    signed_entries: int
    like_main_prose: bool
    after_main_prose: bool
    by_headline: int
    by_lead: int
    by_densest: int
    by_common: int


# Each combination of values in a feature cross is one feature, with a separate weight per state.
FEATURE_CROSSES = (
    "tag",
    "set_apart",
    "set_apart shape",
    "has_headline by_headline by_common",
    "shape hint",
    "shape length",
    "shape link_share",
    "shape prose_share",
    "shape stock_wording",
    "shape by_headline",
    "shape has_twin by_densest",
    "has_controls blocks",
    "has_twin opens_with",
    "invites_reply by_densest",
    "signed_entries ends_with_twins by_densest",
    "has_headline by_lead by_common",
    "link_share by_headline",
    "is_root by_common",
    "by_lead by_densest",
    "role by_common",
    "role hint by_densest",
    "role is_leaf has_twin has_class like_main_prose",
    "role is_leaf like_main_prose after_main_prose by_common",
    "is_leaf like_main_prose by_lead",
    "ends_with_twins opens_with like_main_prose by_densest",
)
FEATURE_CARDINALITIES = {
    name: 2 if field_type is bool else 8
    for name, field_type in NodeFeatures.__annotations__.items()
} | {"tag": 64}
FEATURE_OFFSETS = lengths_to_offsets(
    [
        math.prod(map(FEATURE_CARDINALITIES.get, cross.split()))
        for cross in FEATURE_CROSSES
    ]
)
N_FEATURES = FEATURE_OFFSETS[-1]


def is_boilerplate(node: Node) -> bool:
    """Return whether the node's own tag or attributes mark it as boilerplate."""
    return node.tag in BOILERPLATE_TAGS or node.hint == FURNITURE_HINT


def _is_preview(node: Node) -> bool:
    """Return whether the node is an article preview: a linked subheading followed by a short excerpt."""
    title = (
        node.children[0]
        if len(node.children) == 2 and node.chars <= PREVIEW_CHARS
        else None
    )
    return (
        title is not None
        and title.tag in HEADING_TAGS
        and title.tag != "h1"
        and title.link_chars == title.chars
    )


def _has_reply_link(node: Node) -> bool:
    return (
        bool(node.children)
        and node.children[-1].text[:LABEL_CHARS].lower() in REPLY_LINKS
    )


def _is_comment_thread(node: Node) -> bool:
    """Return whether the node's text identifies it as a user comment or a list containing only comments."""
    if not node.children:
        return False
    entries = [
        child
        for child in node.children
        if child.chars > LABEL_CHARS and child.tag != "form"
    ]
    has_thread_title = (
        node.children[0].tag in HEADING_TAGS - {"h1"}
        and COMMENT_THREAD_TITLE.fullmatch(node.children[0].text) is not None
    )
    return (
        has_thread_title
        or _has_reply_link(node)
        or len(entries) > 1
        and all(map(_has_reply_link, entries))
    )


def _looks_like_boilerplate(node: Node) -> bool:
    return (
        is_boilerplate(node)
        or node.tag != "body"
        and (_is_preview(node) or _is_comment_thread(node))
    )


def _relative_positions(page: Page, anchor: int) -> list[int]:
    """Return each node's position relative to the anchor node."""
    positions = [BEFORE] * anchor + [SAME]
    for parent in page.parents[anchor + 1 :]:
        positions.append(
            CHILD
            if parent == anchor
            else BELOW if positions[parent] in (CHILD, BELOW) else AFTER
        )
    while (anchor := page.parents[anchor]) >= 0:
        positions[anchor] = ABOVE
    return positions


def _effective_containers(page: Page, headline: int) -> list[int]:
    """Map each node to itself, or to its parent if it is a sibling of the headline that wraps a single paragraph."""
    headline_parent = page.parents[headline]
    return [
        (
            parent
            if headline
            and parent == headline_parent
            and node.leaves == 1
            and not is_boilerplate(node)
            else index
        )
        for index, (node, parent) in enumerate(zip(page.nodes, page.parents))
    ]


def _find_anchors(page: Page) -> tuple[int, int, int]:
    """Return the likely headline, the element with the most text soon after it, and their lowest common ancestor."""
    weights = []
    for node, parent in zip(page.nodes, page.parents):
        is_small_form = (
            node.tag == "form"
            and node.controls > 0
            and node.leaves <= 2 * node.controls
        )
        node_weight = (
            BOILERPLATE_WEIGHT
            if _looks_like_boilerplate(node) or is_small_form
            else 1.0
        )
        weights.append((weights[parent] if parent >= 0 else 1.0) * node_weight)

    def score_headline(index: int) -> tuple:
        node = page.nodes[index]
        in_title = (
            2 * node.chars >= len(page.title)
            and " " in node.text
            and node.text in page.title
        )
        return in_title, node.tag == "h1", node.chars - node.link_chars

    def is_headline_candidate(index: int) -> bool:
        in_site_header = weights[index] < 1 and page.parents[page.parents[index]] == 0
        return any(score_headline(index)[:2]) and not in_site_header

    headings = (
        index
        for index, node in enumerate(page.nodes)
        if node.text and node.tag in HEADING_TAGS
    )
    headline = max(
        filter(is_headline_candidate, headings), key=score_headline, default=0
    )
    containers = _effective_containers(page, headline)
    text_scores = [0.0] * len(page.nodes)
    cumulative_chars = 0.0
    for index, (node, parent) in enumerate(zip(page.nodes, page.parents)):
        if node.text:
            weighted_chars = (
                weights[index]
                * (node.chars - node.link_chars)
                * (1.0 if index >= headline else 0.1)
            )
            text_scores[containers[parent]] += 1 / (
                PROXIMITY_CHARS + cumulative_chars
            ) - 1 / (PROXIMITY_CHARS + cumulative_chars + weighted_chars)
            cumulative_chars += weighted_chars
    densest = max(range(len(text_scores)), key=text_scores.__getitem__)
    common_ancestor = headline or densest
    other = densest
    while common_ancestor != other:
        common_ancestor, other = (
            min(common_ancestor, other),
            page.parents[max(common_ancestor, other)],
        )
    return headline or densest, densest, common_ancestor


def _node_signature(node: Node) -> tuple[str, str, bool]:
    return node.tag, node.name, bool(node.text)


def _is_label(node: Node) -> bool:
    return node.chars < LABEL_CHARS and node.text[-1:] not in ".!?"


def _count_authored_entries(node: Node) -> int:
    """Count the children that start with a possible author name: a short line that is not a major heading."""
    first_blocks = (
        child.children[0]
        for child in node.children
        if len(child.children) > 1 and child.tag != "tr"
    )
    return sum(
        _is_label(block) and block.tag not in ("h1", "h2", "h3", "li")
        for block in first_blocks
    )


def _find_lead(page: Page, headline: int) -> int:
    """Return the smallest element containing the headline and at least ``LEAD_CHARS`` more characters, or the root."""
    lead = headline
    while (
        lead > 0
        and page.nodes[lead].chars - len(page.nodes[headline].text) < LEAD_CHARS
    ):
        lead = page.parents[lead]
    return lead


def _boilerplate_mask(page: Page, *anchor_positions: list[int]) -> list[bool]:
    """Flag the nodes in a boilerplate or form subtree, unless that subtree contains an anchor node."""
    mask = []
    for node, parent, *positions in zip(page.nodes, page.parents, *anchor_positions):
        is_candidate = _looks_like_boilerplate(node) or node.tag == "form"
        mask.append(
            parent >= 0
            and mask[parent]
            or is_candidate
            and ABOVE not in positions
            and SAME not in positions
        )
    return mask


def _classify_shape(node: Node) -> int:
    if not node.text:
        return CONTAINER
    return (
        HEADING
        if node.tag in HEADING_TAGS
        else BOXED_TEXT if node.tag == "div" else TEXT
    )


def _classify_role(tag: str) -> int:
    return (
        FURNISHING
        if tag in BOILERPLATE_TAGS
        else BOX if tag in CONTAINER_TAGS else FORM if tag == "form" else PROSE
    )


def _extract_node_features(page: Page) -> Iterator[NodeFeatures]:
    nodes, (headline, densest, common_ancestor) = page.nodes, _find_anchors(page)
    page_non_link_chars = nodes[0].chars - nodes[0].link_chars + 1
    signature_counts = Counter(
        (parent, *_node_signature(node)) for node, parent in zip(nodes, page.parents)
    )
    paragraphs = [
        index
        for index, parent in enumerate(page.parents)
        if parent == densest and nodes[index].text
    ] or [0]
    longest = nodes[max(paragraphs, key=lambda index: nodes[index].chars)]
    positions = [
        _relative_positions(page, anchor)
        for anchor in (headline, _find_lead(page, headline), densest, common_ancestor)
    ]
    in_boilerplate = _boilerplate_mask(page, *positions)
    # A site name is often an h1 that also appears in the title, but no body text follows it.
    has_body_text = (
        nodes[common_ancestor].chars - nodes[common_ancestor].link_chars > STORY_CHARS
    )
    has_headline = (
        has_body_text
        and nodes[headline].tag == "h1"
        and nodes[headline].text in page.title
    )
    for index, (by_headline, by_lead, by_densest, by_common) in enumerate(
        zip(*positions)
    ):
        node = nodes[index]
        first_block = node.children[0] if node.children else node
        has_boilerplate_phrase = (
            first_block.chars <= PHRASE_CHARS
            and BOILERPLATE_PHRASES.search(first_block.text.lower()) is not None
        )
        is_label = _is_label(first_block)
        yield NodeFeatures(
            tag=TAG_IDS.get(node.tag, 0),
            role=_classify_role(node.tag),
            shape=_classify_shape(node),
            hint=node.hint,
            is_root=index == 0,
            is_leaf=bool(node.text),
            has_class=bool(node.name),
            has_controls=node.controls > 0,
            has_headline=has_headline,
            set_apart=in_boilerplate[index],
            length=min(node.chars.bit_length() // 2, 6),
            blocks=min(node.leaves.bit_length(), 4),
            link_share=(node.link_chars > 0)
            + 4 * node.link_chars // max(node.chars, 1),
            prose_share=(
                32 * (node.chars - node.link_chars) // page_non_link_chars
            ).bit_length(),
            stock_wording=has_boilerplate_phrase
            * (1 + is_label + (first_block.tag in HEADING_TAGS)),
            opens_with=(
                2 * _classify_shape(first_block) + is_label if node.children else 1
            ),
            has_twin=signature_counts[page.parents[index], *_node_signature(node)] > 1,
            ends_with_twins=bool(node.children)
            and signature_counts[index, *_node_signature(node.children[-1])] > 1,
            invites_reply=_has_reply_link(node),
            signed_entries=(
                min(_count_authored_entries(node), 2) if node.children else 0
            ),
            like_main_prose=SAME <= by_common <= BELOW
            and _node_signature(node)
            in (_node_signature(longest), _node_signature(nodes[densest])),
            after_main_prose=index > paragraphs[-1],
            by_headline=by_headline,
            by_lead=by_lead,
            by_densest=by_densest,
            by_common=by_common,
        )


def build_page_forest(pages: list[Page]) -> Forest:
    """Build a forest from the nodes of all pages, in order, with one feature index per node and feature cross."""
    parents, node_features = [], []
    for page in pages:
        parents += [
            parent + len(node_features) if parent >= 0 else -1
            for parent in page.parents
        ]
        node_features += _extract_node_features(page)
    columns = dict(zip(NodeFeatures._fields, np.array(node_features, np.int32).T))
    cross_indices = [
        np.ravel_multi_index(
            [columns[name] for name in names],
            [FEATURE_CARDINALITIES[name] for name in names],
        )
        for names in map(str.split, FEATURE_CROSSES)
    ]
    return Forest.of(parents, np.column_stack(cross_indices) + FEATURE_OFFSETS[:-1])
