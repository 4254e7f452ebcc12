"""Extract the main content of web pages with a tree-structured CRF over the DOM.

Each node is boilerplate, content, or a wrapper around the article. Node features score each state, and pairwise
potentials couple parent and child states, so a short line is classified with its article and a long comment with
its thread. Message passing computes each text block's exact marginal probability of being content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from cohortlab.llm.batches import add_arrow_columns, to_python_strings, text_or_empty
from cohortlab.llm.dom import Page, parse_page
from cohortlab.llm.dom_features import N_FEATURES, is_boilerplate, build_page_forest
from cohortlab.llm.learning import bounded_sample
from cohortlab.llm.page_layouts import ARTICLE_WORD, generate_page, training_seeds
from cohortlab.llm.tree_crf import TreeCrf
from cohortlab.storage.scratch import materialize

FURNITURE, CONTENT, WRAPPER = STATES = range(3)
SAMPLE_PAGES = 150
SAMPLE_PAGE_BYTES = 200_000
LAYOUT_PAGES = 900


@dataclass(frozen=True)
class Extractor:
    model: TreeCrf

    def main_texts(self, htmls: Sequence[str]) -> tuple[list[str], list[float]]:
        pages = [parse_page(html) for html in htmls]
        marginals = iter(
            self.model.infer(build_page_forest(pages))[0][:, CONTENT].tolist()
        )
        texts, confidences = [], []
        for page in pages:
            blocks = [
                (node.text, prob)
                for node, prob in zip(page.nodes, marginals)
                if node.text
            ]
            expected_errors = sum(
                len(text) * min(prob, 1 - prob) for text, prob in blocks
            )
            texts.append(" ".join(text for text, prob in blocks if prob >= 0.5))
            confidences.append(
                round(1 - expected_errors / max(page.nodes[0].chars, 1), 6)
            )
        return texts, confidences

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add the extracted ``text`` and its ``confidence``, the expected fraction of correctly classified characters.

        The text consists of the blocks with a content marginal of at least 0.5, in document order, joined by single
        spaces. Null or empty HTML yields an empty string; malformed, deeply nested and long pages are parsed in full.
        Rows are processed independently, so duplicates and null ids pass through. Existing columns with these two
        names are overwritten. Empty input returns an empty DataFrame.
        """
        schema = "text string, confidence double"
        return add_arrow_columns(
            pages,
            lambda htmls: self.main_texts(to_python_strings(htmls)),
            schema,
            text_or_empty(html_col),
        )


def _labels_from_landmarks(page: Page) -> list[bool] | None:
    """Label each text block as content if it is inside the page's only ``article`` and outside any boilerplate.

    Return None if the markup is ambiguous: there is not exactly one article, it has elements of unclear purpose,
    or it has no more non-link text than the unmarked rest of the page.
    """
    in_article = [False]
    in_boilerplate = [False]
    article_count = 0
    char_margin = 0
    for node, parent in zip(page.nodes[1:], page.parents[1:]):
        in_boilerplate.append(in_boilerplate[parent] or is_boilerplate(node))
        in_article.append(
            (in_article[parent] or node.tag == "article") and not in_boilerplate[-1]
        )
        is_ambiguous = in_article[-1] and (
            node.name or node.controls or node.tag in ("div", "section")
        )
        if in_article[parent] and (node.tag == "header" or is_ambiguous):
            return None
        article_count += in_article[-1] and node.tag == "article"
        if node.text and not in_boilerplate[-1]:
            char_margin += (node.chars - node.link_chars) * (
                1 if in_article[-1] else -1
            )
    return (
        [label for node, label in zip(page.nodes, in_article) if node.text]
        if article_count == 1 and char_margin > 0
        else None
    )


def label_by_landmarks(
    pages: DataFrame, html_col: str = "html", *, sample_pages: int = SAMPLE_PAGES
) -> DataFrame:
    """Build training rows for ``fit_extractor`` from up to ``sample_pages`` pages with unambiguous article markup."""
    html_df = pages.select(text_or_empty(html_col).alias("html"))
    article_pages = html_df.filter(
        col("html").contains("<article") & (octet_length("html") <= SAMPLE_PAGE_BYTES)
    )

    def label_batch(htmls: pa.Array):
        return [
            [
                _labels_from_landmarks(parse_page(html))
                for html in to_python_strings(htmls)
            ]
        ]

    return add_arrow_columns(
        bounded_sample(article_pages, sample_pages),
        label_batch,
        "is_content array<boolean>",
        "html",
    )


def _label_node_states(page: Page, is_content: Sequence[bool]) -> list[int]:
    """Derive each node's state from the leaf labels.

    The article is the smallest element containing all content blocks; its ancestors are wrappers.
    """
    content_counts = [0] * len(page.nodes)
    for leaf, label in zip(
        (index for index, node in enumerate(page.nodes) if node.text),
        is_content,
        strict=True,
    ):
        content_counts[leaf] = int(bool(label))
    for index in range(len(content_counts) - 1, 0, -1):
        content_counts[page.parents[index]] += content_counts[index]
    article = max(
        index
        for index, node in enumerate(page.nodes)
        if content_counts[index] == content_counts[0] and not node.text
    )
    return [
        FURNITURE if not count else WRAPPER if index < article else CONTENT
        for index, count in enumerate(content_counts)
    ]


def fit_extractor(
    labelled: DataFrame | None = None,
    *,
    sample_pages: int = SAMPLE_PAGES,
    layout_pages: int = LAYOUT_PAGES,
) -> Extractor:
    """Train on 4/3 * ``layout_pages`` synthetic pages and at most ``sample_pages`` labelled pages of up to 200 kB.

    ``labelled`` has the columns ``html`` and ``is_content``, which holds one boolean per text leaf of ``parse_page``.
    Rows with nulls are dropped and the rest are deduplicated.
    """
    pages = [parse_page(generate_page(seed)) for seed in training_seeds(layout_pages)]
    labels = [
        [ARTICLE_WORD in node.text for node in page.nodes if node.text]
        for page in pages
    ]
    if labelled is not None:
        valid_pages = (
            labelled.select("html", "is_content")
            .dropna()
            .filter(octet_length("html") <= SAMPLE_PAGE_BYTES)
        )
        for html, is_content in bounded_sample(
            materialize(valid_pages), sample_pages
        ).collect():
            pages.append(parse_page(html))
            labels.append(is_content)
    states = np.concatenate(
        [
            _label_node_states(page, page_labels)
            for page, page_labels in zip(pages, labels)
        ]
    )
    return Extractor(
        TreeCrf.fit(build_page_forest(pages), states, N_FEATURES, len(STATES))
    )
