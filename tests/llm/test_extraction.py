"""The pages here, with their adverts and reader comments, are made up for the tests."""

from itertools import product

import numpy as np
import pytest

from cohortlab.llm.dom import parse_page
from cohortlab.llm.extraction import LAYOUT_PAGES, fit_extractor, label_by_landmarks
from cohortlab.llm.page_layouts import ARTICLE_WORD, generate_page
from cohortlab.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import prose, with_conflicting_columns

TITLE = "Harbor reopens after the storm"
FIRST = prose(1, 60)
SECOND = prose(2, 45)
REMARK = prose(3, 70)
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/s">Sport</a>'
PAGES = [
    STORY,
    f"""<header><h1>Daily Bugle</h1></header><nav>{MENU}</nav><main><article>{STORY}<footer>Filed under news</footer>
    </article><section id="comments"><article><p>{REMARK * 5}</p></article></section></main><aside>{REMARK}</aside>""",
    f"""<div id="top">{MENU}</div><div class="cookieBanner">{prose(4, 25)}</div><div class="post"><h1>{TITLE}</h1>
    <p>{FIRST}<div class="ad-slot">{prose(5, 20)}</div><p>Yes.<p>{SECOND}<form><label>Email</label><input></form></div>
    <div class="footer">{prose(6, 20)}</div>""",
    f"""<div class="q1">{MENU}</div><div class="q2"><div class="q3">{STORY}</div><div class="q4">
    {f'<div class="q5"><span>ann</span><p>{REMARK}</p></div>' * 4}</div></div><div class="q6">© 2020 Bugle</div>""",
    f"""<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td><h2>{TITLE}</h2>{FIRST}<br><br>Yes.<br><br>{SECOND}
    <tr><td>© 2020 Bugle</table>""",
    f"""<form><div>{MENU}</div><div><div><h1>{TITLE}</h1></div><div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div>
    </div></div><div>{prose(7, 12)}</div></form>""",
]
# Templates whose boilerplate is longer than a short article, or is marked only by a paragraph class or a compound name.
NOISY_PAGE_TEMPLATES = {
    "paragraph_advert": f'<nav>{MENU}</nav><article>{{}}<p class="ad">{REMARK}</p></article>',
    "long_sidebar": f'<div class="sidebar"><p>{REMARK}</p><p>{REMARK}</p></div><div class="main">{{}}</div>',
    "long_footer": f"<section>{{}}</section><footer><p>{REMARK}</p></footer>",
    "form": f"<article>{{}}<form><p>{prose(8, 25)}</p><label>Name</label><input></form></article>",
    "compound_names": f'<div id="maincontent">{{}}<div id="commentlist"><p>{REMARK}</p></div></div>',
    "german_names": f'<div id="inhalt">{{}}<div class="werbung"><p>{REMARK}</p></div></div>',
    "accessible_name": f'<main>{{}}<section aria-label="Reader comments"><p>{REMARK}</p></section></main>',
}


@pytest.fixture(scope="module")
def extractor():
    return fit_extractor()


def test_message_passing_matches_brute_force():
    rng = np.random.default_rng(1)
    parents = [-1, 0, 1, 1, 0, -1, 5]
    model = TreeCrf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    node_weights = np.zeros((7, 3))
    edge_weights = np.zeros((3, 3))
    for states in product(range(3), repeat=7):
        edges = [
            (states[parent], state)
            for parent, state in zip(parents, states)
            if parent >= 0
        ]
        weight = np.exp(
            model.emissions[range(7), states].sum()
            + sum(model.transitions[edge] for edge in edges)
        )
        node_weights[range(7), states] += weight
        np.add.at(edge_weights, tuple(zip(*edges)), weight)
    total = node_weights[0].sum()
    actual = model.infer(Forest.of(parents, np.arange(7)[:, None]))
    assert all(
        map(
            np.allclose,
            actual,
            (node_weights / total, edge_weights / total, np.log(total)),
        )
    )


@pytest.mark.parametrize("page", range(len(PAGES)))
def test_extracts_article_from_handwritten_layouts(extractor, page):
    texts, _ = extractor.main_texts(
        [f"<html><head><title>{TITLE} - Bugle</title></head><body>{PAGES[page]}"]
    )
    assert texts == [f"{TITLE} {FIRST} Yes. {SECOND}"]


@pytest.mark.parametrize("frame", NOISY_PAGE_TEMPLATES)
@pytest.mark.parametrize("words", [12, 60])
def test_separates_short_article_from_longer_boilerplate(extractor, frame, words):
    page = NOISY_PAGE_TEMPLATES[frame].format(
        f"<h1>{TITLE}</h1><p>{prose(9, words)}</p>"
    )
    assert extractor.main_texts([f"<title>{TITLE}</title>{page}"])[0] == [
        f"{TITLE} {prose(9, words)}"
    ]


def test_precision_and_recall_are_high_on_held_out_layouts(extractor):
    pages = [generate_page(seed) for seed in range(LAYOUT_PAGES, LAYOUT_PAGES + 300)]
    words = " ".join(extractor.main_texts(pages)[0]).split()
    true_positives = sum(ARTICLE_WORD in word for word in words)
    num_expected = sum(
        html.partition("</title>")[2].count(f"{ARTICLE_WORD} ") for html in pages
    )
    assert true_positives / len(words) > 0.98 and true_positives / num_expected > 0.98


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#233;&#x1F600; &lt;i&gt;<br>d &am</p>",
            ["a bc &amp; é😀 <i> d &am"],
        ),
        (
            "<script>'</p>'</script><style>p{}</style><!-- x --><![odd[ x ]]>a<svg><text>x</text></svg>b",
            ["ab"],
        ),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<ul><li>a<li>b<p>c<li>d</ul></div>e</body>f", ["a", "b", "c", "d", "ef"]),
        ('<p hidden>x<p>a<span style="display: none">x<span>x</span>x</span>b', ["ab"]),
    ],
    ids=["references", "unseen", "overlong", "unclosed", "hidden"],
)
def test_parsed_blocks_match_browser_rendering(html, blocks):
    assert [node.text for node in parse_page(html).nodes if node.text] == blocks


def test_handles_edge_case_pages(spark, extractor):
    cases = {
        None: "",
        "": "",
        "<html></html>": "",
        FIRST: FIRST,
        "<div>" * 5_000 + FIRST: FIRST,
    }
    cases |= {
        f"<article>{f'<p>{FIRST}' * 5_000}": " ".join([FIRST] * 5_000),
        f"<nav>{MENU}</nav>": "",
    }
    pages = [(None, html, "old") for html in cases] * 2
    pages = with_conflicting_columns(
        spark.createDataFrame(pages, "id long, html string, text string")
    )
    assert [row.text for row in extractor.extract(pages.coalesce(1)).collect()] == list(
        cases.values()
    ) * 2
    assert extractor.extract(pages.limit(0)).collect() == []


def test_labels_only_pages_with_unambiguous_landmarks(spark):
    cases = {
        f"<nav>{MENU}</nav><article><p>{FIRST}<aside>{REMARK}</aside></article>": [
            False,
            True,
            False,
        ],
        f"<div>{STORY}</div><aside><article>{REMARK}</article></aside>": None,
        f"<div>{STORY}</div><article>Teaser</article>": None,
        f"<article>{STORY}<div>{REMARK}</div></article>": None,
    }
    pages = spark.createDataFrame(
        [(html,) for html in [*cases, None, STORY]], "html string"
    )
    assert dict(label_by_landmarks(pages).collect()) == cases


def test_extractor_learns_from_labelled_pages(spark):
    def make_page(seed: int) -> str:
        return f"<article><p>{prose(seed)}</p></article><aside>{prose(-seed - 500)}</aside>"

    rows = [(make_page(seed), [False, True]) for seed in range(40)] + [
        (None, [True]),
        (make_page(1), None),
    ]
    extractor = fit_extractor(
        spark.createDataFrame(rows, "html string, is_content array<boolean>"),
        layout_pages=5,
    )
    assert extractor.main_texts([make_page(99)])[0] == [prose(-599)]
