"""Generate labelled synthetic pages in common website layouts.

Only pages with semantic markup can be labelled from their own tags. These pages give the extraction model training
data for the other cases: opaque class names, layout tables, and boilerplate inside the article. The model ignores
ordinary vocabulary, so the text is filler, and a dedicated filler word labels the article's blocks.
"""

import random

ARTICLE_WORD, FURNITURE_WORD = "story", "other"

# Maps each page component to its semantic HTML tag and commonly used class names.
PAGE_COMPONENTS = {
    "masthead": ("header", ["header", "site-header", "masthead", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "modal"]),
    "advert": ("div", ["ad", "advert", "sponsored", "promo"]),
    "sidebar": ("aside", ["sidebar", "rail", "widget"]),
    "related": ("aside", ["related", "share", "post-tags"]),
    "preview": ("article", ["card", "teaser", "preview"]),
    "signup": ("form", ["newsletter", "signup", "search"]),
    "comments": ("section", ["comments", "discussion", "post-comments"]),
    "comment": ("article", ["comment", "reply", "item", "comment-body"]),
    "byline": ("div", ["byline", "meta", "post-meta"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "article": ("article", ["article", "post", "entry", "story", "content"]),
    "title": ("header", ["entry-header", "post-title", "headline"]),
    "body": ("div", ["entry-content", "article-body", "text"]),
    "section": ("section", ["section", "part"]),
    "main": (
        "main",
        ["main", "container", "page", "layout has-sidebar", "content with-sidebar"],
    ),
}
# Paragraph markup templates and their sampling weights.
PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 5,
    "<div>{}</div>": 2,
    "{}<br>": 2,
    "<p class=x>{}</p>": 1,
    "<div class=x><p>{}</div>": 1,
}


class _SyntheticSite:
    """HTML generator for one site, with markup conventions determined by a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = ("tidy", "named", "opaque")[seed % 3]
        self.names = {
            component: self.random.choice(names)
            for component, (_, names) in PAGE_COMPONENTS.items()
        }
        if self.style == "opaque":
            class_prob = self.random.choice([1, 1, 0.75, 0])
            self.names = {
                component: self.maybe(class_prob, f"x{i}")
                for i, component in enumerate(PAGE_COMPONENTS)
            }
        self.paragraph = self.random.choices(
            list(PARAGRAPH_TEMPLATE_WEIGHTS), list(PARAGRAPH_TEMPLATE_WEIGHTS.values())
        )[0]

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int, word: str = FURNITURE_WORD) -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self.random.random())
        )

    def several(self, min_count: int, max_count: int, make_html) -> str:
        return "".join(
            make_html() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(self, name: str, content: str) -> str:
        tag = (
            PAGE_COMPONENTS[name][0]
            if self.style == "tidy" or name == "signup"
            else "div"
        )
        class_name = self.names[name]
        omit_class = (
            self.style == "tidy"
            and tag != "div"
            and name != "comments"
            and len(class_name) % 2
        )
        return (
            f"<{tag}>{content}</{tag}>"
            if omit_class
            else f'<{tag} class="{class_name}">{content}</{tag}>'
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 2) -> str:
        items = self.several(2, 5, lambda: f"<li>{self.link(max_words)}</li>")
        return self.maybe(0.6, f"<ul>{items}</ul>") or self.several(
            2, 6, lambda: self.link(max_words)
        )

    def blurb(self, phrase: str) -> str:
        text = f"{self.maybe(0.5, phrase)} {self.words(5, 35)}. {self.maybe(0.5, self.link())}"
        return self.maybe(0.5, f"<p>{text}</p>") or text

    def heading(self, phrase: str) -> str:
        level = self.random.randint(2, 4)
        return self.maybe(
            0.7, f"<h{level}>{self.maybe(0.5, phrase) or self.words(1, 3)}</h{level}>"
        )

    def advert(self) -> str:
        if self.style != "opaque" and self.random.random() < 0.25:
            return f'<p class="{self.names["advert"]}">{self.words(5, 60)}.</p>'
        return self.part(
            "advert", self.maybe(0.3, self.link(12)) or self.blurb("Advertisement")
        )

    def related(self) -> str:
        return self.part("related", self.heading("Related") + self.links(9))

    def previews(self) -> str:
        """Generate preview cards with the linked titles and excerpts of other articles."""
        cards = self.several(
            2,
            4,
            lambda: self.part(
                "preview", f"<h2>{self.link(9)}</h2><p>{self.words(10, 40)}.</p>"
            ),
        )
        return self.part("section", cards)

    def remark(self) -> str:
        """Generate plain-text boilerplate that is identifiable only by its markup or position."""
        return self.part(
            self.random.choice(["sidebar", "notice", "footer", "related", "menu"]),
            self.blurb(""),
        )

    def signup(self) -> str:
        call_to_action = self.maybe(0.4, self.words(1, 4)) or self.blurb("Subscribe")
        fields = (
            call_to_action
            + self.maybe(0.5, f"<label>{self.words(1, 2)}</label>")
            + "<input>"
        )
        return self.maybe(0.4, f"<form>{fields}</form>") or self.part("signup", fields)

    def comments(self) -> str:
        author_template = self.random.choice(
            [
                "<div>{}</div>",
                "<b>{}</b> says:",
                '<a href="/">{}</a>',
                "<h4>{}</h4>",
                "",
            ]
        )
        reply_link = self.maybe(0.4, '<a href="/">Reply</a>')
        paragraph_template = self.maybe(0.8, "<p>{}.</p>") or " {}."
        list_template = self.maybe(0.2, "<ol>{}</ol>")

        def make_comment() -> str:
            body = self.several(
                1, 2, lambda: paragraph_template.format(self.words(5, 200))
            )
            entry = author_template.format(self.words(1, 2)) + body + reply_link
            return f"<li>{entry}</li>" if list_template else self.part("comment", entry)

        thread = self.heading("Comments") + (list_template or "{}").format(
            self.several(1, 6, make_comment)
        )
        return self.part("comments", thread + self.maybe(0.3, self.signup()))

    def prose(self) -> str:
        link = self.maybe(
            0.2,
            f' <a href="/">{self.words(1, 5, ARTICLE_WORD)}</a> {self.words(2, 30, ARTICLE_WORD)}',
        )
        text = self.maybe(0.2, self.words(1, 10, ARTICLE_WORD)) or self.words(
            10, 150, ARTICLE_WORD
        )
        return self.paragraph.format(text + link + self.maybe(0.85, "."))

    def insert(self) -> str:
        """Generate a content or boilerplate block to place between an article's paragraphs."""

        def fill_template(template: str, max_words: int) -> str:
            return template.format(
                *(
                    self.words(1, max_words, ARTICLE_WORD)
                    for _ in range(template.count("{}"))
                )
            )

        list_tag = self.random.choice(["ul", "ol"])
        level = self.random.randint(2, 4)
        content_blocks = [
            fill_template(f"<h{level}>{{}}</h{level}>", 10),
            fill_template(
                f"<{list_tag}>{'<li>{}</li>' * self.random.randint(2, 5)}</{list_tag}>",
                40,
            ),
            fill_template(
                self.random.choice(
                    [
                        "<blockquote><p>{}.</p></blockquote>",
                        "<blockquote>{}</blockquote>",
                    ]
                ),
                90,
            ),
            fill_template(
                "<table><tr><th>{}</th><th>{}</th></tr><tr><td>{}</td><td>{}</td></tr></table>",
                12,
            ),
            fill_template(
                self.random.choice(
                    ["<pre>{}</pre>", "<dl><dt>{}</dt><dd>{}</dd></dl>"]
                ),
                40,
            ),
            fill_template("<figure><img><figcaption>{}</figcaption></figure>", 20),
        ]
        make_boilerplate = self.random.choice(
            [self.advert, self.advert, self.related, self.signup, self.remark]
        )
        return self.maybe(0.7, self.random.choice(content_blocks)) or make_boilerplate()

    def article(self, headline: str) -> str:
        def make_passage() -> str:
            return self.several(
                1, 5, lambda: self.prose() + self.maybe(0.3, self.insert())
            )

        def make_section() -> str:
            return self.part(
                "section",
                self.maybe(0.7, f"<h2>{self.words(1, 8, ARTICLE_WORD)}</h2>")
                + make_passage(),
            )

        level = self.random.choice([1, 1, 1, 2])
        title = f"<h{level}>{headline}</h{level}>" + self.maybe(
            0.2, self.part("byline", f"Posted by {self.link()}")
        )
        body = self.maybe(0.2, self.several(2, 3, make_section)) or self.several(
            1, 2, make_passage
        )
        body = (
            self.maybe(
                0.15, self.paragraph.format(self.words(5, 40, ARTICLE_WORD) + ".")
            )
            or body
        )
        if self.random.random() < 0.35:
            title = self.maybe(0.7, self.part("title", title)) or title
            body = self.part("body", body)
        else:
            title = self.maybe(0.15, self.part("title", title)) or title
        footer = self.maybe(
            0.2, self.part("footer", self.maybe(0.5, self.links()) or self.words(2, 20))
        )
        footer += self.maybe(0.15, self.comments()) + self.maybe(0.1, self.signup())
        return self.part("article", self.maybe(0.9, title) + body + footer)

    def page(self) -> str:
        headline = self.words(3, 12, ARTICLE_WORD)
        site_name = self.words(1, 2)
        logo = self.random.choice(
            ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
        ).format(site_name)
        masthead = self.part(
            "masthead",
            logo + self.maybe(0.4, self.blurb("")) + self.maybe(0.5, self.links()),
        )
        notice = self.part(
            "notice",
            self.blurb("We use cookies") + self.maybe(0.6, "<button>OK</button>"),
        )
        teasers = self.heading("") + self.several(0, 2, lambda: self.blurb(""))
        sidebar = self.part("sidebar", teasers + self.maybe(0.7, self.links(9)))
        after_article = (
            self.maybe(0.3, self.related())
            + self.maybe(0.5, self.comments())
            + self.maybe(0.2, self.signup())
        )
        after_article += self.maybe(0.15, self.previews())
        columns = self.random.sample(
            [self.article(headline) + after_article, self.maybe(0.6, sidebar)], 2
        )
        layouts = [
            "{}{}",
            "{}{}",
            self.part("main", "{}{}"),
            self.part("main", "<div>{}</div><div>{}</div>"),
        ]
        middle = self.random.choice(
            [*layouts, "<table><tr><td>{}</td><td>{}</td></tr></table>"]
        ).format(*columns)
        top = (
            self.maybe(0.2, notice)
            + self.maybe(0.7, masthead)
            + self.maybe(0.8, self.part("menu", self.links()))
        )
        footer = self.part("footer", self.maybe(0.4, self.links()) + self.blurb("©"))
        bottom = (
            self.maybe(0.2, self.advert())
            + self.maybe(0.9, footer)
            + self.maybe(0.2, notice)
        )
        body = top + self.maybe(0.4, self.advert()) + middle + bottom
        content_only = self.maybe(0.5, f"<h1>{headline}</h1>") + self.several(
            1, 3, self.prose
        )
        minimal = self.part("menu", self.links()) + content_only + footer
        wrapped = self.random.choice(
            [
                f"<form><input>{body}</form>",
                f"<form>{body}</form>",
                self.part("main", body),
            ]
        )
        boilerplate_only = self.part("menu", self.links()) + self.maybe(
            0.5, self.advert() + footer
        )
        (body,) = self.random.choices(
            [body, content_only, minimal, boilerplate_only, wrapped], [70, 9, 5, 5, 11]
        )
        return f"<title>{self.maybe(0.8, headline)} | {site_name}</title>{body}"


def training_seeds(count: int) -> list[int]:
    """Return the first ``count`` seeds, plus a third as many to oversample opaque markup, which is hardest to learn."""
    return [*range(count), *range(-1, -count, -3)]


def generate_page(seed: int) -> str:
    """Generate a page whose main content is exactly the blocks that contain ``ARTICLE_WORD``."""
    return _SyntheticSite(seed).page()
