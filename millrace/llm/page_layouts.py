"""Generate labelled pages without manual annotation by embedding known articles in random site layouts.

Sites vary in how informative their markup is. A layout uses semantic tags, descriptive class names, both or neither,
and some names are deliberately misleading, so that a model must also learn from text density and structure.
"""

import html
from collections.abc import Callable
from random import Random

# Candidate semantic tags and class names for each part of a page.
PAGE_PARTS = {
    "wrapper": (
        "div main section",
        "container page row wrap content main layout-with-sidebar",
    ),
    "article": (
        "article main section",
        "article content entry main-content post story",
    ),
    "body": ("div section", "article-body entry-content prose section text"),
    "title": ("header", "article-header entry-head title"),
    "menu": ("nav", "breadcrumbs main-nav menu navbar pagination"),
    "header": ("header", "header masthead site-head top"),
    "footer": ("footer", "bottom copyright footer legal site-foot"),
    "sidebar": ("aside", "rail side sidebar widget"),
    "links": ("aside footer nav", "post-tags recommended related-posts share social"),
    "notice": ("aside dialog", "alert consent cookie-banner notice paywall"),
    "advert": ("aside", "ad ad-slot advert promo sponsored-content"),
    "form": ("form", "login newsletter search subscribe"),
    "comments": ("section", "comment-list comments discussion replies"),
    "comment": ("article li", "comment comment-body item post reply"),
}

# Ids for real article sections that look like boilerplate.
MISLEADING_NAMES = "discussion feedback-loops legal-history related-work responses search-methods social-impact".split()

# Inline ads and hidden text.
INSET_TEMPLATES = (
    '<ins class="adsbygoogle">{}</ins>',
    '<span class="ad">{}</span>',
    "<span hidden>{}</span>",
)

# Paragraph markup styles: (wrapper around all paragraphs, prefix of each, suffix of each).
PARAGRAPH_TEMPLATES = (
    ("{}", "<p>", "</p>"),
    ("{}", "<div>", "</div>"),
    ("{}", "", "<br><br>"),
    ("{}", "<div><div><p>", "</div></div>"),
    ("<ol>{}</ol>", "<li>", "</li>"),
    ("<table>{}</table>", "<tr><td>", "</tr>"),
    ("<table><tbody>{}</table>", "<tr><td>", "</tr>"),
)


class SyntheticLayout:
    """A random site layout around an article. `main_text` is the ground truth for extraction from `page()`."""

    def __init__(self, blocks: list[str], seed: int) -> None:
        self._random = Random(seed)
        self._words = " ".join(blocks).split()
        self._semantic, self._named = self._random.choice(
            [(1, 0), (0, 1), (0, 1), (0.5, 0.7), (1, 1), (0, 0)]
        )
        resampled_blocks = [
            self._phrase(2, self._random.choice([15, 60, 150]))
            for _ in range(self._random.randint(1, 12))
        ]
        self._blocks = self._random.choice([blocks, resampled_blocks])
        self._lines: list[str] = []

    @property
    def main_text(self) -> str:
        """The article's text blocks in document order."""
        return "\n".join(self._lines)

    def page(self) -> str:
        """Generate the page's HTML. A small share of pages are bare fragments or have no article."""
        if self._chance(0.06):
            return self._article()
        if self._chance(0.06):
            fragment = self._random.choice(
                ["{}", "<p>{}</p>", self._box("article", "<p>{}</p>")]
            )
            return fragment.format(self._content(self._phrase(1, 20)))
        main_column = self._some(
            0.15, self._menu, self._advert, self._notice
        ) + self._some(0.93, self._article)
        main_column += self._some(
            0.25, self._links, self._advert, self._form
        ) + self._some(0.4, self._comments)
        columns = [
            self._wrap(main_column),
            *(self._sidebar() for _ in range(self._random.choice([0, 1, 1, 2]))),
        ]
        self._random.shuffle(columns)
        row = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.1)
            else self._wrap("".join(columns))
        )
        header = self._some(0.5, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        page_html = self._wrap(
            header
            + row
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        return f"<form>{page_html}</form>" if self._chance(0.03) else page_html

    def _article(self) -> str:
        tag = self._random.choice(["h1"] * 8 + ["h2", ""])
        title = f"<{tag}>{self._content(self._phrase(1, 12))}</{tag}>" if tag else ""
        wrapper, prefix, suffix = (
            PARAGRAPH_TEMPLATES[0]
            if self._chance(0.5)
            else self._random.choice(PARAGRAPH_TEMPLATES)
        )
        sections, insert_probability = [""], self._random.choice([0, 0.15, 0.3]) * (
            wrapper == "{}"
        )
        for block in self._blocks:
            if sections[-1] and self._chance(insert_probability / 2):
                sections.append("")
            sections[-1] += (
                prefix
                + self._content(block)
                + suffix
                + self._some(insert_probability, self._insert)
            )
            sections[-1] += self._some(0.02, self._inset)
            if self._semantic == 1 or self._named == 1:
                sections[-1] += self._some(
                    0.04, self._advert, self._notice, self._form, self._links
                )
        sections = [wrapper.format(section) for section in sections]
        body = (
            "".join(self._box("body", section) for section in sections)
            if self._chance(0.4)
            else "".join(sections)
        )
        body += self._some(
            0.12 * (self._semantic + self._named > 0),
            self._section,
            self._section,
            self._paragraph,
        )
        footer = self._some(0.12, self._links, self._form) + self._some(
            0.15 * (self._named == 1), self._comments
        )
        return self._box(
            "article",
            (self._box("title", title) if self._chance(0.15) else title)
            + body
            + footer,
        )

    def _section(self) -> str:
        heading = (
            f"<h2>{self._content(self._phrase(1, 4))}</h2>" if self._chance(0.6) else ""
        )
        paragraphs = "".join(
            self._paragraph() for _ in range(self._random.randint(1, 3))
        )
        tag = self._random.choice(["section", "section", "div"])
        section_id = self._random.choice(MISLEADING_NAMES)
        return f'<{tag} id="{section_id}">{heading}{paragraphs}</{tag}>'

    def _paragraph(self) -> str:
        return f"<p>{self._content(self._phrase(8, 100))}</p>"

    def _inset(self) -> str:
        return self._random.choice(INSET_TEMPLATES).format(
            self._filler(1, self._random.choice([6, 40]))
        )

    def _insert(self) -> str:
        prefix, separator, suffix, max_items, max_words = self._random.choice(
            [
                ("<h2>", "", "</h2>", 1, 8),
                ("<h3>", "", "</h3>", 1, 8),
                ("<blockquote><p>", "<p>", "</blockquote>", 2, 40),
                ("<pre>", "", "</pre>", 1, 30),
                ("<figure><img><figcaption>", "", "</figure>", 1, 15),
                ("<ul><li>", "<li>", "</ul>", 6, 20),
                (
                    "<table><tr><td>",
                    self._random.choice(["<td>", "<tr><td>"]),
                    "</table>",
                    6,
                    6,
                ),
            ]
        )
        items = (
            self._content(self._phrase(1, max_words))
            for _ in range(self._random.randint(1, max_items))
        )
        return prefix + separator.join(items) + suffix

    def _content(self, text: str) -> str:
        self._lines.append(text)
        words = html.escape(text).split(" ")
        if len(words) > 3 and self._chance(0.3):
            link_span = slice(
                start := self._random.randrange(len(words)),
                start + self._random.randint(1, 3),
            )
            words[link_span] = [f'<a href="/">{" ".join(words[link_span])}</a>']
        if self._chance(0.03):
            words.insert(self._random.randint(0, len(words)), self._inset())
        return " ".join(words)

    def _menu(self) -> str:
        return self._box("menu", self._link_list(2))

    def _links(self) -> str:
        return self._box("links", self._some(0.5, self._caption) + self._link_list(10))

    def _header(self) -> str:
        site_name = self._random.choice(
            ["<div>{}</div>", '<a href="/">{}</a>', "<h1>{}</h1>"]
        ).format(self._filler(1, 3))
        return self._box(
            "header", site_name + self._some(0.4, self._menu, self._remark, self._form)
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.4, self._menu, self._remark) + self._remark()
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            0.4, self._links, self._remark, self._remark, self._advert, self._form
        )
        return self._box(
            "sidebar", self._some(0.5, self._caption) + (widgets or self._link_list(8))
        )

    def _notice(self) -> str:
        return self._box(
            "notice",
            self._remark()
            + f"<button>{self._filler(1, 2)}</button>" * self._chance(0.5),
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            (
                self._remark()
                if self._chance(0.7)
                else f'<a href="/">{self._filler(2, 15)}</a>'
            ),
        )

    def _form(self) -> str:
        controls = f"<label>{self._filler(1, 6)}</label><input><button>{self._filler(1, 2)}</button>"
        return self._box("form", self._some(0.5, self._remark) + controls)

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<div>{}</div>", '<a href="/">{}</a>', "<h4>{}</h4>", "<b>{}</b>", ""]
        )
        posts = (
            self._box(
                "comment",
                author_template.format(self._filler(1, 4))
                + f"<p>{self._filler(3, 120)}</p>",
            )
            for _ in range(self._random.randint(1, 6))
        )
        return self._box(
            "comments",
            self._some(0.6, self._caption)
            + "".join(posts)
            + self._some(0.3, self._form),
        )

    def _caption(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3"]), self._filler(1, 3)
        )

    def _remark(self) -> str:
        return self._random.choice(["{} ", "<p>{}</p>"]).format(
            self._filler(3, self._random.choice([20, 45, 90]))
        )

    def _link_list(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, part: str, inner_html: str) -> str:
        tag, class_name = (
            self._random.choice(choices.split()) for choices in PAGE_PARTS[part]
        )
        tag = tag if self._chance(self._semantic + 0.3 * (part == "article")) else "div"
        class_name = (
            class_name
            if self._chance(self._named)
            else self._random.choice(["", f"x{part}"])
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        return (
            self._wrap(self._box("wrapper", inner_html))
            if self._chance(0.35)
            else inner_html
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _filler(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text. The trailing dagger ensures it never equals one of the article's blocks."""
        return html.escape(self._phrase(min_words, max_words)) + "\N{DAGGER}"
