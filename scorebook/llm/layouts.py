"""Synthetic labelled pages in common layouts, for training the extractor without real labels.

The text is filler because the extractor uses only structure and lengths, never the words.
Each page marks its sections with semantic tags, with class names or not at all.
"""

import random
from collections.abc import Iterator

from scorebook.llm.dom import NAME_KINDS, TAG_KINDS

_PARAGRAPH_TEMPLATES = (
    ["<p>{}</p>"] * 9 + ["<p>{}<br></p>"] * 2 + ["<div>{}</div>", "{}<br>"]
)

# Class names that suggest boilerplate even though the element contains the article.
_MISLEADING_CLASSES = [
    "has-sidebar",
    "content with-sidebar",
    "post comments-open",
    "no-ads",
    "nav-closed",
]


class _SyntheticPage:
    """Builder for one random page. ``main`` collects the article's blocks as they are generated."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(["tags", "tags", "classes", "classes", "bare"])
        self.verbosity = self.random.choice(
            [20, 50, 50, 120] + [2, 6] * (self.style != "bare")
        )
        self.chattiness = self.random.choice([10, 25, 25, 60, 200])
        self.paragraph_form = self.random.choice(_PARAGRAPH_TEMPLATES)
        self.main: list[str] = []
        self._texts = 0

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def text(self, typical_words: float, main: bool = False) -> str:
        self._texts += 1
        n_words = int(typical_words * self.random.lognormvariate(-0.3, 0.8))
        text = f"t{self._texts}" + " lorem" * n_words
        if main:
            self.main.append(text)
        return text

    def link(self, typical_words: float = 1) -> str:
        return f'<a href="/">{self.text(typical_words)}</a>'

    def links(self, typical_words: float = 1) -> str:
        items = [self.link(typical_words) for _ in self.times(1, 8)]
        if self.maybe(0.3):
            return " | ".join(items)
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"

    def prose(self, typical_words: float) -> str:
        if self.maybe(0.4):
            return self.text(typical_words)
        return "".join(f"<p>{self.text(typical_words)}</p>" for _ in self.times(1, 2))

    def part(self, kind: str, inner_html: str) -> str:
        if (
            self.style == "tags"
            and kind in TAG_KINDS
            and kind != "notice"
            or kind == "form"
        ):
            tag = TAG_KINDS[kind].split()[0]
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        class_name = self.random.choice(
            NAME_KINDS.get(kind, NAME_KINDS["content"]).split()
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def comment(self) -> str:
        if self.style != "bare" and self.maybe(0.3):
            return f"<p>{self.text(self.chattiness)}</p>"
        author = self.random.choice(
            ["", f"<div>{self.link()}</div>", f"<h4>{self.text(2)}</h4>"]
        )
        body = self.prose(self.chattiness)
        body = self.part("content", body) if self.maybe(0.3) else body
        return self.part(
            self.random.choice(["comments", "box", "article"]), author + body
        )

    def teaser(self) -> str:
        inner_html = f"<h3>{self.link(5)}</h3>{self.prose(15)}"
        return self.part(self.random.choice(["box", "article"]), inner_html)

    def wrapped(self, inner_html: str) -> str:
        misleading_wrapper = (
            f'<div class="{self.random.choice(_MISLEADING_CLASSES)}">{{}}</div>'
        )
        wrappers = (
            ["{}"] * 12
            + ["<div>{}</div>"] * 6
            + [misleading_wrapper, "<form>{}</form>"]
        )
        return self.random.choice(wrappers).format(inner_html)

    def clutter(self, kind: str) -> str:
        heading = f"<h3>{self.text(2)}</h3>" * self.maybe(0.6)
        if kind == "menu":
            inner_html = self.links()
        elif kind == "header":
            tag = self.random.choice(["h1", "div", "div", "p"])
            site_name = self.link(2) if self.maybe(0.6) else self.text(2)
            inner_html = f"<{tag}>{site_name}</{tag}>" + self.clutter(
                "menu"
            ) * self.maybe(0.5)
        elif kind == "sidebar":
            blurb = self.prose(self.chattiness)
            teasers = "".join(self.teaser() for _ in self.times(1, 3))
            inner_html = heading + self.random.choice([self.links(5), blurb, teasers])
        elif kind == "comments":
            inner_html = heading + "".join(self.comment() for _ in self.times(1, 10))
        else:
            inner_html = self.prose(10) + self.random.choice(
                ["", "", self.link(), self.links()]
            )
        return self.part(kind, inner_html)

    def some_clutter(self, **probabilities: float) -> str:
        return "".join(
            self.clutter(kind) for kind, p in probabilities.items() if self.maybe(p)
        )

    def paragraph(self) -> str:
        text = self.text(self.verbosity if self.maybe(0.85) else 2, main=True)
        if self.maybe(0.2):
            max_links = 1 + len(text) // 200
            text = text.replace(
                " lorem lorem", ' <a href="/">lorem lorem</a>', max_links
            )
        template = (
            self.paragraph_form
            if self.maybe(0.85)
            else self.random.choice(_PARAGRAPH_TEMPLATES)
        )
        return template.format(text)

    def section(self) -> str:
        def render_items(tag: str, typical_words: int) -> str:
            texts = (self.text(typical_words, main=True) for _ in self.times(1, 4))
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        if self.maybe(0.75):
            return self.paragraph()
        boilerplate_kind = self.random.choice(
            ["advert", "extras", "sidebar", "form", "notice", "menu"]
        )
        renderers = [
            lambda: f"<h2>{self.text(4, main=True)}</h2>{self.paragraph()}",
            lambda: f"<ul>{render_items('li', 8)}</ul>",
            lambda: f"<blockquote>{render_items('p', 20)}</blockquote>",
            lambda: f"<figure>{render_items('figcaption', 8)}</figure>",
            lambda: f"<section>{self.paragraph()}{self.paragraph()}</section>",
            lambda: f"<table><tr>{render_items('td', 2)}</tr><tr>{render_items('td', 2)}</tr></table>",
            *[
                lambda: self.clutter(
                    "menu" if self.style == "bare" else boilerplate_kind
                )
            ]
            * 2,
        ]
        return self.random.choice(renderers)()

    def article(self) -> str:
        title = ""
        if self.maybe(0.85):
            tag = "h1" if self.maybe(0.85) else "h2"
            title = f"<{tag}>{self.text(7, main=True)}</{tag}>"
            title = self.part("header", title) if self.maybe(0.15) else title
        sections = self.times(0, self.random.choice([1, 6, 12, 30]))
        body = self.paragraph() + "".join(self.section() for _ in sections)
        if self.maybe(0.3):
            body = self.part("content", body)
            if self.maybe(0.3):
                body += self.clutter("menu" if self.style == "bare" else "advert")
                body += self.part(
                    "content", "".join(self.paragraph() for _ in self.times(1, 5))
                )
        after = self.some_clutter(extras=0.15, footer=0.1, comments=0.1) * (
            self.style != "bare"
        )
        return self.part(
            "article" if self.maybe(0.85) else "main", title + body + after
        )

    def html(self) -> str:
        main_column = self.some_clutter(advert=0.3) + self.wrapped(self.article())
        main_column += self.some_clutter(comments=0.3, form=0.15)
        main_column = self.part("main", main_column) if self.maybe(0.4) else main_column
        columns = [
            self.some_clutter(sidebar=0.15),
            main_column,
            self.some_clutter(sidebar=0.35),
        ]
        if self.maybe(0.12):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        before = self.some_clutter(notice=0.2, header=0.5, menu=0.7, advert=0.2)
        after = self.some_clutter(advert=0.15, footer=0.85, notice=0.15)
        return self.wrapped(before + self.wrapped("".join(columns)) + after)


def generate_training_pages(count: int = 1000) -> Iterator[tuple[str, str]]:
    """Yield deterministic (HTML, main text) pairs. A few are all main text or all boilerplate."""
    for seed in range(count):
        page = _SyntheticPage(seed)
        if seed % 20 == 0:
            markup = "".join(page.paragraph() for _ in page.times(1, 4))
        elif seed % 20 == 1:
            markup = page.text(page.verbosity, main=True)
        elif seed % 20 == 2 and page.style != "bare":
            markup = page.some_clutter(
                header=0.5, menu=0.8, advert=0.5, sidebar=0.3, footer=0.8
            )
        else:
            markup = page.html()
        yield markup, "\n".join(page.main)
