"""Synthetic training pages for the bundled classifier: filler text in randomized layouts.

The main text is labelled by construction. Sites vary in their markup signals: some use semantic
tags, some descriptive class names, and some neither, so the model also learns from structure alone.
When available, hand-labelled pages from the target crawl make a better training set.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.html.dom import MARKER
from panelcast.llm.html.features import BOILERPLATE_CUES, CONTENT_CUES
from panelcast.llm.tasks import map_batches

_CUES = {
    part: words.split() for part, words in (CONTENT_CUES | BOILERPLATE_CUES).items()
}
_SEMANTIC_TAGS = {
    "article": ["article"],
    "content": ["main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "comment": ["section", "div"],
    "related": ["aside", "section", "div"],
    "advert": ["aside", "div", "div"],
    "meta": ["footer", "p", "div"],
}
_WRAPPERS = (
    "wrapper",
    "container",
    "page",
    "row",
    "col-md-8",
    "inner",
    "layout",
    "site",
    "box",
)
_MISLEADING_WRAPPERS = (
    "sidebar-left",
    "layout nav-fixed",
    "ad-layout",
    "content-sidebar-wrap",
)


def generate_pages(
    spark: SparkSession, num_pages: int = 4000, first_seed: int = 0
) -> DataFrame:
    """Generate a deterministic DataFrame of ``page_id`` and labelled ``html``."""

    def generate_batches(batches):
        for batch in batches:
            yield {
                "page_id": batch["id"],
                "html": list(map(make_page, batch["id"].to_pylist())),
            }

    seeds = spark.range(first_seed, first_seed + num_pages)
    return map_batches(seeds, generate_batches, "page_id bigint, html string")


def make_page(seed: int) -> str:
    return _SiteGenerator(seed).page()


def _keep_if_distinguishable(html: str) -> str:
    """Return in-article boilerplate, or "" if it is indistinguishable from the surrounding text."""
    opening_tag = html.partition(">")[0]
    has_cue = "class=" in opening_tag or not opening_tag.startswith(
        ("<div", "<section", "<p")
    )
    return html if has_cue or html.count("<a ") > 1 or "<input" in html else ""


class _SiteGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic = self.choice((0, 0, 0.6, 1, 1))
        self.telling = self.choice((0, 0.5, 0.9, 1))
        self.paragraph_tag = self.choice(("p",) * 7 + ("div", "br"))
        self.paragraph_name = self.choice(("",) * 5 + ("text", self.words(1, 1)))
        self.paragraph_words = self.choice((12, 40, 80, 160, 400))
        self.punctuated = self.choice((0, 0.7, 0.95, 1, 1))
        self.linked = self.choice((0, 0, 0.1, 0.4))
        self.clutter = self.choice((0.15, 0.6, 1, 1.4))
        self.opaque = self.choice((0, 0.5, 1))
        self.nesting = self.choice((0, 0.15, 0.4))

    def page(self) -> str:
        article = (
            self.article() if self.chance(0.96) else self.sometimes(0.7, self.related)
        )
        extras = self.shuffled(
            [self.sometimes(0.3, self.related), self.sometimes(0.2, self.advert)]
        )
        content = (
            self.sometimes(0.15, self.menu)
            + self.sometimes(0.15, self.advert)
            + article
        )
        content += extras + self.sometimes(0.5, self.comments)
        if self.chance(0.55):
            content = self.part("content", content)
        columns = [
            self.sometimes(0.2, self.sidebar),
            content,
            self.sometimes(0.45, self.sidebar),
        ]
        if self.chance(0.08):
            cells = "".join(f"<td>{cell}</td>" for cell in columns if cell)
            columns = [f"<table><tr>{cells}</tr></table>"]
        elif self.chance(0.05):
            columns = [
                self.element("div", "".join(columns), self.choice(_MISLEADING_WRAPPERS))
            ]
        top = (
            self.sometimes(0.25, self.notice)
            + self.choice((self.header, self.menu, str))()
        )
        top += self.sometimes(0.3, self.menu) + (
            self.advert() if self.chance(0.35) else ""
        )
        bottom = self.sometimes(0.2, self.form) + self.sometimes(0.15, self.advert)
        bottom += (self.footer() if self.chance(0.85) else "") + self.sometimes(
            0.25, self.notice
        )
        body = (
            top + self.wrapped("".join(columns)) + bottom
            if self.chance(0.95)
            else article
        )
        if self.chance(0.06):
            body = self.page_table(content)
        elif self.chance(0.08):
            body = self.flat_page()
        if self.chance(0.04):
            body = f"<form>{body}<input></form>"
        elif self.chance(0.04):
            body = self.element("div", body, self.choice(_MISLEADING_WRAPPERS))
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{self.wrapped(body)}"

    def page_table(self, content: str) -> str:
        """Build a table-based page layout whose cells may contain bare text."""
        top = self.choice(
            (self.header(), self.menu(), self.words(1, 8), self.advert(), "")
        )
        left = self.choice((self.menu(), self.links(2, 9, 2), self.sidebar(), ""))
        bottom = self.choice((self.footer(), self.rights(), self.rights(), ""))
        rows = ([top], [left, content, self.sometimes(0.3, self.sidebar)], [bottom])
        cells = ("".join(f"<td>{cell}</td>" for cell in row if cell) for row in rows)
        return self.element("table", "".join(f"<tr>{row}</tr>" for row in cells))

    def flat_page(self) -> str:
        """Build a page whose sections are all siblings, with or without an article element."""
        text = (
            self.element("h1", self.words(1, 12))
            + self.several(1, 20, self.block)
            + "<br>"
        )
        article = self.element(
            self.choice(("span", "span", "article")), text, "", f" {MARKER}"
        )
        footer = self.choice(
            (self.footer(), self.notice(), f"<div>© {self.prose(15, 0.4)}</div>")
        )
        return self.choice((self.header, self.menu))() + article + footer

    def article(self) -> str:
        tag = self.choice(("h1",) * 7 + ("h2", "h2", "div", ""))
        css_class = self.choice(
            ("", "", "", "title", "headline", "entry-title", self.words(1, 1))
        )
        title = (
            self.element(tag, self.words(1, 12) + self.choice(("", ".")), css_class)
            if tag
            else ""
        )
        title += _keep_if_distinguishable(self.sometimes(0.25, self.byline))
        if self.chance(0.2):
            title = self.element(
                self.choice(("header", "div")), title, self.named("entry-header")
            )
        blocks = [
            self.block() for _ in range(self.choice((1, 1, 2, 3, 4, 6, 9, 14, 24)))
        ]
        if self.chance(0.04):
            rows = self.several(
                2, 30, lambda: f"<tr><td>{self.prose(self.paragraph_words)}"
            )
            return f"<table {MARKER}><tr><td>{title}{rows}</table>"
        for factory in (
            self.advert,
            self.advert,
            self.related,
            self.form,
            self.notice,
            self.sidebar,
        ):
            blocks.insert(
                self.randint(0, len(blocks)),
                _keep_if_distinguishable(self.sometimes(0.1, factory)),
            )
        if self.chance(0.08):
            return self.in_instalments([title + blocks[0], *blocks[1:]])
        if self.chance(0.15):
            group_size, tag = self.randint(1, 4), self.choice(("section", "div"))
            groups = (
                "".join(blocks[i : i + group_size])
                for i in range(0, len(blocks), group_size)
            )
            blocks = [self.element(tag, group) for group in groups]
        body = "".join(blocks)
        if self.chance(0.4):
            css_class = self.named(
                self.choice(("entry-content", "article-body", "text", "content"))
            )
            body = self.wrapped(self.element("div", body, css_class))
        tail_factories = (self.byline, self.related, self.footer, self.comments)
        tail = "".join(
            _keep_if_distinguishable(self.sometimes(0.15, factory))
            for factory in tail_factories
        )
        if self.chance(0.18):
            return f"<span {MARKER}>{title}{body}<br></span>{tail}"
        if self.chance(0.12):
            return f"<span {MARKER}>{title}</span>" + self.part("article", body + tail)
        return self.part("article", title + body + tail)

    def in_instalments(self, blocks: list[str]) -> str:
        """Split an article across containers of one tag and class, interleaved with boilerplate."""
        tag = self.choice(("div", "div", "section"))
        group_size = self.randint(2, 8)
        css_class = self.named(self.choice(_CUES["article"] + _CUES["content"]))
        parts = []
        for start in range(0, len(blocks), group_size):
            inner = "".join(blocks[start : start + group_size])
            separator = self.sometimes(
                0.6, self.choice((self.advert, self.advert, self.related))
            )
            parts += [
                self.element(tag, inner, css_class, f" {MARKER}"),
                _keep_if_distinguishable(separator),
            ]
        return "".join(parts)

    def block(self) -> str:
        match self.choices(
            ("text", "heading", "list", "quote", "table"), (40, 4, 2, 2, 1)
        )[0]:
            case "heading":
                return self.heading() + self.block()
            case "list":
                max_words, max_items = self.choice((4, 15, 60, 160)), self.choice(
                    (7, 7, 30)
                )
                items = self.several(
                    1, max_items, lambda: f"<li>{self.prose(max_words, self.linked)}"
                )
                return self.element(self.choice(("ul", "ol")), items)
            case "quote":
                text = self.prose(self.paragraph_words)
                tag = self.choice(("blockquote", "blockquote", "pre", "figure"))
                return self.element(tag, self.choice((text, f"<p>{text}</p>")))
            case "table":
                num_cols, max_words = self.randint(1, 4), self.choice((2, 5, 25))

                def make_row() -> str:
                    return "<tr>" + self.several(
                        num_cols, num_cols, lambda: f"<td>{self.prose(max_words)}"
                    )

                table = f"<table>{self.choice(('', '<tbody>'))}{self.several(1, 5, make_row)}</table>"
                return self.wrapped(table)
        text = self.prose(self.paragraph_words if self.chance(0.8) else 5, self.linked)
        if self.chance(0.02):
            text = self.rights()
        if self.paragraph_tag == "br":
            return f"{text}<br>"
        if self.chance(0.05):
            text += f"<br>{self.prose(self.paragraph_words)}"
        return self.element(self.paragraph_tag, text, self.paragraph_name)

    def header(self) -> str:
        site_name = self.choice((self.link(1, 3), self.words(1, 3)))
        brand = self.element(self.choice(("h1", "div", "p", "h2")), site_name)
        extras = self.sometimes(0.4, lambda: self.remark(12)) + self.sometimes(
            0.15, self.form
        )
        return self.part(
            "header", brand + extras + (self.menu() if self.chance(0.7) else "")
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2, 9, 2))

    def footer(self) -> str:
        text = self.several(0, 1, lambda: self.remark(40))
        text += self.choice(("{}", "{}", "<p>{}</p>")).format(self.rights())
        return self.part(
            "footer", self.sometimes(0.5, lambda: self.links(2, 7, 2)) + text
        )

    def rights(self) -> str:
        return self.choice(("", "© ", "© ", f"{self.words(1, 3)} © ")) + self.prose(
            25, 0.3
        )

    def sidebar(self) -> str:
        def make_widget() -> str:
            inner = self.choice(
                (self.links(2, 7, 6), self.remark(90), self.advert(), self.form())
            )
            return self.wrapped(self.sometimes(0.7, self.heading) + inner)

        return self.part("sidebar", self.several(1, 3, make_widget))

    def notice(self) -> str:
        text = self.choice((self.prose(50, 0.3), self.remark(50)))
        action = self.choice(("<button>OK</button>", self.link(1, 2), ""))
        return self.part("notice", f"{text} {action}")

    def advert(self) -> str:
        text = self.choice(
            (self.prose(25), self.prose(25, 0.5), self.link(2, 12), self.remark(50))
        )
        return self.part("advert", text)

    def form(self) -> str:
        intro = self.sometimes(0.4, self.heading) + self.sometimes(
            0.6, lambda: self.remark(30)
        )
        fields = self.several(
            1, 3, lambda: self.wrapped(f"<label>{self.words(1, 4)}<input>")
        )
        if self.chance(0.5):
            return f'<form {MARKER}="false">{intro}{fields}</form>'
        return self.part("form", f"{intro}<form>{fields}</form>")

    def byline(self) -> str:
        return self.part("meta", f"{self.words(1, 3)} {self.several(0, 3, self.link)}")

    def related(self) -> str:
        def make_teaser() -> str:
            return self.element(tag, f"<h3>{self.link(3, 9)}</h3>{self.remark(35)}")

        tag = self.choice(("div", "li", "article" if self.semantic else "div"))
        entries = (
            self.several(1, 5, make_teaser)
            if self.chance(0.35)
            else self.links(2, 6, 9)
        )
        return self.part("related", self.sometimes(0.6, self.heading) + entries)

    def comments(self) -> str:
        tag = self.choice(("div", "div", "li", "article" if self.semantic else "div"))
        css_class = self.named("comment")
        text_class = self.named(self.choice(("text", "comment-body")))
        max_words = self.choice((15, 50, 160))
        author_tag = self.choice(("div", "p", "h4", "b", "b"))
        link_author = self.chance(0.5)
        show_author = self.chance(0.85)
        wrap_text = self.chance(0.4)

        def make_comment() -> str:
            author = (
                f"{self.link() if link_author else self.words(1, 2)} {self.words(0, 3)}"
            )
            text = self.several(1, 2, lambda: f"<p>{self.prose(max_words)}</p>")
            text = self.element("div", text, text_class) if wrap_text else text
            reply = make_comment() if self.chance(0.1) else ""
            return self.element(
                tag,
                self.element(author_tag, author) * show_author + text + reply,
                css_class,
            )

        thread = self.several(1, 8, make_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        heading = self.heading() if self.chance(0.7) else ""
        return self.part("comment", heading + thread + self.sometimes(0.4, self.form))

    def part(self, kind: str, inner: str) -> str:
        """Build a page section identified by a semantic tag, a class name, both or neither."""
        tags = _SEMANTIC_TAGS.get(kind, ["div"])
        tag = self.choice(tags) if self.chance(self.semantic) else "div"
        pattern = self.choice(
            ("{}", "{}", "{}", "site-{}", "{}-area", "post-{}", "{}-content")
        )
        if kind in BOILERPLATE_CUES and self.chance(0.2):
            pattern = "{}-" + self.choice(_CUES[self.choice(list(BOILERPLATE_CUES))])
        css_class = self.named(pattern.format(self.choice(_CUES[kind])))
        if tag not in ("div", "section", "p") and self.chance(0.6):
            css_class = ""
        label_attr = (
            "" if kind == "content" else f' {MARKER}="{str(kind == "article").lower()}"'
        )
        return self.element(
            tag, inner if tag == "p" else self.wrapped(inner), css_class, label_attr
        )

    def named(self, css_class: str) -> str:
        return (
            css_class
            if self.chance(self.telling)
            else self.words(1, 1) * self.chance(self.opaque)
        )

    def element(
        self, tag: str, inner: str, css_class: str = "", label_attr: str = ""
    ) -> str:
        class_attr = f' class="{css_class}"' if css_class else ""
        return f"<{tag}{class_attr}{label_attr}>{inner}</{tag}>"

    def wrapped(self, inner: str) -> str:
        while self.chance(self.nesting):
            inner = self.element("div", inner, self.named(self.choice(_WRAPPERS)))
        return inner

    def heading(self) -> str:
        return self.element(self.choice(("h2", "h3", "h4")), self.words(1, 7))

    def remark(self, max_words: int) -> str:
        return self.element(self.choice(("p", "p", "div")), self.prose(max_words, 0.1))

    def links(self, min_links: int, max_links: int, max_words: int) -> str:
        pattern = self.choice(
            ("<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<p>{}</p>", "{}<br>")
        )
        links = self.several(
            min_links, max_links, lambda: pattern.format(self.link(1, max_words))
        )
        return f"<ul>{links}</ul>" if pattern.startswith("<li>") else links

    def link(self, min_words: int = 1, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def prose(self, max_words: int, link_probability: float = 0) -> str:
        link = (
            f" {self.link(1, 5)} {self.words(1, 6)}"
            if self.chance(link_probability)
            else ""
        )
        return self.words(1, max_words) + link + "." * self.chance(self.punctuated)

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.choices(range(2, 10), k=self.randint(min_words, max_words))
        return " ".join(
            self.choice(string.ascii_lowercase) * length for length in lengths
        )

    def several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def sometimes(self, probability: float, factory) -> str:
        return factory() if self.chance(probability * self.clutter) else ""

    def shuffled(self, parts: list[str]) -> str:
        return "".join(self.sample(parts, len(parts)))

    def chance(self, probability: float) -> bool:
        return self.random() < probability
