"""Synthetic training pages for the extractor: placeholder text in common site layouts, with the main content labelled.

Crawled pages can only be labelled if they have semantic markup. These pages cover the remaining cases: containers
identified only by class name, containers without hints, tables, long comment threads and misleading class names.
"""

from random import Random

from civiclake.llm.dom import HINT_WORDS, MAIN_TEXT_ATTRIBUTE, Hint

_STYLES = ("semantic", "named", "anonymous")
_MISLEADING_CLASSES = (
    "page has-sidebar",
    "layout-with-ads",
    "site sticky-header",
    "content-sidebar-wrap",
    "nav-open",
)


def training_page(seed: int) -> str:
    """Generate an HTML training page deterministically from `seed`."""
    generator = _LayoutGenerator(seed)
    if generator.chance(0.05):
        return generator.note()
    return generator.maybe(0.8, "<body>") + generator.page()


class _LayoutGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.styles = self.sample(_STYLES, self.choice([1, 1, 1, 2, 3]))
        self.plain_box = (
            "<table><tr><td>{}</td></tr></table>"
            if self.chance(0.15)
            else "<div>{}</div>"
        )
        self.marks = self.choice([0.0, 0.1, 0.15, 0.2, 0.2])

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance(probability) else ""

    def amount(self, low: int, high: int) -> int:
        """Sample a count log-uniformly between `low` and `high`, so small values are more likely, as on real pages."""
        return round(low * (high / low) ** self.random())

    def words(self, min_words: int, max_words: int) -> str:
        words = (
            "o" * self.randint(2, 8) + self.maybe(self.marks, ",")
            for _ in range(self.amount(min_words, max_words))
        )
        return " ".join(words)

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.maybe(0.9, ".")

    def link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self.words(1, max_words)}</a>"

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.amount(1, 10))]
        if self.chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.choice([" ", " | ", "<br>"]).join(links)

    def line(self, text: str) -> str:
        return self.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]).format(
            text
        )

    def heading(self) -> str:
        return f"<h3>{self.words(1, 6)}</h3>"

    def box(
        self, inner_html: str, hint: Hint, tag: str = "", *, hinted: bool = False
    ) -> str:
        style = self.choice(_STYLES[:2] if hinted else self.styles)
        if style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        if style == "anonymous":
            return self.plain_box.format(inner_html)
        class_name = self.choice(HINT_WORDS[hint].split()) + self.maybe(
            0.15, "-content"
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def advert(self, hinted: bool = False) -> str:
        inner_html = self.choice(
            [self.prose(2, 60), self.link(15), f"{self.prose(3, 30)} {self.link()}"]
        )
        return self.box(
            self.line(inner_html), Hint.ADVERT, self.maybe(0.3, "aside"), hinted=hinted
        )

    def notice(self, hinted: bool = False) -> str:
        inner_html = self.maybe(0.2, self.heading()) + self.line(
            f"{self.prose(5, 80)} {self.maybe(0.5, self.link())}"
        )
        return self.box(inner_html, Hint.NOTICE, self.maybe(0.5, "form"), hinted=hinted)

    def sidebar(self, hinted: bool = False) -> str:
        def make_teaser() -> str:
            inner_html = f"<h3>{self.link(9)}</h3>{self.line(self.prose(8, 50))}"
            return self.choice(["<div>{}</div>", "<article>{}</article>", "{}"]).format(
                inner_html
            )

        def make_widget() -> str:
            teasers = "".join(make_teaser() for _ in range(self.amount(1, 4)))
            about_section = "".join(
                f"<p>{self.prose(10, 120)}</p>" for _ in range(self.amount(1, 3))
            )
            inner_html = self.maybe(0.6, self.heading()) + self.choice(
                [self.links(9), self.links(), teasers, about_section]
            )
            return self.choice(["<div>{}</div>", "{}"]).format(inner_html)

        return self.box(
            "".join(make_widget() for _ in range(self.amount(1, 3))),
            Hint.SIDEBAR,
            "aside",
            hinted=hinted,
        )

    def comments(self, hinted: bool = False) -> str:
        author_template = self.choice(
            [
                "",
                "<b>{}</b> ",
                "<div>{}</div>",
                "<h4>{}</h4>",
                "<p><a href=/>{}</a></p>",
            ]
        )
        body_template = self.choice(
            ["<p>{}</p>", "<p>{}</p>", "{}", "<div class=text><p>{}</p></div>"]
        )
        wrapper = self.choice(
            [
                "<div>{}</div>",
                "<div>{}</div>",
                "<li>{}</li>",
                "<article>{}</article>",
                "{}<br>",
            ]
        )
        if self.chance(0.25):
            author_template, body_template, wrapper = (
                self.maybe(0.7, "<b>{}</b> "),
                "{}",
                "<p>{}</p>",
            )
        reply_link = self.maybe(0.3, self.link(1))
        thread = "".join(
            wrapper.format(
                author_template.format(self.words(1, 4))
                + body_template.format(self.prose(5, 160))
                + reply_link
            )
            for _ in range(self.amount(1, 12))
        )
        wrapped_thread = f"<ol>{thread}</ol>" if wrapper.startswith("<li>") else thread
        return self.box(
            self.maybe(0.6, self.heading()) + wrapped_thread,
            Hint.COMMENTS,
            hinted=hinted,
        )

    def passage(self, template: str) -> str:
        """Generate one article block, usually a paragraph."""
        if self.chance(0.82):
            link_suffix = self.maybe(0.2, f" {self.link(6)} {self.prose(2, 40)}")
            return template.format(
                self.prose(self.choice([1, 15, 30]), 200) + link_suffix
            )
        list_items = "".join(
            f"<li>{self.words(1, 30)} {self.maybe(0.1, self.link())}"
            for _ in range(self.amount(2, 6))
        )
        table_rows = "".join(
            f"<tr><td>{self.words(1, 4)}<td>{self.words(1, 12)}"
            for _ in range(self.amount(1, 4))
        )
        tag, inner_html = self.choice(
            [
                ("h2", self.words(1, 10)),
                ("h2", self.words(1, 10)),
                ("ul", list_items),
                ("table", table_rows),
                ("blockquote", self.line(self.prose(5, 80))),
                ("pre", self.words(3, 60)),
            ]
        )
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{inner_html}</{tag}>"

    def article(self) -> str:
        tag = self.choice(["p", "p", "p", "p", "div", ""])
        template = f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{{}}</{tag}>" if tag else "{}<br><br>"
        template = (
            f"<div>{template}</div>" if tag == "p" and self.chance(0.12) else template
        )
        sections = []
        for _ in range(self.choice([1, 1, 1, 1, 2, 3])):
            blocks = [
                template.format(self.prose(3, 200)),
                *(self.passage(template) for _ in range(self.amount(1, 16) - 1)),
            ]
            for make_boilerplate in (self.advert, self.notice, self.sidebar):
                blocks.insert(
                    self.randint(0, len(blocks)),
                    self.maybe(0.12, make_boilerplate(hinted=True)),
                )
            if tag:
                blocks.insert(
                    self.randint(0, len(blocks)),
                    self.maybe(0.15, f"<div>{self.links(6)}</div>"),
                )
            sections.append("".join(blocks))
        is_wrapped = len(sections) > 1 or self.chance(0.3)
        wrapper = (
            self.choice(["<div>{}</div>", self.box("{}", Hint.CONTENT, "section")])
            if is_wrapped
            else "{}"
        )
        body = self.maybe(0.3, self.advert(hinted=True)).join(
            map(wrapper.format, sections)
        )

        heading_tag = self.choice(["h1", "h1", "h1", "h2"])
        title = self.maybe(
            0.8,
            f"<{heading_tag} {MAIN_TEXT_ATTRIBUTE}>{self.words(2, 14)}</{heading_tag}>",
        )
        title += self.maybe(
            0.2,
            f"<p class=byline>{self.words(2, 8)} {self.maybe(0.5, self.link())}</p>",
        )
        title = self.choice(
            ["{}", "{}", "{}", "{}", "<header>{}</header>", "<div>{}</div>"]
        ).format(title)
        footer = self.maybe(0.15, f"<footer>{self.line(self.prose(3, 40))}</footer>")
        inner_html = (
            title + body + footer + self.maybe(0.12, self.comments(hinted=True))
        )
        if not tag:
            return self.box(inner_html, Hint.CONTENT, "article").replace(
                ">", f" {MAIN_TEXT_ATTRIBUTE}>", 1
            )
        if self.chance(0.04):
            return f'<{self.choice(["article", "section"])} class="post comments-open">{inner_html}</article></section>'
        return (
            inner_html
            if self.chance(0.1)
            else self.box(inner_html, Hint.CONTENT, "article")
        )

    def note(self) -> str:
        """Generate a minimal page containing only a few lines of text."""
        lines = "".join(self.line(self.prose(1, 40)) for _ in range(self.amount(1, 3)))
        return self.choice(
            [
                f"<body {MAIN_TEXT_ATTRIBUTE}>{lines}",
                f"<p {MAIN_TEXT_ATTRIBUTE}>{self.prose(1, 40)}",
            ]
        )

    def page(self) -> str:
        menu = self.box(self.links(), Hint.MENU, "nav")
        site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.choice([self.link(), self.words(1, 4)])
        )
        tagline = self.maybe(0.4, self.line(self.prose(3, 25)))
        header = self.box(
            site_name + tagline + self.maybe(0.5, menu), Hint.FRAME, "header"
        )
        footer_text = "".join(
            self.line(self.prose(3, 70)) for _ in range(self.amount(1, 3))
        )
        footer = self.box(
            self.maybe(0.5, self.links()) + footer_text, Hint.FRAME, "footer"
        )
        top_blocks = [
            self.maybe(0.6, header),
            self.maybe(0.7, menu),
            self.maybe(0.4, self.advert()),
        ]
        bottom_blocks = [self.maybe(0.2, self.advert()), self.maybe(0.85, footer)]
        for blocks in (top_blocks, bottom_blocks):
            blocks.insert(self.randint(0, len(blocks)), self.maybe(0.3, self.notice()))

        extras = [
            self.maybe(0.45, self.comments()),
            self.maybe(0.25, self.sidebar()),
            self.maybe(0.15, self.notice()),
        ]
        self.shuffle(extras)
        # Pages without hints always need an article, or their longest text would be indistinguishable from one.
        has_article = "anonymous" in self.styles or self.chance(0.94)
        article = self.article() if has_article else f"<p {MAIN_TEXT_ATTRIBUTE}></p>"
        main_column = self.maybe(0.15, menu) + article + "".join(extras)
        columns = [
            self.maybe(0.25, self.sidebar()),
            main_column,
            self.maybe(0.45, self.sidebar()),
        ]
        if self.chance(0.1):
            content_area = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns if cell)}</tr></table>"
        else:
            columns[1] = (
                self.box(main_column, Hint.CONTENT, "main")
                if self.chance(0.5)
                else main_column
            )
            content_area = self.wrapped("".join(columns))
        return self.wrapped(
            content_area
            if self.chance(0.06)
            else "".join([*top_blocks, content_area, *bottom_blocks])
        )

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.35):
            inner_html = f'<div class="{self.maybe(0.3, self.choice(_MISLEADING_CLASSES))}">{inner_html}</div>'
        return inner_html
