"""Synthetic training pages for the block classifier, using a sample's words in layouts the sample may not cover."""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from stationcast.llm.html_blocks import (
    EVERYDAY_WORDS,
    ROLE_KEYWORDS,
    Block,
    extract_leaf_blocks,
)

# All generated text is prefixed with this marker, which is stripped from anything that is not article content.
_CONTENT_MARKER = "\ue000"
_BOILERPLATE_WORDS = [
    word
    for role, words in ROLE_KEYWORDS.items()
    if role not in ("article", "content")
    for word in words.split()
]


def _as_boilerplate(html: str) -> str:
    return html.replace(_CONTENT_MARKER, "")


class SyntheticPageGenerator:
    """Generate labelled HTML pages. Most elements are named after their role; some names are misleading by design."""

    def __init__(self, words: Sequence[str], rng: Random):
        self.words = [word for word in words if _CONTENT_MARKER not in word] or ["word"]
        self.random = rng

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.random.random())
        return _CONTENT_MARKER + escape(
            " ".join(self.random.choices(self.words, k=num_words))
        )

    def _some(self, builder: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < probability
        )

    def _naming(self, role: str) -> str:
        """Generate a class or id attribute that correctly identifies ``role``."""
        keyword = self.random.choice(ROLE_KEYWORDS[role].split())
        attr_value = self.random.choice(
            [keyword] * 4 + [f"{keyword}-box", f"top-{keyword}", f"{keyword}-content"]
        )
        return f"{self.random.choice(['class', 'class', 'id'])}='{attr_value}'"

    def _topic(self) -> str:
        """Generate a topic slug that contains a boilerplate keyword."""
        ambiguous_word = self.random.choice(EVERYDAY_WORDS)
        boilerplate_word = self.random.choice(_BOILERPLATE_WORDS)
        return self.random.choice(
            [
                ambiguous_word,
                f"{ambiguous_word}-topic",
                f"some-{ambiguous_word}",
                f"{boilerplate_word}-topic",
            ]
        )

    def _link(self, max_words: int = 2) -> str:
        return f"<a>{self._text(1, max_words)}</a> "

    def _links(self, max_words: int = 2) -> str:
        if self.random.random() < 0.3:
            separator = self.random.choice(["", "| "])
            return self._some(lambda: self._link(max_words) + separator, 2, 8)
        return f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}', 2, 8)}</ul>"

    def _blurb(self, max_words: int = 40) -> str:
        text = f"{self._text(2, max_words)} {self._maybe(0.4, self._link)}"
        return self.random.choice([text, text, f"<p>{text}</p>"])

    def _heading(self) -> str:
        return f"<h2>{self._text(1, 8)}</h2>"

    def _paragraph(self) -> str:
        return f"<p>{self._text(self.random.choice([1, 12, 25]), 150)} {self._maybe(0.15, self._link)}</p>"

    def _menu(self) -> str:
        return f"<nav>{self._links()}</nav>"

    def _header(self) -> str:
        site_name = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        ).format(self._text(1, 4))
        return (
            f"<header>{site_name}{self._maybe(0.4, self._blurb, self._menu)}</header>"
        )

    def _footer(self) -> str:
        return f"<footer>{self._maybe(0.4, self._links)}{self._some(self._blurb, 1, 2)}</footer>"

    def _sidebar(self) -> str:
        builders = [
            lambda: self._links(8),
            self._blurb,
            self._paragraph,
            lambda: f"<article>{self._blurb()}</article>",
        ]
        widgets = self._some(
            lambda: self._maybe(0.6, self._heading) + self.random.choice(builders)(),
            1,
            2,
        )
        return f"<aside>{widgets}</aside>"

    def _insert(self) -> str:
        role = self.random.choice(
            [
                "advert",
                "advert",
                "advert",
                "notice",
                "notice",
                "hidden",
                "sidebar",
                "menu",
            ]
        )
        attr = self._naming(role) if self.random.random() < 0.9 else "hidden"
        tag = self.random.choice(["div"] * 4 + ["section", "p"] * (role == "advert"))
        content = (
            self._text(2, 40)
            if tag == "p"
            else self._blurb(self.random.choice([20, 80]))
        )
        return f"<{tag} {attr}>{content}</{tag}>"

    def _form(self) -> str:
        fields = self._some(lambda: f"<label>{self._text(1, 3)}</label>", 0, 2)
        return f"<form>{self._maybe(0.4, self._heading, self._blurb)}{fields}<button>{self._text(1, 2)}</button></form>"

    def _comments(self) -> str:
        tag = self.random.choice(["div", "li", "article"])
        has_byline = self.random.random() < 0.7

        def build_comment() -> str:
            return f"<{tag}>{f'<div>{self._link()}{self._text(1, 3)}</div>' * has_byline}{self._paragraph()}</{tag}>"

        templates = [
            f"<div {self._naming('comments')}>{self._maybe(0.7, self._heading)}{{}}</div>"
        ] * 3
        templates += [
            f"<section {attr}='comments'><h2>Comments</h2>{{}}</section>"
            for attr in ("id", "class")
        ]
        prefix, _, suffix = self.random.choice(templates).rpartition("{}")
        return (
            prefix
            + self._some(
                self.random.choice(
                    [build_comment, build_comment, build_comment, self._paragraph]
                ),
                1,
                7,
            )
            + suffix
        )

    def _interrupted_paragraph(self) -> str:
        """Generate a paragraph containing an inline ad, hidden text, or real content with a misleading class name."""
        tag = self.random.choice(["span", "span", "ins", "a"])
        inline_text = self._text(1, 40)
        boilerplate_spans = (
            f"<{tag} {attr}>{_as_boilerplate(inline_text)}</{tag}>"
            for attr in (self._naming("advert"), "hidden")
        )
        content_span = f"<{tag} class='{self.random.choice(EVERYDAY_WORDS)}-term'>{self._text(1, 4)}</{tag}>"
        prefix, suffix = (self._maybe(0.8, lambda: self._text(1, 80)) for _ in range(2))
        line = f"{prefix} {self.random.choice([*boilerplate_spans, content_span])} {suffix}"
        return self.random.choice([f"<p>{line}</p>"] * 3 + [line])

    def _anchored_part(self) -> str:
        slug = self._topic()
        body = self._some(self._paragraph, 1, 3)
        slug_title = _CONTENT_MARKER + slug.replace("-", " ")
        title = (
            self.random.choice([slug_title, self._text(1, 8)])
            if set(slug.split("-")) & {*EVERYDAY_WORDS}
            else slug_title
        )
        variants = [
            f"<section id='{slug}'>{self._maybe(0.8, lambda: f'<h2>{title}</h2>')}{body}</section>",
            f"<div id='{slug}'><h2>{slug_title}</h2>{body}</div>",
            f"<h2 id='{slug}'>{title}</h2>{body}",
        ]
        return self.random.choices(variants, [3, 1, 3])[0]

    def _article_part(self) -> str:
        builders = [
            *[self._heading, self._anchored_part, self._interrupted_paragraph] * 3,
            lambda: f"<ul>{self._some(lambda: f'<li>{self._blurb(25)}', 2, 5)}</ul>",
            lambda: f"<table>{self._some(lambda: f'<tr><td>{self._text(1, 4)}<td>{self._text(1, 9)}', 1, 3)}</table>",
            lambda: f"<blockquote>{self._blurb(80)}</blockquote>",
            lambda: f"<figure><figcaption>{self._text(2, 20)}</figcaption></figure>",
            lambda: f"<section>{self._maybe(0.7, self._heading)}{self._some(self._paragraph, 1, 3)}</section>",
            lambda: f"<div>{self._text(8, 200)}</div>",
            lambda: f"<p>{self._link(8)}</p>",
        ]
        return (
            self._paragraph()
            if self.random.random() < 0.75
            else self.random.choice(builders)()
        )

    def _article(self, template: str | None = None) -> str:
        title = f"<h1>{self._text(1, 14)}</h1>"
        byline = _as_boilerplate(self._blurb(4))
        lead = f"<p>{self._text(8, 80)}</p>"
        header = (
            f"<header>{title}{self._maybe(0.6, lambda: byline, lambda: lead)}</header>"
        )
        head = self.random.choice([title] * 3 + [header] * 2 + [self._heading(), ""])
        content_builders = (
            [self._article_part] * 4
            + [self._paragraph] * 2
            + [lambda: f"<div>{self._text(8, 150)}</div>"]
        )
        build_part = self.random.choice(
            [*content_builders, lambda: f"{self._text(8, 150)}<br>"]
        )
        max_parts = self.random.choice([2, 6, 6, 12, 12, 50])
        boilerplate_builders = self._insert, self._insert, self._sidebar
        body = self._some(
            lambda: build_part()
            + _as_boilerplate(self._maybe(0.03, *boilerplate_builders)),
            1,
            max_parts,
        )
        body = self.random.choice(
            [body, body, f"<div>{body}</div>", f"<div class='text'>{body}</div>"]
        )
        templates = ["<article>{}</article>"] * 3 + [
            "<main>{}</main>",
            "<table><tr><td class='content'>{}</table>",
        ]
        templates.append(
            f"<article class='post {self.random.choice(_BOILERPLATE_WORDS)}-enabled'>{{}}</article>"
        )
        tail = _as_boilerplate(
            self._maybe(0.1, self._menu, self._footer, self._comments, self._form)
        )
        return (template or self.random.choice(templates)).format(head + body + tail)

    def _page(self) -> str:
        if self.random.random() < 0.08:
            return self._article()
        preamble = self._maybe(0.55, self._header, self._menu)
        preamble += self._maybe(0.25, self._insert, self._form, self._sidebar)
        body = _as_boilerplate(self._maybe(0.25, self._insert)) + self._article()
        body += _as_boilerplate(
            self._maybe(0.3, self._insert, self._comments, self._form, self._sidebar)
        )
        body = self.random.choice(
            [body, body, f"<main>{body}</main>", f"<div>{body}</div>"]
        )
        sidebar = _as_boilerplate(self._maybe(0.25, self._sidebar))
        footer = _as_boilerplate(self._maybe(0.85, self._footer))
        page = _as_boilerplate(preamble) + body + sidebar + footer
        if self.random.random() < 0.15:
            header_row = self._maybe(
                0.6, lambda: f"<tr><td class='header'>{self._text(1, 6)}"
            )
            footer_row = self._maybe(
                0.6, lambda: f"<tr><td class='footer'>{self._blurb()}"
            )
            cells = f"<td class='menu'>{_as_boilerplate(self._links())}{self._article('<td class=content>{}')}<td>{sidebar}"
            page = f"<table>{_as_boilerplate(header_row)}<tr>{cells}{_as_boilerplate(footer_row)}</table>{'' if footer_row else footer}"
        page = (
            _as_boilerplate(self._maybe(0.1, self._insert))
            + page
            + _as_boilerplate(self._maybe(0.1, self._insert))
        )
        return self.random.choice(
            [
                page,
                page,
                f"<div>{page}</div>",
                f"<div><div class='body'>{page}</div></div>",
            ]
        )

    def labelled_page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (``True`` for article content)."""
        blocks = extract_leaf_blocks(self._page())
        return [block._replace(text=_as_boilerplate(block.text)) for block in blocks], [
            _CONTENT_MARKER in block.text for block in blocks
        ]
