"""Generate labeled training pages by rendering article text in random HTML layouts.

Pages whose markup identifies the article can be labeled automatically, but a model trained on them
learns little more than to trust that markup. Rendering the same articles among menus, notices and
comments, with informative, misleading or empty class names, forces it to learn the page structure.
Runs on executors.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from tallyhouse.llm.dom import HINT_KEYWORDS

# Semantic HTML tags by page section.
_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
}


def generate_synthetic_page(blocks: Sequence[str], seed: int) -> tuple[str, str]:
    """Build a page around a random slice of article blocks and return its HTML and main text."""
    generator = _LayoutGenerator(Random(seed))
    html = generator.page(blocks)
    return html, "\n\n".join(generator.main)


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self.main: list[str] = []
        self._random = rng
        # Per-site probabilities of using semantic tags and descriptive class names.
        self._semantic = rng.choice([0, 0, 0.6, 1])
        self._naming = rng.choice([0, 0.6, 1, 1])

    def page(self, blocks: Sequence[str]) -> str:
        before = self._some(0.2, self._menu, self._advert, self._notice)
        after = self._some(0.3, self._menu, self._advert, self._teasers, self._form)
        comments = self._some(0.5, self._comments)
        if self._chance(0.15):
            column = before + self._article(blocks, comments) + after
        else:
            column = (
                before + self._article(blocks, "") + self._shuffled(after, comments)
            )
        if self._chance(0.5):
            column = self._box("content", column, "main")
        columns = [
            column,
            *(self._sidebar() for _ in range(self._random.choice([0, 0, 1, 1, 2]))),
        ]
        if self._chance(0.1):
            cells = self._shuffled(*(f"<td>{column}</td>" for column in columns))
            middle = f"<table><tr>{cells}</tr></table>"
        else:
            middle = self._wrapped(self._shuffled(*columns))
        top = self._some(0.6, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(
            0.15, self._advert, self._teasers, self._form, self._comments
        )
        bottom += self._some(0.85, self._footer) + self._some(0.2, self._notice)
        return f"<html><body>{self._wrapped(top + middle + bottom)}</body></html>"

    def _article(self, blocks: Sequence[str], comments: str) -> str:
        tag = self._random.choice(["h1"] * 8 + ["h2", ""])
        header = f"<{tag}>{self._keep(self._words(1, 12))}</{tag}>" if tag else ""
        if self._naming and self._chance(0.25):
            header += (
                f'<div class="byline">{self._link(2, 3)} {self._words(1, 4)}</div>'
            )
        if self._chance(0.15):
            header = self._box("header", header)

        num_blocks = self._random.choice([1, 2, 3, 5, 8, 12, 20])
        offset = self._random.randrange(max(len(blocks) - num_blocks, 0) + 1)
        tags = self._random.choice([["p"]] * 9 + [["div"], ["div"], ["p", "div"]])
        parts = [
            self._passage(block, tags) for block in blocks[offset : offset + num_blocks]
        ]
        if self._chance(0.2):
            size, tag = self._random.randint(1, 4), self._random.choice(
                ["div", "section"]
            )
            groups = [
                "".join(parts[start : start + size])
                for start in range(0, len(parts), size)
            ]
            parts = [
                f"<{tag}>{group}</{tag}>{self._some(0.2, self._insert)}"
                for group in groups
            ]
        body = "".join(parts)
        if self._chance(0.35):
            body = self._box("content", body)
        content = (
            header
            + body
            + self._some(0.15, self._menu, self._teasers, self._form)
            + comments
        )
        return (
            self._box("content", content, "article") if self._chance(0.95) else content
        )

    def _passage(self, block: str, tags: Sequence[str]) -> str:
        """Render a paragraph, randomly adding a heading, an inline link or trailing elements."""
        heading = (
            f"<h2>{self._keep(self._words(1, 8))}</h2>" if self._chance(0.12) else ""
        )
        words = self._keep(block).split(" ")
        if len(words) > 3 and self._chance(0.25):
            start = self._random.randrange(len(words) - 2)
            words[start] = f'<a href="/">{words[start]}'
            words[start + self._random.randrange(3)] += "</a>"
        tag = self._random.choice(tags)
        paragraph = f"<{tag}>{' '.join(words)}</{tag}>"
        if "div" not in tags:
            paragraph += self._some(0.06, lambda: f"<div>{self._prose(1, 18)}</div>")
        return (
            heading
            + paragraph
            + self._some(0.15, self._inset)
            + self._some(0.08, self._insert)
        )

    def _inset(self) -> str:
        """Render main content as a list, table, blockquote, preformatted block or figure."""

        def render_items(tag: str, max_words: int) -> str:
            return self._many(
                2, 4, lambda: f"<{tag}>{self._keep(self._prose(1, max_words))}</{tag}>"
            )

        element = self._random.choice(
            ["ul", "ul", "table", "blockquote", "pre", "figure"]
        )
        if element == "ul":
            return f"<ul>{render_items('li', self._random.choice([4, 25]))}</ul>"
        if element == "table":
            return (
                "<table>"
                + self._many(1, 3, lambda: f"<tr>{render_items('td', 4)}</tr>")
                + "</table>"
            )
        text = self._keep(self._prose(3, 50))
        if element == "figure":
            return f'<figure><img src="/"><figcaption>{text}</figcaption></figure>'
        if element == "blockquote" and self._chance(0.5):
            text = f"<p>{text}</p>"
        return f"<{element}>{text}</{element}>"

    def _insert(self) -> str:
        """Render in-article boilerplate that is distinguishable from the main content."""
        if self._naming == 1 and self._chance(0.6):
            return self._random.choice([self._advert, self._notice])()
        if self._semantic == 1 and self._chance(0.3):
            return f"<aside>{self._text(5, 40)}</aside>"
        if self._chance(0.4):
            return self._box("advert", self._link(3, 15))
        return self._random.choice([self._menu, self._teasers, self._form])()

    def _menu(self) -> str:
        if self._chance(0.6):
            items = self._many(2, 7, lambda: f"<li>{self._link(1, 2)}</li>")
            return self._box("navigation", f"<ul>{items}</ul>")
        separator = self._random.choice([" ", " | ", " &gt; "])
        return self._box(
            "navigation", self._many(2, 7, lambda: self._link(1, 2) + separator)
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1", "h2"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        extras = self._some(0.3, lambda: self._text(3, 15), self._menu, self._form)
        return self._box("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _footer(self) -> str:
        lines = self._many(1, 2, lambda: self._text(3, 35))
        return self._box("footer", self._shuffled(lines, self._some(0.4, self._menu)))

    def _advert(self) -> str:
        content = self._link(3, 15) if self._chance(0.4) else self._text(1, 35)
        return self._box("advert", content)

    def _notice(self) -> str:
        action = self._random.choice(["", "<button>OK</button>", self._link(1, 3)])
        return self._box("notice", self._text(6, 50) + action)

    def _form(self) -> str:
        label = self._some(0.6, lambda: self._text(2, 25), lambda: self._words(1, 3))
        form = f"<form>{label}<input><button>OK</button></form>"
        return self._box("tool", self._title() + form) if self._chance(0.5) else form

    def _teasers(self) -> str:
        if self._chance(0.6):
            items = (
                "<ul>"
                + self._many(2, 5, lambda: f"<li>{self._link(2, 10)}</li>")
                + "</ul>"
            )
        else:
            tag = "article" if self._chance(self._semantic / 2) else "div"
            card = f"<{tag}><h3>%s</h3><p>%s</p></{tag}>"
            items = self._many(
                1, 4, lambda: card % (self._link(2, 9), self._prose(8, 40))
            )
        return self._box("aside", self._title() + items)

    def _sidebar(self) -> str:
        about = self._some(0.5, lambda: self._title() + self._text(10, 80))
        widgets = self._some(0.4, self._teasers, self._menu, self._advert, self._form)
        return self._box("aside", self._shuffled(about, widgets) or self._teasers())

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        attrs = (
            [' class="comment"', ' class="text"']
            if self._chance(self._naming)
            else ["", ""]
        )
        render_author = self._random.choice([self._link, self._words])
        author_template = self._random.choice(
            ["<div>%s</div>", "<b>%s</b> ", "<h4>%s</h4>"]
        )
        reply = self._some(0.4, lambda: self._link(1, 1))
        max_words = self._random.choice([25, 120])

        def render_comment() -> str:
            text = self._many(
                1, 2, lambda: f"<p{attrs[1]}>{self._prose(2, max_words)}</p>"
            )
            return f"<{tag}{attrs[0]}>{author_template % render_author(1, 4)}{text}{reply}</{tag}>"

        if self._naming == 1 and self._chance(0.25):
            thread = self._many(1, 8, lambda: f"<p>{self._prose(2, max_words)}</p>")
        else:
            thread = self._many(1, 6, render_comment)
            thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        content = self._title() + thread + self._some(0.3, self._form)
        return self._box("comments", content, "section")

    def _box(self, hint: str, content: str, tag: str = "") -> str:
        """Wrap a page section in an element that follows the site's tag and class conventions."""
        tag = (
            (tag or _SEMANTIC_TAGS.get(hint, "div"))
            if self._chance(self._semantic)
            else "div"
        )
        css_class = (
            self._random.choice(HINT_KEYWORDS[hint].split())
            if self._chance(self._naming)
            else ""
        )
        if css_class and self._chance(0.1):
            css_class += "-content"
        return f'<{tag} class="{css_class}">{self._wrapped(content, 0.12)}</{tag}>'

    def _wrapped(self, content: str, probability: float = 0.35) -> str:
        """Add random layout-only wrappers. Those around a headline may get a misleading class."""
        while self._chance(probability):
            is_misleading = "<h1>" in content and self._chance(self._naming / 4)
            css_class = (
                self._random.choice(["with-sidebar", "content", "main"])
                if is_misleading
                else "row"
            )
            content = f'<div class="{css_class}">{content}</div>'
        return content

    def _keep(self, text: str) -> str:
        self.main.append(text)
        return escape(text)

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder words. Numbers suffice because only word length is used."""
        count = self._random.randint(min_words, max_words)
        return " ".join(map(str, self._random.choices(range(100_000), k=count)))

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._random.choice([".", ".", ""])

    def _text(self, min_words: int, max_words: int) -> str:
        template = self._random.choice(["<p>%s</p>", "<div>%s</div>", "%s "])
        return template % self._prose(min_words, max_words)

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _title(self) -> str:
        return self._some(0.6, lambda: f"<h3>{self._words(1, 4)}</h3>")

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return self._shuffled(
            *(render() for render in renderers if self._chance(probability))
        )

    def _many(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _shuffled(self, *parts: str) -> str:
        return "".join(self._random.sample(parts, len(parts)))
