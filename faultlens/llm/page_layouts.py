"""Synthetic training pages for the extractor, for use when no hand-labelled pages are available.

Each page embeds an article of filler words in a random layout, so its main text is known. Like real sites, the pages
may use semantic tags, descriptive class names, both or neither.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultlens.llm.dom import ATTRIBUTE_WORDS

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comment": "section",
}
_PAGES_PER_TASK = 200


def generate_synthetic_pages(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and its ``main_text``. Each page is deterministic given its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_Layout(seed).page() for seed in batch["id"].to_pylist()]
            )

    seeds = spark.range(
        first_seed, first_seed + count, numPartitions=1 + count // _PAGES_PER_TASK
    )
    return seeds.mapInArrow(generate_batches, "html string, main_text string")


class _Layout(random.Random):
    """A seeded generator for a single page with randomly chosen site markup conventions."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._semantic, self._named = self.choice([0, 0.6, 1, 1]), self.choice(
            [0, 0.7, 1, 1]
        )
        self._nesting, self._wordiness = self.choice([0, 0, 0.3]), self.uniform(2, 4.3)
        self._paragraph_tag = self.choice(["p"] * 5 + ["div", "br"])
        self._main: list[str] = []

    def page(self) -> dict[str, str]:
        columns = [
            self._article()
            + self._some(0.3, self._related, self._advert, self._comments, self._form)
        ]
        if self._chance(0.4):
            columns = [self._region("content", columns[0], "main")]
        columns.insert(self.randrange(2), self._some(0.5, self._sidebar))
        if self._chance(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = self._wrap("".join(columns), 0.4)
        if self._chance(0.9):
            body = (
                self._some(0.55, self._notice, self._header, self._menu, self._advert)
                + body
            )
            body += self._some(0.15, self._form, self._advert) + self._some(
                0.9, self._footer
            )
            body += self._some(0.2, self._notice)
        if self._chance(0.06):
            body = self.choice(
                ["<form>{}</form>", '<div class="with-sidebar">{}</div>']
            ).format(body)
        return {
            "html": f"<html><body>{self._wrap(body, 0.3)}</body></html>",
            "main_text": "\n".join(self._main),
        }

    def _article(self) -> str:
        title = (
            self._content(self.choice(["h1"] * 6 + ["h2"]), self.randint(1, 12))
            if self._chance(0.9)
            else ""
        )
        if title and self._chance(0.15):
            title = self._region("header", title + self._some(0.5, self._share))
        parts = [self._paragraph()]
        for _ in range(int(self.lognormvariate(1.3, 1))):
            builders = [
                self._paragraph,
                self._section,
                self._list,
                self._table,
                self._quotation,
                self._interruption,
            ]
            parts.append(self.choices(builders, [24, 3, 1, 0.5, 1, 2])[0]())
        body = (
            self._region("content", "".join(parts))
            if self._chance(0.25)
            else "".join(parts)
        )
        body += self._some(0.15, self._share, self._related) + self._some(
            0.15 * (self._named == 1), self._comments
        )
        return (
            self._region("content", title + body, "article")
            if self._chance(0.85)
            else title + body
        )

    def _content(self, tag: str, n_words: int) -> str:
        self._main.append(text := self._words(n_words))
        if n_words > 5 and self._chance(0.2):
            *link_words, rest = text.split(" ", self.randint(1, 4))
            text = f'<a href="/">{" ".join(link_words)}</a> {rest}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _paragraph(self) -> str:
        return self._content(
            self._paragraph_tag, 1 + int(self.lognormvariate(self._wordiness, 1.2))
        )

    def _section(self) -> str:
        section = self._content(
            self.choice(["h2", "h3"]), self.randint(1, 8)
        ) + self._times(1, 3, self._paragraph)
        return f"<section>{section}</section>" if self._chance(0.25) else section

    def _list(self) -> str:
        return f"<ul>{self._times(2, 6, lambda: self._content('li', self.randint(1, 16)))}</ul>"

    def _table(self) -> str:
        rows = (
            self._times(3, 3, lambda: self._content("td", self.randint(1, 4)))
            for _ in range(self.randint(1, 4))
        )
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"

    def _quotation(self) -> str:
        return (
            f"<blockquote>{self._paragraph()}</blockquote>"
            if self._chance(0.5)
            else self._content("pre", 20)
        )

    def _interruption(self) -> str:
        """Generate in-article boilerplate, which must be identifiable from its markup or links alone."""
        marked_up_builders = [self._advert] * 3 * (self._named == 1) + [
            self._sidebar
        ] * (1 in (self._named, self._semantic))
        return self.choice(
            [self._share, self._related, self._form, *marked_up_builders]
        )()

    def _header(self) -> str:
        site_name = self.choice(
            ["<div>{}</div>", '<h1><a href="/">{}</a></h1>', '<a href="/">{}</a>']
        )
        site_name = site_name.format(self._words(2))
        return self._region(
            "header",
            site_name
            + self._some(0.5, self._blurb, self._menu)
            + self._some(0.2, self._form),
        )

    def _menu(self) -> str:
        return self._region("navigation", self._links(2))

    def _footer(self) -> str:
        return self._region(
            "footer",
            self._times(1, 2, self._blurb) + self._some(0.4, lambda: self._links(2)),
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return self._wrap(
                self._some(0.7, self._heading)
                + self.choice([self._links(7), self._blurb()]),
                0.5,
            )

        return self._region("sidebar", self._times(1, 3, build_widget))

    def _related(self) -> str:
        return self._region("sidebar", self._some(0.7, self._heading) + self._links(9))

    def _share(self) -> str:
        return self._region("social", self._links(2))

    def _advert(self) -> str:
        return self._region(
            "advert", self._blurb() + self._some(0.3, lambda: self._link(3))
        )

    def _notice(self) -> str:
        return self._region(
            "notice",
            self._blurb()
            + self._some(0.6, lambda: f"<button>{self._words(1)}</button>"),
        )

    def _form(self) -> str:
        fields = self._times(0, 2, lambda: f"<label>{self._words(2)}</label><input>")
        return f"<form>{self._some(0.5, self._heading, self._blurb)}{fields}<button>{self._words(1)}</button></form>"

    def _comments(self) -> str:
        has_author, has_reply_link, use_region = (self._chance(0.7) for _ in range(3))
        tag = self.choice(["div", "div", "li", "article"])

        def build_comment() -> str:
            text = f"<p>{self._words(1 + int(self.lognormvariate(3, 0.9)))}</p>"
            text = (
                f"<div>{self._link(2)} {self._words(2)}</div>" * has_author
                + text
                + self._link(1) * has_reply_link
            )
            return (
                self._region("comment", text, tag)
                if use_region
                else f"<{tag}>{text}</{tag}>"
            )

        thread = self._times(1, 6, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._region(
            "comment",
            self._some(0.7, self._heading) + thread + self._some(0.3, self._form),
        )

    def _region(
        self, role: str, inner_html: str, semantic_tag: str | None = None
    ) -> str:
        tag = (
            (semantic_tag or _SEMANTIC_TAGS.get(role, "div"))
            if self._chance(self._semantic)
            else "div"
        )
        class_name = (
            self.choice(ATTRIBUTE_WORDS[role].split())
            if self._chance(self._named)
            else "c"
        )
        if class_name != "c" and role != "header" and self._chance(0.15):
            class_name += "-" + self.choice(ATTRIBUTE_WORDS["content"].split())
        return self._wrap(
            f'<{tag} class="{class_name}">{self._wrap(inner_html, self._nesting)}</{tag}>',
            self._nesting,
        )

    def _links(self, max_words: int) -> str:
        container, item = self.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return container.format(
            self._times(
                2, 7, lambda: item.format(self._link(self.randint(1, max_words)))
            )
        )

    def _link(self, n_words: int) -> str:
        return f'<a href="/">{self._words(n_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._words(self.randint(1, 4))}</h3>"

    def _blurb(self) -> str:
        return self.choice(["{} ", "<p>{}</p>"]).format(
            self._words(1 + int(self.lognormvariate(2.6, 0.7)))
        )

    def _words(self, count: int) -> str:
        return " ".join(
            "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 8)))
            for _ in range(count)
        )

    def _wrap(self, inner_html: str, probability: float) -> str:
        return f"<div>{inner_html}</div>" if self._chance(probability) else inner_html

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
