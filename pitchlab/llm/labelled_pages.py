"""A small synthetic page dataset for training the extractor until you have labelled your own.

Pages are assembled from common site sections in one of three markup styles: semantic tags,
class names, or no hints. Words are placeholders; only the word count matters.
"""

from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUM_PAGES = 1200
# Sentinel tag for paragraph text placed directly in its container.
LOOSE = ""
# The tag and class name that identify each page section.
PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "advert"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
}


class _SyntheticPage:
    """A random page that records its main text blocks in ``main`` as they are generated."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._marking = ("tags", "names", "none")[seed % 3]
        self._paragraph = self._random.choices(("p", "div", LOOSE), (8, 1, 1))[0]
        self._serial = count()
        self.main: list[str] = []

    def _maybe(self, prob: float) -> bool:
        return self._random.random() < prob

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._serial):04d}" for _ in self._some(min_words, max_words)
        )

    def _link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._some(1, 6)]
        if self._maybe(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _part(self, section: str, *children: str) -> str:
        tag, class_name = PAGE_SECTIONS[section]
        if self._marking == "none" or self._maybe(0.15):
            tag, class_name = "div", "box"
        elif self._marking == "names":
            tag = "div"
        return f'<{tag} class="{class_name}">{"".join(children)}</{tag}>'

    def _remark(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, max_words)} {self._link() * self._maybe(0.4)}"
        return f"<p>{text}</p>" if self._maybe(0.5) else f"{text}<div></div>"

    def _kept(
        self, tag: str, min_words: int, max_words: int, link_prob: float = 0.2
    ) -> str:
        words = self._words(min_words, max_words)
        link_text = self._words(1, 6) * self._maybe(link_prob)
        self.main.append(f"{words} {link_text}".strip())
        text = f'{words} <a href="/">{link_text}</a>'
        return f"{text}<div></div>" if tag == LOOSE else f"<{tag}>{text}</{tag}>"

    def _passage(self) -> str:
        random_value = self._random.random()
        if random_value < 0.08:
            return self._kept(self._random.choice(("h2", "h3")), 1, 8, 0)
        if random_value < 0.14:
            return (
                f"<ul>{''.join(self._kept('li', 1, 14) for _ in self._some(2, 4))}</ul>"
            )
        if random_value < 0.17:
            cells = "".join(self._kept("td", 1, 3, 0) for _ in self._some(2, 4))
            return f"<table><tr>{cells}</table>"
        if random_value < 0.22:
            return self._part("advert", self._remark(0, 14))
        if random_value < 0.25:
            return self._kept("p", 1, 3, 1)
        if random_value < 0.28:
            return self._links(6)
        return self._kept(
            self._paragraph, *((1, 12) if random_value < 0.45 else (10, 130))
        )

    def _article(self) -> str:
        tag = "h2" if self._maybe(0.2) else "h1"
        headline_args = (0, 0, 1) if self._maybe(0.15) else (1, 14, 0.05)
        headline = self._kept(tag, *headline_args) if self._maybe(0.9) else ""
        if self._maybe(0.4):
            headline = f"<div>{headline}</div>"
        sections = [
            "".join(self._passage() for _ in self._some(0, 7)) + self._kept("p", 1, 90)
            for _ in self._some(1, 3 if self._maybe(0.25) else 1)
        ]
        wrap = "<div>{}</div>".format if self._maybe(0.35) else str
        inner_comments = (
            self._comments() if self._marking != "none" and self._maybe(0.05) else ""
        )
        return self._part("article", headline, *map(wrap, sections), inner_comments)

    def _comments(self) -> str:
        is_list = self._maybe(0.3)
        template = "<li><p>{}</p>{}</li>" if is_list else "<div><div>{}</div>{}</div>"
        make_author = self._link if self._maybe(0.6) else self._words
        thread = "".join(
            template.format(make_author(1, 3), self._remark(3, 60))
            for _ in self._some(1, 8)
        )
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6)
        return self._part(
            "comments", heading, f"<ul>{thread}</ul>" if is_list else thread
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6)
        blurb = self._remark(5, 40) * self._maybe(0.5)
        teaser = self._part(
            "article", f"<h3>{self._link(2, 8)}</h3>", self._remark(5, 40)
        )
        return self._part(
            "sidebar", heading, blurb, teaser * self._maybe(0.3), self._links(9)
        )

    def html(self) -> str:
        """Generate the page's HTML."""
        logo = f"<h1>{self._link()}</h1>" if self._maybe(0.2) else self._link()
        before = (
            (0.6, self._part("header", logo, self._remark(2, 9) * self._maybe(0.4))),
            (0.9, self._part("menu", self._links(3))),
            (0.3, self._part("notice", self._remark(8, 40))),
            (0.4, self._part("advert", self._remark(1, 20))),
            (0.2, self._sidebar()),
        )
        article = self._article() if self._maybe(0.97) else ""
        if self._marking != "none" and self._maybe(0.3):
            article = f"<main>{article}{self._comments() * self._maybe(0.6)}</main>"
        after = (
            (0.2, self._part("advert", self._remark(1, 20))),
            (0.4, self._comments()),
            (
                0.2,
                f"<form>{self._remark(3, 20)}<input><button>{self._words(1, 2)}</button></form>",
            ),
            (0.4, self._sidebar()),
            (
                0.9,
                self._part(
                    "footer", self._remark(3, 30), self._links(2) * self._maybe(0.5)
                ),
            ),
        )
        top, bottom = (
            "".join(section for prob, section in sections if self._maybe(prob))
            for sections in (before, after)
        )
        return f"<html><body>{top}{article}{bottom}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(NUM_PAGES)
) -> DataFrame:
    """Generate one page per seed, with its ``html`` and its article text as ``main_blocks``."""
    rows = [
        {"html": page.html(), "main_blocks": page.main}
        for page in map(_SyntheticPage, seeds)
    ]
    schema = pa.schema({"html": pa.string(), "main_blocks": pa.list_(pa.string())})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
