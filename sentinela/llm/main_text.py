"""Main text of web pages.

Gradient-boosted trees judge every block of a page by its tag and attribute
words, those of the blocks around it, depth, siblings, and the length,
punctuation and link share of the text below it.  Decoding then picks the best
consistent choice for the whole tree: a block can only be kept if all blocks
around it are, so dropping one drops everything inside.

No page comes with labels.  The trees learn from page layouts that are put
together from the usual building blocks of web pages and filled with text of
at most ``MAX_TRAINING_PAGES`` of the given pages.

NULL, empty and text-less pages give an empty text.  Broken markup is read as
browsers do in the common cases: missing end tags, stray end tags, and markup
inside scripts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.support import saved, table, text_slices
from sentinela.llm.trees import fit_trees, margins

MAX_TRAINING_PAGES = 400
LAYOUTS = 3_000

SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "textarea", "select",
          "button"}
#: What a head can hold; anything else ends it, as its end tag can be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A new block of these kinds ends an open one of the same kind.
SELF_ENDING = {"li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot"}
#: Attribute words of blocks around an article, and of the article itself.
AROUND = {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "banner", "footer",
          "sidebar", "aside", "widget", "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo",
          "cookie", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
          "login", "search", "share", "social", "related", "recommended", "comment", "comments", "discussion", "reply",
          "disqus", "pagination", "pager", "copyright", "legal", "tags", "toolbar", "alert"}
INSIDE = {"article", "content", "main", "post", "entry", "story", "text", "body", "page", "blog"}
KINDS = ({"article", "main"}, {"nav", "menu"}, {"footer", "header", "aside"}, {"form", "dialog", "fieldset"},
         {"p", "pre", "blockquote"}, HEADINGS, {"ul", "ol", "li", "dl", "dd", "dt"}, {"table", "tr", "td", "th", "tbody"})


class Page(HTMLParser):
    """The blocks of a page: parent, tag, attribute words and text runs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.words, self.linked = [-1], ["body"], [frozenset()], [0]
        self.runs: list[tuple[int, list[str]]] = []  # block and text, in page order
        self.block, self.links, self.silent = 0, 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.silent[:1] == ["head"] and (tag == "body" or len(self.silent) == 1 and tag not in IN_HEAD):
            self.silent = []
        in_head = self.silent == ["head"]
        if self.silent and not in_head:
            if tag == self.silent[-1]:
                self.silent.append(tag)
        elif tag in SILENT or in_head and tag in ("title", "noframes"):
            self.silent.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS:
            if self.tag[self.block] == "p" or tag in SELF_ENDING and self.tag[self.block] == tag:
                self.block = self.parent[self.block]
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.parent.append(self.block)
            self.tag.append(tag)
            self.words.append(frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())))
            self.linked.append(0)
            self.block = len(self.tag) - 1
            self.runs.append((self.block, []))
            if tag == "hr":
                self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if self.silent:
            if tag == "head" == self.silent[0]:
                self.silent = []
            elif tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            block = self.block
            while block > 0 and self.tag[block] != tag:
                block = self.parent[block]
            if block > 0:
                self.block = self.parent[block]
                self.runs.append((self.block, []))

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            if not self.runs:
                self.runs.append((self.block, []))
            self.runs[-1][1].append(data)
            self.linked[self.block] += self.links * len(data)

    def texts(self) -> list[tuple[int, str]]:
        """Block and tidy text of every run with text."""
        tidy = ((block, " ".join("".join(parts).split())) for block, parts in self.runs if parts)
        return [(block, text) for block, text in tidy if text]

    def features(self, texts: list[tuple[int, str]]) -> np.ndarray:
        count = len(self.tag)
        size, marks, linked, inner, depth = np.zeros(count), np.zeros(count), np.array(self.linked, float), \
            np.zeros(count), np.zeros(count)
        for block, text in texts:
            size[block] += len(text)
            marks[block] += text.count(".") + text.count(",") + text.count("。")
        parent = np.array(self.parent)
        own = np.array([[len(words & AROUND), len(words & INSIDE), *[tag in kind for kind in KINDS]]
                        for tag, words in zip(self.tag, self.words)], float)
        above = np.zeros((count, 4))
        for block in range(1, count):
            up = parent[block]
            depth[block] = depth[up] + 1
            above[block] = np.maximum(above[up], own[up, :4])
        direct = size.copy()
        for block in range(count - 1, 0, -1):
            for values in (size, marks, linked):
                values[parent[block]] += values[block]
            inner[parent[block]] += 1
        siblings = inner[parent] * (parent >= 0)
        return np.column_stack([
            own, above, depth, inner, siblings, np.log1p(size), np.log1p(direct), linked / np.maximum(size, 1),
            marks / np.maximum(size, 1), size / max(1, size[0]), np.log1p(size[parent] / np.maximum(siblings, 1))])

    def kept(self, margin: np.ndarray) -> np.ndarray:
        """The most likely consistent choice of blocks.

        A margin speaks for keeping a block once everything around it is kept."""
        drop, keep = -np.logaddexp(0, 2 * margin), -np.logaddexp(0, -2 * margin)
        for block in range(len(margin) - 1, 0, -1):
            keep[self.parent[block]] += max(keep[block], drop[block])
        kept = keep > drop
        kept[0] = True
        for block in range(1, len(kept)):
            kept[block] &= kept[self.parent[block]]
        return kept


def layout(snippets: list[str], draw: random.Random) -> str:
    """A made-up page for training; blocks of the main text carry the id ``keep``."""
    longest = draw.choice([10, 40, 150])
    text = lambda low, high: " ".join(draw.choice(snippets).split()[:draw.randint(low, max(low, min(high, longest)))])
    links = lambda: "".join(f"<li><a href='/'>{text(1, 3)}</a></li>" for _ in range(draw.randint(2, 9)))
    word = lambda words: draw.choice(sorted(words))

    def around() -> str:
        body = draw.choice([lambda: f"<ul>{links()}</ul>", lambda: text(3, 30), lambda: f"<p>{text(3, 60)}</p>",
                            lambda: f"<h3>{text(1, 4)}</h3><p>{text(5, 40)}</p><p>{text(5, 40)}</p>"])()
        tag = draw.choice(["nav", "footer", "header", "aside", "form", "div", "div", "div", "section", "ul"])
        name = f" class='{word(AROUND)}'" if tag in ("div", "section", "ul") or draw.random() < 0.3 else ""
        return f"<{tag}{name}>{body}</{tag}>"

    def passage() -> str:
        kind = draw.choice(["p"] * 8 + ["h2", "blockquote", "list", "pre", "div", "table"])
        if kind == "list":
            return "<ul data-keep='1'>" + "".join(f"<li data-keep='1'>{text(3, 30)}</li>" for _ in range(4)) + "</ul>"
        if kind == "table":
            return f"<table data-keep='1'><tr data-keep='1'><td data-keep='1'>{text(1, 9)}</td></tr></table>"
        return f"<{kind} data-keep='1'>{text(1, 12 if kind == 'h2' else 150)}</{kind}>"

    story = [f"<h1 data-keep='1'>{text(2, 12)}</h1>"] * (draw.random() < 0.8) + [passage() for _ in range(draw.randint(1, 12))]
    for _ in range(draw.choice([0, 0, 1, 2])):
        story.insert(draw.randint(1, len(story)), around())
    tag = draw.choice(["article", "article", "main", "div", "div", "section"])
    name = f" class='{word(INSIDE)}'" if tag in ("div", "section") and draw.random() < 0.8 else ""
    main = f"<{tag}{name} data-keep='1'>{''.join(story)}</{tag}>" if draw.random() < 0.85 else "".join(story)
    for _ in range(draw.choice([0, 0, 1, 2])):
        main = f"<div data-keep='1'>{around() * draw.randint(0, 1)}{main}{around() * draw.randint(0, 1)}</div>"
    return "".join(around() for _ in range(draw.randint(0, 4))) + main + "".join(around() for _ in range(draw.randint(0, 4)))


class _Labelled(Page):
    """A page that remembers which blocks are marked as main text."""

    def __init__(self, html: str):
        self.labels = [1.0]
        super().__init__(html)

    def handle_starttag(self, tag, attrs):
        before = len(self.tag)
        super().handle_starttag(tag, attrs)
        if len(self.tag) > before:
            self.labels.append(float(("data-keep", "1") in attrs))


def fit(pages: DataFrame):
    """Trees learned from layouts filled with text of the given pages."""
    spark = pages.sparkSession

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [sorted((text for _, text in Page(html).texts()), key=len)[-5:] for html in batch.column("html").to_pylist()]
            cut = [" ".join(text.split()[:150]) for texts in found for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string())], ["text"])

    chosen = pages.filter("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id")).limit(MAX_TRAINING_PAGES)
    sample = pages.filter("html IS NOT NULL").join(F.broadcast(chosen.distinct()), "page_id", "left_semi").select("html")
    snippets = [row["text"] for row in sample.mapInArrow(passages, "text string").limit(5 * MAX_TRAINING_PAGES).collect()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                page = _Labelled(layout(snippets or ["Some plain words, and a few more."], random.Random(seed)))
                # Inside a dropped block nothing is left to decide.
                open_ = [parent < 0 or page.labels[parent] > 0 for parent in page.parent]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page.labels), pa.array(list(page.features(page.texts())))], ["label", "values"]
                ).filter(pa.array(open_))

    examples = saved(spark.range(0, LAYOUTS, 1, 6).mapInArrow(rows, "label double, values array<double>"))
    return fit_trees(examples.select("label", array_to_vector("values").alias("features")).coalesce(4), 20, 5)


def extract(pages: DataFrame, trees) -> DataFrame:
    """Columns page_id, url and text."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 2_000_000):
            parsed = [Page(html or "") for html in batch.column("html").to_pylist()]
            texts = [page.texts() for page in parsed]
            margin = margins(trees, np.concatenate([page.features(t) for page, t in zip(parsed, texts)]))
            parts = np.split(margin, np.cumsum([len(page.tag) for page in parsed])[:-1])
            kept = [page.kept(part) for page, part in zip(parsed, parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array(["\n".join(text for block, text in t if keep[block]) for t, keep in zip(texts, kept)],
                          pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        rows, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages")
    return extract(pages, fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
