"""Main text of web pages, without what a site repeats on its pages.

Every element is hashed with all that it holds, in articles too. Spark counts on how many
pages of a host each such subtree occurs; subtrees on many of them are the site's template and
are deleted. Parts that differ from page to page but say what they are, such as menus, footers
and adverts, are left out by their tags, roles and class names. Forms, and parts whose names only hint at
such a thing ("has-sidebar"), are doubtful: their text goes if there is enough other text on the page.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir

#: A subtree is template if it is on so many pages of its host that differ in their text.
PAGES = 10

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTENT = frozenset(("article", "main"))
#: Short ones of these, such as a table cell "Yes", are on many pages by chance: alone they are no template below so many words.
PIECES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p summary tbody td tfoot th thead tr".split())
PIECE_WORDS = 5
LEFT_OUT = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select style svg
template textarea title""".split())
HEAD = frozenset("base link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A doubtful part is kept if it has so many times the words of all the rest.
DOUBTFUL = 10
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of parts that are not the article.
FURNITURE = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social
sponsor sponsored subscribe toolbar widget""".split())
NAME_PARTS = re.compile(r"[a-z0-9]+")
SPACE = re.compile(r"\s+")


def digest(text: str) -> int:
    """A stable hash of a text as Spark's long."""
    return int.from_bytes(hashlib.md5(text.encode("utf-8", "replace")).digest()[:8], "little", signed=True)


class Page(HTMLParser):
    """Collects the blocks of text of one page, and the hashes of its subtrees that hold any."""

    def __init__(self, template: frozenset[int]):
        super().__init__(convert_charrefs=True)
        self.template, self.subtrees = template, set[int]()
        self.blocks: list[tuple[str, int]] = []  # texts, each with the number of the doubtful part it is in, or 0
        self.words: list[str] = []
        self.around = [0]  # for each doubtful part, the number of that around it
        self.doubts = [0]  # the doubtful part that each open element is in
        self.n_words = self.n_links = 0
        # Of each open element: tag, left out, in an article, what its subtree's hash is made of, numbers of blocks, words and
        # links before it.
        self.open: list[tuple[str, bool, bool, list[str], int, int, int]] = []

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.words)).strip()
        self.words = []
        if text:
            self.blocks.append((text, self.doubts[-1]))
            self.n_words += text.count(" ") + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag not in HEAD and self.open and self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):  # a block ends an open paragraph, an item the one before it
                if self.open[k][0] == "p" or self.open[k][0] == tag == "li":
                    self.close_from(k)
                    break
                if self.open[k][0] in BLOCKS:
                    break
        if tag in VOID:
            return
        out, inside = (self.open[-1][1], self.open[-1][2]) if self.open else (False, False)
        given = {k: v or "" for k, v in attrs}
        whole = f"{given.get('class', '')} {given.get('id', '')}".lower()
        names = set(NAME_PARTS.findall(whole))
        named = tag not in ("html", "body") and tag not in HEADINGS
        out = (out or tag in LEFT_OUT or tag == "header" and not inside or given.get("role", "").lower() in ROLES
               or named and not FURNITURE.isdisjoint(whole.split()) or "hidden" in given)
        content = inside or tag in CONTENT and not out
        doubt = self.doubts[-1]
        if tag in CONTENT and not out:
            doubt = 0
        elif not out and (tag == "form" or named and not FURNITURE.isdisjoint(names)):
            self.around.append(doubt)
            doubt = len(self.around) - 1
        self.doubts.append(doubt)
        self.open.append((tag, out, content, [tag, *sorted(names)], len(self.blocks), self.n_words, self.n_links))
        self.n_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                return

    def close_from(self, k: int) -> None:
        while len(self.open) > k:
            tag, _, content, parts, before, words, links = self.open[-1]
            if tag in BLOCKS:
                self.end_block()
            self.open.pop()
            self.doubts.pop()
            if tag in ("html", "body", "head"):
                continue
            whole = digest("\x00".join(parts))
            if self.open:
                self.open[-1][3].append(str(whole))
            words = self.n_words - words
            menu_item = self.n_links > links and not content
            if tag in BLOCKS and words and (tag not in PIECES or words >= PIECE_WORDS and not content or menu_item):
                self.subtrees.add(whole)
                if whole in self.template:
                    del self.blocks[before:]

    def text(self) -> str:
        """The blocks that count. Of doubtful parts, outer ones are decided on first."""
        own, within = [0] * len(self.around), [0] * len(self.around)
        for block, doubt in self.blocks:
            own[doubt] += block.count(" ") + 1
        for doubt in range(len(own) - 1, 0, -1):
            within[doubt] += own[doubt]
            within[self.around[doubt]] += within[doubt]
        kept, words = {0}, own[0]
        for doubt in range(1, len(own)):
            if self.around[doubt] in kept and within[doubt] > DOUBTFUL * words:
                kept.add(doubt)
                words += own[doubt]
        return "\n\n".join(block for block, doubt in self.blocks if doubt in kept)

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[-1][3].append(data)
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def read_page(html: str | None, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page, and the hashes of its subtrees.

    Null and empty pages have the empty text; a page that breaks off is read as far as it goes.
    """
    page = Page(template)
    page.feed(html or "")
    page.close()
    page.end_block()
    page.close_from(0)
    return page.text(), page.subtrees


def subtrees(html: Column) -> Column:
    """``said``, a hash of all text of a page, and ``found``, the hashes of its distinct subtrees."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = map(read_page, batch)
            yield pd.DataFrame([(digest(text), list(found)) for text, found in read], columns=["said", "found"])

    each.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(each, "said long, found array<long>")(html)


def main_text(html: Column, template: Column) -> Column:
    """The main text of a page without the subtrees whose hashes ``template`` lists."""

    def each(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([read_page(x, frozenset(() if y is None else y))[0] for x, y in zip(html, template, strict=True)],
                         dtype=object)

    each.__annotations__ = {"html": pd.Series, "template": pd.Series, "return": pd.Series}
    return F.pandas_udf(each, "string")(html, template)


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", least: int = PAGES) -> DataFrame:
    """All rows of ``pages`` with their main ``text``, which replaces a column of that name.

    A subtree on ``least`` pages of a host is template, however many pages the host has. Pages with
    the same text count once, so that an article under many addresses is not taken for template.
    Pages whose url is null or has no host are read without a template.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))
    # Pages of one host with the same html have the same template.
    rows = pages.withColumn("__host", host).withColumn("__page", F.xxhash64("__host", html))

    def of_host(hashes: str) -> Column:
        """Hashes of subtrees made different on each host, or made plain again."""
        return F.transform(hashes, lambda x: x.bitwiseXOR(F.xxhash64("__host")))

    held = (rows.where("__host is not null").select("__host", "__page", subtrees(F.col(html)).alias("read"))
            .select("__page", "read.said", of_host("read.found").alias("found")).checkpoint()
            .select("__page", "said", F.explode("found").alias("subtree")))
    # Two steps, so that a subtree of very many pages is counted by many tasks.
    recurring = (held.select("subtree", "said").distinct().groupBy("subtree").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= least).drop("n"))
    template = (held.select("subtree", "__page").join(recurring, "subtree")
                .groupBy(F.col("__page").alias("__of")).agg(F.collect_set("subtree").alias("__template")))
    return (rows.join(template, F.col("__page") == F.col("__of"), "left")
            .withColumn("text", main_text(F.col(html), of_host("__template"))).drop("__host", "__page", "__of", "__template"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
