"""Main text of web pages by wrapper induction.

Pages of one host are aligned by simple tree matching: the best way to pair the
children of two elements in order, level by level. Places whose text stays the same
on nearly all aligned pages hold the host's template, which is that text; what differs
from it is content. Each page's article is then found among its own elements, outside
those that never hold any, such as menus and forms. Where a page marks its article
itself, all of it counts, the template's text included.

A host's pages are dealt evenly into blocks, so a host of any size is spread over
tasks, and a task holds one block at a time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.session import table_path
from llm.staging import stage
from llm.url_filter import url_parts

PAGES_PER_BLOCK = 64
BLOCK_BYTES = 32 << 20
LEAST_PAGES = 5  # from which a text that stays the same counts as template
CONSTANT = 0.8
DEPTH = 100  # elements nested deeper count as part of the one at this depth

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[^a-z]+")
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that mark what surrounds an article.
CHROME = set("nav footer aside form button select option menu dialog label fieldset head".split())
CHROME_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                   "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
                   "pagination popup promo promoted related respond search share sharing sidebar signup social sponsor "
                   "sponsored subscribe toolbar widget".split())
# First parts of class names that say what a page has or is about, not what the element is.
ABOUT = set("category fullwidth has is no post show single tag type with without".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table body article section main div".split())


class Element:
    __slots__ = ("block", "children", "chrome", "home", "label", "pages", "said", "tag", "texts", "twin", "weight")

    def __init__(self, tag: str, names: str = "", chrome: bool = False):
        self.tag, self.label, self.chrome = tag, (tag, names), chrome
        self.children: list[Element] = []
        self.texts: list[str] | Counter = []
        self.twin: Element | None = None
        self.pages = self.weight = 0
        self.block = self  # the element whose text an inline element's is part of
        self.home = self  # the element of the tree that stands for it
        self.said = ""  # a page's text in this element; in a wrapper, the template's, if there is one


def _surrounds(tag: str, names: str) -> bool:
    """Whether class, id or role say that an element surrounds an article. An article itself is judged by whole names only."""
    for name in names.split():
        parts = NAME_PARTS.split(name)
        if name in CHROME_WORDS or tag not in ("article", "main") and parts[0] not in ABOUT and not CHROME_WORDS.isdisjoint(parts):
            return True
    return False


def _free_article(root: Element) -> None:
    """Where every article and main element lies in a part named like a surrounding one, the names are wrong about the longest."""
    inside, open_ = [], [(root, [])]
    while open_:
        element, above = open_.pop()
        if element.tag in ("article", "main") and (not above or not _surrounds(element.tag, element.label[1])):
            if not element.chrome:
                return
            inside.append((element, above))
        open_.extend((child, [*above, element]) for child in element.children)
    free = [(e, above) for e, above in inside if not any(a.tag in CHROME or a.tag == "header" for a in above)]
    if not free:
        return

    def length(element: Element) -> int:
        return sum(map(len, element.texts)) + sum(map(length, element.children))

    article, above = max(free, key=lambda found: length(found[0]))
    for element in above:
        element.chrome = False
    open_ = [article]
    while open_:
        element = open_.pop()
        element.chrome = False
        open_.extend(c for c in element.children if c.tag not in CHROME and not _surrounds(c.tag, c.label[1]))


def parse(text: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The element tree of a page, and its texts and breaks in page order. Wrong nesting is closed as browsers do."""
    root = Element("html")
    stack, flow, at = [root], [], 0

    def say(words: str) -> None:
        if words:
            words = html.unescape(words) if "&" in words else words
            flow.append((stack[-1], words))
            if not words.isspace():
                stack[-1].block.texts.append(words)

    for token in TOKEN.finditer(text):
        say(text[at : token.start()])
        at = token.end()
        close, tag, attributes = (token[2], token[3], token[4]) if token[3] else (token[5], token[6], token[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flow.append((stack[-1], " "))
        if close:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID or tag in ("html", "body"):
            continue
        ends = CLOSED_BY.get(tag) or ({"p"} if tag not in INLINE else ())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].tag in ends:
                del stack[depth:]
                break
            if stack[depth].tag in SCOPES:
                break
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if "=" in attributes else ""
        inside = any(e.tag in ("article", "main") for e in stack) if tag == "header" else True
        chrome = stack[-1].chrome or tag in CHROME or not inside or _surrounds(tag, names)
        element = Element(tag, re.sub(r"\d+", "", names), chrome)
        if tag in INLINE or len(stack) >= DEPTH:
            element.block = stack[-1].block
        if len(stack) < DEPTH:
            stack[-1].children.append(element)
        else:
            element.home = stack[-1].home
        stack.append(element)
    say(text[at:])
    _free_article(root)
    return root, flow


def _shape(element: Element) -> tuple:
    return element.label, tuple(map(_shape, element.children))


class Matching:
    """The best way to pair two lists of children, keeping their order.

    A row holds the most pairs, those inside paired children included, between the
    page's children so far and each beginning of the wrapper's. Children built alike
    gain the same, so that is found once. Only every few rows are kept, and those
    between them are made again when the pairs are read off, so long lists fit in memory.
    """

    def __init__(self, page: list[Element], wrapper: list[Element]):
        same = 0
        while same < min(len(page), len(wrapper)) and page[same].label == wrapper[same].label:
            same += 1  # equal beginnings pair up, which keeps long runs of paragraphs cheap
        self.equal = list(zip(page[:same], wrapper[:same]))
        self.page, self.wrapper = page[same:], wrapper[same:]
        self.rows, self.step = [np.zeros(len(self.wrapper) + 1, np.int32)], isqrt(len(self.page)) + 1
        self.size = same
        if self.page and self.wrapper:
            kinds: dict[tuple, int] = {}
            self.kinds = np.array([kinds.setdefault(_shape(e), len(kinds)) for e in self.wrapper])
            self.examples = [self.wrapper[i] for i in np.unique(self.kinds, return_index=True)[1]]
            self.shapes = list(map(_shape, self.page))
            self.gains: dict[tuple, np.ndarray] = {}
            row = self.rows[0]
            for i in range(len(self.page)):
                row = self._next(row, i)
                if (i + 1) % self.step == 0:
                    self.rows.append(row)
            self.size += int(row[-1])

    def _next(self, above: np.ndarray, i: int) -> np.ndarray:
        mine, shape = self.page[i], self.shapes[i]
        if shape not in self.gains:
            self.gains[shape] = np.array([
                1 + Matching(mine.children, other.children).size if mine.label == other.label else 0 for other in self.examples
            ], np.int32)
        row = np.zeros_like(above)
        np.maximum.accumulate(np.maximum(above[1:], above[:-1] + self.gains[shape][self.kinds]), out=row[1:])
        return row

    def pairs(self) -> list[tuple[Element, Element]]:
        i, j, found = len(self.page), len(self.wrapper), []
        while i and j:
            start = (i - 1) // self.step * self.step
            rows = [self.rows[start // self.step]]
            for k in range(start, i):
                rows.append(self._next(rows[-1], k))
            while i > start and j:
                here, above = rows[i - start], rows[i - start - 1]
                if here[j] == above[j]:
                    i -= 1
                elif here[j] == here[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    found.append((self.page[i], self.wrapper[j]))
        return self.equal + found[::-1]


def align(page: Element, wrapper: Element) -> None:
    """Pair a page with the wrapper of its host, which learns the page's texts and what it had not seen yet."""
    page.twin = wrapper
    wrapper.pages += 1
    page.said = " ".join(" ".join(page.texts).split())
    wrapper.texts[page.said] += 1
    if not page.children:
        return
    pairs = dict((id(mine), other) for mine, other in Matching(page.children, wrapper.children).pairs())
    place = 0
    for mine in page.children:
        other = pairs.get(id(mine))
        if other is None:
            other = Element(mine.tag, mine.label[1], mine.chrome)
            other.texts = Counter()
            wrapper.children.insert(place, other)
        place = wrapper.children.index(other, max(0, place - 1)) + 1
        align(mine, other)


def _learn(wrapper: Element) -> int:
    """Set the template's texts and the length of all others, for an element and those in it."""
    text, times = max(((t, n) for t, n in wrapper.texts.items() if t), key=lambda x: x[1], default=("", 0))
    wrapper.said = text if wrapper.pages >= LEAST_PAGES and times >= CONSTANT * wrapper.pages else ""
    own = 0 if wrapper.chrome else sum(len(t) * n for t, n in wrapper.texts.items() if t != wrapper.said)
    wrapper.weight = own + sum(map(_learn, wrapper.children))
    return wrapper.weight


def _weigh(page: Element) -> int:
    own = 0 if page.chrome or page.said == page.twin.said else len(page.said)
    page.weight = own + sum(map(_weigh, page.children))
    return page.weight


def _named(page: Element) -> list[Element]:
    """A page's own article and main elements outside its surroundings."""
    named, open_ = [], [page]
    while open_:
        element = open_.pop()
        if element.tag in ("article", "main") and not element.chrome:
            named.append(element)
        else:
            open_.extend(element.children)
    return named


def _region(page: Element) -> Element:
    """The smallest element that holds nearly all text of a page's own.

    It must hold nearly all on the aligned pages too, so that one long paragraph
    does not stand for its page.
    """
    while heavy := [
        c for c in page.children
        if c.weight >= 0.95 * page.weight > 0 and c.twin.weight >= 0.95 * page.twin.weight and c.tag not in INLINE
    ]:
        page = heavy[0]
    return page


def extract(pages: list[str | None]) -> list[str]:
    """Main texts of pages of one host."""
    parsed = [parse(page or "") for page in pages]
    wrapper = Element("html")
    wrapper.texts = Counter()
    for root, _ in parsed:
        align(root, wrapper)
    _learn(wrapper)

    def text_in(regions: list[Element], flow: list[tuple[Element, str]], whole: bool) -> str:
        inside, open_ = set(), regions
        while open_:
            element = open_.pop()
            inside.add(id(element))
            open_.extend(element.children)
        keep = [t for e, t in flow if t == " " or id(e.home) in inside and not e.chrome and (whole or e.block.said != e.block.twin.said)]
        return " ".join("".join(keep).split())

    texts = []
    for root, flow in parsed:
        _weigh(root)
        # A page whose every text is the template's, such as a copy of the others, is its own article.
        texts.append(text_in(_named(root), flow, True) or text_in([_region(root)], flow, False) or text_in([root], flow, True))
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of every page (page_id, url, html).

    Returns page_id, url, text and n_chars. Character references are decoded, white
    space is one space, blocks follow in page order. A null or empty page has an
    empty text. Pages without a host are aligned with each other; a host with fewer
    than LEAST_PAGES pages has no template, and its pages are judged by their
    elements alone. Repeated rows return as often as they occur; other columns are
    ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, block, size = None, [], 0

        def finished() -> pa.RecordBatch:
            texts = extract([page for _, _, page in block])
            ids, urls, _ = zip(*block)
            return pa.record_batch([
                pa.array(ids, id_arrow), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                pa.array(list(map(len, texts)), pa.int64()),
            ], names=["page_id", "url", "text", "n_chars"])

        id_arrow = None
        for batch in batches:
            id_arrow = batch.schema.field("page_id").type
            for at in range(0, batch.num_rows, PAGES_PER_BLOCK):
                rows = batch.slice(at, PAGES_PER_BLOCK)
                for name, page, url, text in zip(*(rows.column(c).to_pylist() for c in ("_host", "page_id", "url", "html"))):
                    if block and (name != host or len(block) == 2 * PAGES_PER_BLOCK or size > BLOCK_BYTES):
                        yield finished()
                        block, size = [], 0
                    host = name
                    block.append((page, url, text))
                    size += len(text or "")
        if block:
            yield finished()

    id_type = dict(pages.dtypes)["page_id"]
    rows = pages.select(url_parts(F.col("url"))[0].alias("_host"), "page_id", "url", "html")
    hosts = rows.groupBy(F.col("_host").alias("_name")).agg(F.ceil(F.count("*") / PAGES_PER_BLOCK).alias("_blocks"))
    # A written table of the large hosts alone has a known size, so Spark need not shuffle the pages to join it.
    large = stage(pages.sparkSession, hosts.where("_blocks > 1"), "large-hosts")
    block = F.coalesce(F.pmod(F.xxhash64("page_id"), "_blocks"), F.lit(0))
    dealt = rows.join(large, F.col("_host") == F.col("_name"), "left").withColumn("_block", block)
    dealt = dealt.select(F.concat_ws("#", "_host", "_block").alias("_host"), "page_id", "url", "html")
    rows = dealt.repartitionByRange("_host", "page_id").sortWithinPartitions("_host", "page_id")
    return rows.mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(table_path(tables_dir, "pages")))
