"""The main text of web pages, by wrappers learned from the pages of each host.

A page is a stream of text blocks, each named by the elements around it.  Pages
of one host come from few templates, so their streams are aligned one after the
other into a wrapper, a regular expression without alternatives:

* neighbouring blocks, or groups of blocks, that repeat become a repeated group;
* a block that some pages lack becomes optional;
* a block whose text differs between pages becomes a text slot.  One with the
  same text on every page belongs to the template.

Wrappers merge like pages do.  Every task merges its own pages first, so a host
with a third of all pages sends one wrapper per task.

The wrapper decides on every page: text slots stay and template text goes, also
within an ``article`` or ``main`` element, where it is an advert or a notice.
Elements for menus, headers, footers and the like are left out.  Names in a
class, id or role are hints to such elements.  They don't count on an element
that holds the page's main one.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, new_work_dir
from ..sources.tables import read_table
from .url_filter import url_host

# A text is taken for template text once it is the same on so many pages.
MIN_PAGES = 5
MAX_GROUP = 4
# Wrappers of so many hosts, of a few kilobytes each, are sent to every executor; more are joined by a shuffle.
MAX_SENT_HOSTS = 10_000

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("nav header footer aside form menu button select textarea dialog head title iframe object".split())
LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice notices popup promo promotion related replies reply search share sharing sidebar signup social sponsored"
    " subscribe toolbar widget".split()
)
# An open element of the first kind ends at the next of its kind, unless a list or table began between them.
_SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table tr", "th": "table tr"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|math)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I,
)
_LABELLED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WHITE = re.compile(r"\s+")


# Elements that hold other blocks.  Elsewhere only a whole name is a hint: a
# "share-price" paragraph is no share button.
_HOLDERS = frozenset("div section ul ol dl table span header footer aside".split())
_NONE, _PART, _NAME, _ELEMENT = range(4)


class Element(NamedTuple):
    """An open element; ``out`` says what rules it out, if anything does."""

    name: str
    out: int
    number: int


class Block(NamedTuple):
    """One block of text: the elements around it, and whether these rule it out or in."""

    path: str
    text: str
    left_out: bool
    in_article: bool


def _hint(name: str, attributes: str) -> int:
    """Whether a class, id or role names a part beside the main text, in whole or in part."""
    found = " ".join("".join(m.groups("")) for m in _LABELLED.finditer(attributes)).lower().split()
    if not LABELS.isdisjoint(found):
        return _NAME
    if name in _HOLDERS and not LABELS.isdisjoint(part for value in found for part in re.split(r"[^a-z0-9]+", value)):
        return _PART
    return _NONE


def _judged(found: list[tuple[str, str, tuple[Element, ...]]]) -> list[Block]:
    """Blocks from their path, text and telling elements, once the whole page is known."""
    sizes: dict[int, int] = {}
    total = 0
    for _, text, around in found:
        if all(e.out != _ELEMENT for e in around):
            total += len(text)
            for e in around:
                sizes[e.number] = sizes.get(e.number, 0) + len(text)
    articles = {e.number for _, _, around in found for e in around if e.name in ("article", "main")}
    largest = max(articles, key=lambda number: (sizes.get(number, 0), number), default=None)
    excused: set[int] = set()
    for _, _, around in found:
        numbers = [e.number for e in around]
        if largest in numbers:
            excused.update(numbers[: numbers.index(largest) + 1])
        elif largest is None:
            excused.update(e.number for e in around if e.out == _PART and 2 * sizes.get(e.number, 0) > total)
    return [
        Block(
            path,
            text,
            any(e.out == _ELEMENT or e.out != _NONE and e.number not in excused for e in around),
            any(e.number in articles for e in around),
        )
        for path, text, around in found
    ]


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded."""
    page = page or ""
    found: list[tuple[str, str, tuple[Element, ...]]] = []
    open_elements: list[Element] = []
    held: list[str] = []

    def end_block() -> None:
        text = _WHITE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            path = "/".join(e.name for e in open_elements if e.name in BLOCKS)
            found.append((path, text, tuple(e for e in open_elements if e.out or e.name in ("article", "main"))))

    def close(at: int) -> None:
        if any(e.name in BLOCKS or e.out for e in open_elements[at:]):
            end_block()
        del open_elements[at:]

    def last(names: set[str], until: set[str]) -> int | None:
        for i in range(len(open_elements) - 1, -1, -1):
            if open_elements[i].name in names:
                return i
            if open_elements[i].name in until:
                return None
        return None

    at = 0
    for m in _MARKUP.finditer(page):
        held.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if m[2]:
            opened = last({name}, set())
            if opened is not None:
                close(opened)
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            elif name != "wbr":
                held.append(" ")
            continue
        if name in BLOCKS:
            paragraph = last({"p"}, {"td", "th", "button", "object"})
            if paragraph is not None:
                close(paragraph)
        if name in _SIBLINGS:
            same = {"dt", "dd"} if name in ("dt", "dd") else {"td", "th"} if name in ("td", "th") else {name}
            before = last(same, set(_SIBLINGS[name].split()))
            if before is not None:
                close(before)
        out = _ELEMENT if name in LEFT_OUT else _hint(name, m[4]) if m[4] and name not in ("html", "body") else _NONE
        if name in BLOCKS or out:
            end_block()
        open_elements.append(Element(name, out, m.start()))
    held.append(page[at:])
    end_block()
    return _judged(found)


class Item(NamedTuple):
    """One place of a wrapper.

    ``text`` is a digest of the text there, or None for a slot, and ``pages``
    counts the pages that have the place.
    """

    path: str
    text: str | None
    repeated: bool
    pages: int


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def fold(blocks: list[Block]) -> tuple[list[Item], list[int]]:
    """A page as wrapper items, with repeated groups folded, and each block's item."""
    items: list[Item] = []
    place: list[int] = []
    at = 0
    while at < len(blocks):
        for width in range(1, MAX_GROUP + 1):
            group = [b.path for b in blocks[at : at + width]]
            times = 1
            while [b.path for b in blocks[at + times * width : at + (times + 1) * width]] == group:
                times += 1
            if times > 1:
                break
        else:
            width, times = 1, 1
        first = len(items)
        repeated = times > 1
        items += [Item(b.path, None if repeated else _digest(b.text), repeated, 1) for b in blocks[at : at + width]]
        place += [first + i % width for i in range(width * times)]
        at += width * times
    return items, place


def align(wrapper: list[Item], other: list[Item]) -> Iterator[tuple[int | None, int | None]]:
    """Pair the items of two wrappers; None stands where one of them has no such item."""
    left, right = [x.path for x in wrapper], [x.path for x in other]
    if left == right:
        yield from ((i, i) for i in range(len(left)))
        return
    for _, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if left[a:b] == right[c:d]:
            yield from zip(range(a, b), range(c, d))
        else:
            yield from ((i, None) for i in range(a, b))
            yield from ((None, i) for i in range(c, d))


def merge(wrapper: list[Item], other: list[Item]) -> list[Item]:
    """The wrapper that fits what either of two wrappers fits."""
    merged = []
    for i, k in align(wrapper, other):
        if i is None or k is None:
            merged.append(other[k] if i is None else wrapper[i])
        else:
            a, b = wrapper[i], other[k]
            merged.append(Item(a.path, a.text if a.text == b.text else None, a.repeated or b.repeated, a.pages + b.pages))
    return merged


def template_places(wrapper: list[Item], items: list[Item]) -> set[int]:
    """The items of a page that hold template text: the same on at least ``MIN_PAGES``
    pages, and on more than half of the host's."""
    if all(item.text is not None for item in wrapper):
        return set()
    least = max(MIN_PAGES, max(item.pages for item in wrapper) // 2 + 1)
    fixed = [item.text is not None and item.pages >= least for item in wrapper]
    return {k for i, k in align(wrapper, items) if i is not None and k is not None and fixed[i]} if any(fixed) else set()


def main_text(blocks: list[Block], wrapper: list[Item], known: dict[tuple[str, ...], set[int]] | None = None) -> str:
    """The blocks that belong to the text, joined by an empty line.

    ``known`` remembers the template places of pages built alike.
    """
    items, place = fold(blocks)
    known, shape = {} if known is None else known, tuple(item.path for item in items)
    if shape not in known:
        known[shape] = template_places(wrapper, items)
    told = [b for b, k in zip(blocks, place) if not b.left_out and k not in known[shape]]
    inside = [b for b in told if b.in_article]
    return "\n\n".join(b.text for b in inside or told)


def _merge_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, list[Item]] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            items, _ = fold(read_blocks(page))
            wrappers[host] = merge(wrappers[host], items) if host in wrappers else items
    yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=str)


def _merge_wrappers(group: pd.DataFrame) -> pd.DataFrame:
    wrappers = sorted(group["wrapper"])
    merged = [Item(*item) for item in json.loads(wrappers[0])]
    for wrapper in wrappers[1:]:
        merged = merge(merged, [Item(*item) for item in json.loads(wrapper)])
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(merged)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` learned from all pages with columns ``host`` and ``html``.

    Tasks merge their own pages, then the tasks' wrappers merge in two steps, so
    that no group grows with the number of pages.
    """
    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInPandas(_merge_pages, schema)
    share = F.pmod(F.xxhash64("wrapper"), F.lit(64))
    return (
        partial.groupBy("host", share.alias("share"))
        .applyInPandas(_merge_wrappers, schema)
        .groupBy("host")
        .applyInPandas(_merge_wrappers, schema)
    )


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str | None, tuple[list[Item], dict]] = {}
    for batch in batches:
        texts = []
        for page, wrapper in zip(batch["html"], batch["wrapper"]):
            if wrapper not in known:
                known[wrapper] = [Item(*item) for item in json.loads(wrapper)] if wrapper else [], {}
            texts.append(main_text(read_blocks(page), *known[wrapper]))
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page has an empty text.  Pages without a host in their
    ``url`` share one wrapper.  Only ``page_id``, ``url`` and ``html`` are read.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    learned = new_work_dir(pages.sparkSession, "html-wrappers")
    host_wrappers(hosted).write.parquet(learned)
    wrappers = pages.sparkSession.read.parquet(learned)
    return (
        hosted.join(broadcast_if_small(wrappers, MAX_SENT_HOSTS), "host", "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInPandas(_extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the stored ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
