"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text slots, each named by the containers around
it. The streams of a host are aligned one after another, in the manner of
union-free regular expressions: equal slots stay, slots that only some pages
have become optional, slots that recur or change places are folded into one
repeated group, and text that differs turns a fixed slot into an open one. Every
kind of slot stands in a wrapper once, so a wrapper never outgrows the kinds of
slots on its host, however many layouts its pages mix. The wrapper tells text
that varies from text that the host repeats, and each page's article is chosen
from what its host doesn't repeat. Every task folds its own pages first, so only
one small wrapper per task and host is shuffled.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, stored
from gavel.llm.url_filter import host_and_path

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title"
# Elements that do not end a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = set("article aside blockquote body details dialog div dl figure footer form header main menu nav ol section table ul".split())
NOT_ARTICLE = set("aside dialog footer form menu nav".split())
# Words in class, id or role that mark a container as something else than the article.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header menu modal "
    "nav navbar navigation newsletter notice popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that only say where or how a container is laid out: `comment-list` is a mark, `market-share` is a subject.
LAYOUT = set(
    "area bar block body bottom box buttons container content global group inner item items left links list main outer page primary right "
    "secondary section signup site slot thread top unit wrap wrapper".split()
)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I
)
# The path of a slot down to its outermost `article` or `main`.
_MARKED = re.compile(r"(?:.*?/)??(?:article|main)(?![^./])[^/]*")
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def text_slots(page: str) -> list[tuple[str, str]]:
    """(containers around it, text) of every block of text, in page order, with references decoded and white space single."""
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    held: list[str] = []

    def end() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append(("/".join(label for _, label in stack), text))

    for silent, closing, name, attributes, text in _TOKEN.findall(page):
        if text:
            held.append(text)
        elif name and name.lower() not in INLINE:
            name = name.lower()
            end()
            if name not in CONTAINERS or attributes.endswith("/"):
                continue
            if not closing:
                names = {re.sub("[^a-z]+", "-", n).strip("-") for m in _NAMES.findall(attributes) for n in "".join(m[1:]).lower().split()}
                stack.append((name, ".".join([name, *sorted(names - {""})])))
            elif any(open_name == name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
    end()
    return out


# A wrapper is a list of items [slots, repeated, optional]. An item with several slots is a repeated group that holds them in any
# order. Each slot has [checksum of its fixed text or None, checksum of a page with it, whether different pages share that text].
Wrapper = list[list]


def page_wrapper(page: str) -> Wrapper:
    """The wrapper of a single page: slots between two turns of a slot join its repeated group."""
    blocks = text_slots(page)
    last = {slot: at for at, (slot, _) in enumerate(blocks)}
    texts: dict[str, dict[str, None]] = {}
    out: Wrapper = []
    end = -1
    for at, (slot, text) in enumerate(blocks):
        if at > end:
            out.append([{}, False, False])
        else:
            out[-1][1] = True
        end = max(end, last[slot])
        out[-1][0][slot] = None
        texts.setdefault(slot, {})[text] = None
    number = zlib.crc32(page.encode())
    for item in out:
        item[0] = {slot: [zlib.crc32("\n".join(texts[slot]).encode()), number, False] for slot in item[0]}
    return out


def _merged(a: Wrapper, b: Wrapper) -> list:
    """One item for all items of `a` and `b`."""
    slots: dict[str, list] = {}
    for slot, (text, page, shared) in (pair for item in a + b for pair in item[0].items()):
        if slot in slots:
            other, first, known = slots[slot]
            same = text is not None and text == other
            slots[slot] = [text if same else None, min(page, first), same and (shared or known or page != first)]
        else:
            slots[slot] = [text, page, shared]
    repeated = len(slots) > 1 or any(item[1] for item in a + b)
    return [slots, repeated, all(item[2] for item in a) or all(item[2] for item in b)]


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper that fits all pages that `a` or `b` fits."""
    if a == b:
        return a
    place = {slot: at for at, item in enumerate(a) for slot in item[0]}
    joints: list[tuple[int, int, int, int]] = []  # ranges of `a` and `b` that become one item
    for at, item in enumerate(b):
        met = [place[slot] for slot in item[0] if slot in place]
        if not met:
            continue
        a0, a1, b0 = min(met), max(met) + 1, at
        while joints and joints[-1][1] > a0:  # slots that changed places
            before = joints.pop()
            a0, a1, b0 = min(a0, before[0]), max(a1, before[1]), before[2]
        joints.append((a0, a1, b0, at + 1))
    out: Wrapper = []
    i = j = 0
    for a0, a1, b0, b1 in joints:
        out += [[slots, repeated, True] for slots, repeated, _ in a[i:a0] + b[j:b0]]
        out.append(_merged(a[a0:a1], b[b0:b1]))
        i, j = a1, b1
    return out + [[slots, repeated, True] for slots, repeated, _ in a[i:] + b[j:]]


def fixed_slots(wrapper: Wrapper) -> frozenset[str]:
    """The slots that hold nothing but text which different pages of the host share."""
    return frozenset(slot for slots, _, _ in wrapper for slot, (_, _, shared) in slots.items() if shared)


@lru_cache(100_000)
def _is_mark(name: str) -> bool:
    words = set(name.split("-"))
    return bool(words & MARKS) and words <= MARKS | LAYOUT


@lru_cache(100_000)
def standing(slot: str) -> int:
    """How well a slot's containers suit an article.

    2: nothing speaks against it; 1: an `article` or `main` inside a container
    whose name speaks against it; 0: part of something else, such as a menu.
    """
    inside, out = False, 2
    for label in slot.split("/"):
        name, *names = label.split(".")
        if name in NOT_ARTICLE or (name == "header" and not inside):
            return 0
        inside |= name in ("article", "main")
        if name not in ("body", "main") and any(_is_mark(n) and not (inside and n == "header") for n in names):
            out = 0
        elif name in ("article", "main"):
            out = max(out, 1)
    return out


def article_text(page: str, fixed: frozenset[str]) -> str:
    """The article of one page, given the slots whose text its host repeats.

    It consists of the slots whose text varies or is this page's alone. If at
    least half of that text is inside `article` or `main`, the article is what
    these elements hold, with any fixed text in them. A page that has only
    shared text keeps all of it. Names of containers are a hint: where they
    would leave nothing, an `article` or `main` inside them counts.
    """
    slots = text_slots(page)
    best = max((standing(slot) for slot, _ in slots), default=0)
    blocks = [(slot, text) for slot, text in slots if best and standing(slot) == best]
    own = [(slot, text) for slot, text in blocks if slot not in fixed]
    marked = [(found[0], text) for slot, text in own if (found := _MARKED.match(slot))]
    if marked and 2 * sum(len(text) for _, text in marked) >= sum(len(text) for _, text in own):
        roots = {root for root, _ in marked}
        own = [(slot, text) for slot, text in blocks if (found := _MARKED.match(slot)) and found[0] in roots]
    return " ".join(text for _, text in own or blocks)


def _folded(rows: DataFrame, read) -> DataFrame:
    """(host, wrapper) with one row per task and host; `read` makes a wrapper from the second column."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Wrappers of like numbers of pages are aligned with each other, so a large one isn't walked again for every page.
        found: dict[str, list[tuple[int, Wrapper]]] = {}
        for batch in batches:
            for host, value in zip(batch[0], batch[1]):
                held, pages, wrapper = found.setdefault(host.as_py(), []), 1, read(value.as_py() or "")
                while held and held[-1][0] <= pages:
                    more, other = held.pop()
                    pages, wrapper = pages + more, align(other, wrapper)
                held.append((pages, wrapper))
        whole = [json.dumps(reduce(align, (wrapper for _, wrapper in reversed(held)))) for held in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(whole, pa.string())], ["host", "wrapper"])

    return rows.mapInArrow(fold, "host string, wrapper string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for every host of pages(host, html)."""
    partial = _folded(pages.select("host", "html"), page_wrapper)
    return _folded(partial.repartition("host"), json.loads)


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a page without text, or a null one, has an empty text."""
    pages = pages.select("page_id", "url", "html", host_and_path("url")[0].alias("host"))
    wrappers = stored(infer_wrappers(pages), "wrappers")

    @F.arrow_udf("string")
    def extract(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        known: dict[str, frozenset[str]] = {}
        out = []
        for text, source in zip(page.to_pylist(), wrapper.to_pylist()):
            if source not in known:
                known[source] = fixed_slots(json.loads(source or "[]"))
            out.append(article_text(text or "", known[source]))
        return pa.array(out, pa.string())

    texts = pages.join(wrappers, "host", "left").select("page_id", "url", extract.asNondeterministic()("html", "wrapper").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in `folder`."""
    return extract_articles(read_table(spark, folder, "pages"))
