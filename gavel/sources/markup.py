"""Reading auction links and listing texts out of fetched HTML.

Spark has no HTML parser, so these two steps run as Arrow UDFs over the
standard library's `html.parser`. Each call handles one page, keeps no state
between rows and returns plain lists; everything around them (exploding,
parsing numbers, statistics) is native Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


def _classes(attrs: list[tuple[str, str | None]]) -> set[str]:
    tokens: set[str] = set()
    for name, value in attrs:
        if name == "class" and value:
            tokens.update(value.split())
    return tokens


class _Stack(HTMLParser):
    """An open-element stack with the same recovery as a lenient tree builder:
    an end tag closes the nearest open element of that name, unknown end tags
    are ignored and void elements are never pushed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[dict] = []

    def opened(self, tag: str, attrs, entry: dict) -> None:  # hook
        pass

    def closed(self, entry: dict) -> None:  # hook
        pass

    def handle_starttag(self, tag, attrs):
        entry = {"tag": tag, "classes": _classes(attrs), "attrs": attrs}
        self.opened(tag, attrs, entry)
        if tag in VOID_ELEMENTS:
            self.closed(entry)
        else:
            self.stack.append(entry)

    def handle_startendtag(self, tag, attrs):
        entry = {"tag": tag, "classes": _classes(attrs), "attrs": attrs}
        self.opened(tag, attrs, entry)
        self.closed(entry)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth]["tag"] == tag:
                while len(self.stack) > depth:
                    self.closed(self.stack.pop())
                return

    def finish(self) -> None:
        self.close()
        while self.stack:
            self.closed(self.stack.pop())


class _LinkFinder(_Stack):
    def __init__(self, container_class: str, suffix: str) -> None:
        super().__init__()
        self.container_class = container_class
        self.suffix = suffix
        self.container: dict | None = None
        self.done = False
        self.links: list[str] = []

    def opened(self, tag, attrs, entry):
        if self.done:
            return
        if self.container is None:
            if self.container_class in entry["classes"]:
                self.container = entry
            return
        if tag == "a":
            hrefs = [value for name, value in attrs if name == "href"]
            # A repeated attribute keeps its last value, as in a parsed element's attribute map.
            if hrefs and hrefs[-1] is not None and hrefs[-1].endswith(self.suffix):
                self.links.append(hrefs[-1])

    def closed(self, entry):
        if entry is self.container:
            self.done = True


def find_links(html: str | None, container_class: str = "abstract", suffix: str = ".pdf") -> list[str]:
    """hrefs ending in `suffix` of the <a> elements inside the first element whose
    class list holds `container_class`, in document order. No such element: []."""
    if not html:
        return []
    finder = _LinkFinder(container_class, suffix)
    finder.feed(html)
    finder.finish()
    return finder.links


class _ListingTexts(_Stack):
    PRICE = frozenset({"badge__label", "label--price"})
    MILEAGE_BOX = frozenset({"info", "mileageDate"})

    def __init__(self) -> None:
        super().__init__()
        self.prices: list[str] = []
        self.mileages: list[str] = []
        self.capturing: list[tuple[dict, list[str], list[str]]] = []

    def _inside_mileage_box(self) -> bool:
        return any(self.MILEAGE_BOX <= e["classes"] for e in self.stack)

    def opened(self, tag, attrs, entry):
        target = None
        if tag == "div" and self.PRICE <= entry["classes"]:
            target = self.prices
        elif tag == "span" and "mileage" in entry["classes"] and self._inside_mileage_box():
            target = self.mileages
        if target is not None:
            slot_index = len(target)
            target.append("")
            entry["capture"] = (target, slot_index, [])
            self.capturing.append(entry)

    def closed(self, entry):
        capture = entry.get("capture")
        if capture is None:
            return
        target, slot_index, pieces = capture
        target[slot_index] = " ".join("".join(pieces).split())
        self.capturing = [e for e in self.capturing if e is not entry]

    def handle_data(self, data):
        for entry in self.capturing:
            entry["capture"][2].append(data)


def find_listing_texts(html: str | None) -> tuple[list[str], list[str]]:
    """Price badge texts and mileage texts of a rendered listing page, in document order.

    Texts are whitespace-collapsed. A page without any price badge gives two
    empty lists."""
    if not html:
        return [], []
    parser = _ListingTexts()
    parser.feed(html)
    parser.finish()
    if not parser.prices:
        return [], []
    return parser.prices, parser.mileages


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python parsing step over a plain table scan at least one partition per core.

    A table in one small file would otherwise parse in a single task. A large
    scan has enough partitions and is left alone, so no shuffle is added at
    scale. Only for scans: counting the partitions of anything that shuffles
    would run it. The batches of a stream are always spread.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


PAGES_AT_ONCE = 256


def parse_pages(pages: pa.Array, parse: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """`parse` of every page of a batch.

    Only one page and the results of `PAGES_AT_ONCE` exist as Python objects at a
    time. Memory of the batch before goes back to the system, which counts where
    many workers share a machine.
    """
    pa.default_memory_pool().release_unused()
    parts = [pa.array([], kind)]
    for start in range(0, len(pages), PAGES_AT_ONCE):
        parts.append(pa.array([parse(page.as_py()) for page in pages[start : start + PAGES_AT_ONCE]], kind))
    return pa.concat_arrays(parts)


_TEXTS = pa.list_(pa.string())


def _column(html: Column | str) -> Column:
    return F.col(html) if isinstance(html, str) else html


def links_column(html: Column | str, container_class: str = "abstract", suffix: str = ".pdf") -> Column:
    """Array of matching hrefs per page, computed in Arrow batches."""

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def _links(pages: pa.Array) -> pa.Array:
        return parse_pages(pages, lambda page: find_links(page, container_class, suffix), _TEXTS)

    return _links.asNondeterministic()(_column(html))


LISTING_TEXTS = T.StructType(
    [
        T.StructField("price_texts", T.ArrayType(T.StringType())),
        T.StructField("mileage_texts", T.ArrayType(T.StringType())),
    ]
)


def _listing_row(html: str | None) -> dict[str, list[str]]:
    prices, mileages = find_listing_texts(html)
    return {"price_texts": prices, "mileage_texts": mileages}


def listing_texts_column(html: Column | str) -> Column:
    """struct<price_texts, mileage_texts> per listing page, computed in Arrow batches.

    Marked as not deterministic, so that a later filter on the texts does not
    make Spark parse every page a second time.
    """

    @F.arrow_udf(LISTING_TEXTS)
    def _listing_texts(pages: pa.Array) -> pa.Array:
        return parse_pages(pages, _listing_row, pa.struct({"price_texts": _TEXTS, "mileage_texts": _TEXTS}))

    return _listing_texts.asNondeterministic()(_column(html))
