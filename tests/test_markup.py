"""HTML extraction on small made-up pages."""

import tracemalloc

import pyarrow as pa

from gavel.sources.markup import find_links, find_listing_texts, parse_pages


def test_first_abstract_block_only_and_suffix_rules():
    html = (
        '<div class="nav"><a href="/x.pdf">x</a></div>'
        '<div class="col abstract"><p><a href="/a.pdf">a</a><a href="/a.pdf">again</a>'
        '<a href="/b.PDF">b</a><a href="/c.pdf?x=1">c</a><a name="n">no href</a>'
        '<img src="i.png"><br><a href="/d&amp;e.pdf">d</a></p></div>'
        '<div class="abstract"><a href="/z.pdf">z</a></div>'
    )
    assert find_links(html) == ["/a.pdf", "/a.pdf", "/d&e.pdf"]


def test_page_without_block_gives_no_links():
    assert find_links('<div class="abstracts"><a href="/a.pdf">a</a></div>') == []
    assert find_links("") == []
    assert find_links(None) == []


def test_block_ends_at_its_own_end_tag():
    html = '<div class="abstract"><div><a href="/in.pdf">in</a></div></div><a href="/out.pdf">out</a>'
    assert find_links(html) == ["/in.pdf"]


def test_listing_texts_lists_are_independent_and_collapsed():
    html = (
        '<article><div class="badge__label label--price"> $1,200 </div>'
        '<div class="info mileageDate"><span class="mileage">45,000\n  mi.</span></div></article>'
        '<article><div class="badge__label label--price">Call for Price</div>'
        '<div class="info"><span class="mileage">1 mi.</span></div></article>'
        '<article><div class="badge__label">Great deal</div>'
        '<div class="info mileageDate"><span class="date">x</span><span class="mileage">9,105 mi.</span></div></article>'
    )
    prices, mileages = find_listing_texts(html)
    assert prices == ["$1,200", "Call for Price"]
    assert mileages == ["45,000 mi.", "9,105 mi."]


def test_no_price_badge_empties_both_lists():
    html = '<div class="info mileageDate"><span class="mileage">45,000 mi.</span></div>'
    assert find_listing_texts(html) == ([], [])


def test_repeated_href_keeps_the_last_value():
    assert find_links('<div class="abstract"><a href="/a.pdf" href="/b.txt">x</a><a href="/c.txt" href="/d.pdf">y</a></div>') == ["/d.pdf"]


def test_a_batch_of_pages_is_not_held_as_python_objects():
    pages = pa.array(["x" * 100_000] * 300 + [None])
    tracemalloc.start()
    try:
        lengths = parse_pages(pages, lambda page: len(page or ""), pa.int64())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lengths.to_pylist() == [100_000] * 300 + [0]
    assert peak < 1_000_000
    assert parse_pages(pages.slice(0, 0), len, pa.int64()).to_pylist() == []
