import random
import re
from collections import Counter
from functools import reduce
from itertools import chain, combinations, product

import pytest

from gavel.llm.url_filter import judge_urls, mine_rules
from gavel.llm.wrappers import align, article_text, extract_articles, fixed_slots, page_wrapper, text_slots

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li><li>News</li></ul></nav><div class="cookie-notice">We use cookies</div><!-- x -->
<div class="ad">Buy {n}</div><article><h1>Title {n}</h1><p>One &amp; <b>t</b>wo<br>three\n  four<p>Last &eacute;{more}
<section id="comments"><p>Nice {n}</p></section></article><aside>Side</aside><form>Mail</form><footer>End</footer></body></html>"""


def test_articles(spark):
    rows = [(n, f"http://a.example/{n}", PAGE.format(n=n, more="<ul><li>x</li></ul>" * (n % 2)), "t") for n in range(6)]
    plain = "<body><div>Same head</div><div class=text><p>Story {n}</div><div class=menu>M</div></body>"
    rows += [(10 + n, "https://b.example/x", plain.format(n=n), "t") for n in range(3)]
    rows += [(20, None, None, None), (21, "http://c.example", "", ""), (21, "http://c.example", "bare < text", ""), (None, "http://a.example/", PAGE.format(n=1, more=""), "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").repartition(3)
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in extract_articles(pages).collect()}
    for n in range(6):
        text = f"Title {n} One & two three four Last é" + " x" * (n % 2)
        assert got[n, f"http://a.example/{n}"] == (text, len(text))
    assert [got[10 + n, "https://b.example/x"][0] for n in range(3)] == ["Story 0", "Story 1", "Story 2"]
    assert got[20, None] == ("", 0) and len(got) == 12
    assert extract_articles(pages.limit(0)).count() == 0


def test_pages_of_one_host_keep_their_text_whatever_their_layout(spark):
    article = "<body><div class=head>Our site</div><main class=box>Join us</main><article><p>Story {n}<p>by us</article></body>"
    plain = "<body><div class=head>Our site</div><main class=box>Join us</main><div class=text><p>Report {n}</div></body>"
    teaser = "<body><div class=head>Our site</div><div class=long>A long report with number {n}</div><article>See {n}</article></body>"
    rows = [(n, "http://a.example/x", (article, plain)[n % 2].format(n=n)) for n in range(8)]
    rows += [(8, "http://a.example/y", "<body><div class=head>Our site</div><table><tr><td>Only here</table></body>")]
    rows += [(10 + n, "http://b.example/x", teaser.format(n=n)) for n in range(3)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in extract_articles(pages).collect()}
    assert [got[n] for n in range(8)] == [f"Report {n}" if n % 2 else f"Story {n} by us" for n in range(8)]
    assert got[8] == "Only here"
    assert [got[10 + n] for n in range(3)] == [f"A long report with number {n} See {n}" for n in range(3)]


def test_alignment_makes_optional_repeated_and_open_slots():
    one = page_wrapper("<body><div class=a>x</div><div class=b>p<p>q</div></body>")
    two = page_wrapper("<body><div class=a>y</div><div class=c>new</div><div class=b>p</div></body>")
    merged = align(one, two)
    assert [[list(slots), *flags] for slots, *flags in merged] == [[["body/div.a"], False, False], [["body/div.c"], False, True], [["body/div.b"], True, False]]
    assert merged[0][0]["body/div.a"][0] is None and align(merged, merged) == merged
    assert fixed_slots(merged) == set()


def expression(wrapper):
    """The regular expression over slot names that a wrapper stands for."""
    items = ("(?:" + "|".join(re.escape(slot + ";") for slot in slots) + ")" + ("*" if more and optional else "+" if more else "?" * optional) for slots, more, optional in wrapper)
    return "".join(items)


@pytest.mark.parametrize("seed", range(30))
def test_a_wrapper_fits_all_its_pages_and_knows_their_fixed_text(seed):
    rng = random.Random(seed)
    kinds = "abcdefgh"[: rng.randint(2, 8)]
    block = lambda: "<div class={0}>{0}{1}</div>".format(rng.choice(kinds), rng.choice(["", "", "", rng.randrange(3)]))
    pages = ["<body>" + "".join(block() for _ in range(rng.randrange(7))) + "</body>" for _ in range(rng.randint(2, 9))]
    wrapper = reduce(align, map(page_wrapper, pages))
    names = [slot for slots, _, _ in wrapper for slot in slots]
    assert len(names) == len(set(names))
    for page in pages:
        assert re.fullmatch(expression(wrapper), "".join(slot + ";" for slot, _ in text_slots(page)))
    fixed = set()
    for name in names:
        having = {page: tuple(dict.fromkeys(text for slot, text in text_slots(page) if slot == name)) for page in pages}
        having = {page: texts for page, texts in having.items() if texts}
        if len(having) > 1 and len(set(having.values())) == 1:
            fixed.add(name)
    assert fixed_slots(wrapper) == fixed


def test_wrappers_of_mixed_layouts_stay_small():
    rng = random.Random(1)
    page = lambda: "<body>" + "".join(f"<div class={rng.choice('abcdefghijklmnopqrstuvwxyz')}>{rng.random()}</div>" for _ in range(40)) + "</body>"
    wrapper = reduce(align, (page_wrapper(page()) for _ in range(10_000)))
    assert sum(len(slots) for slots, _, _ in wrapper) == 26


@pytest.mark.parametrize("name", ["social-policy", "market-share", "ad-hoc", "notice-of-sale", "header-text", "related-work", "header", "share-quote"])
def test_names_that_only_contain_a_listed_word_keep_their_text(name):
    page = f"<body><article><p>First</p><div class='{name}'>Second</div><blockquote class='big {name}'>Third</blockquote></article></body>"
    assert article_text(page, frozenset()) == "First Second Third"


@pytest.mark.parametrize("name", ["comments", "comment-list", "site-nav", "share", "ad", "ad-slot-3", "cookie_notice", "related links"])
def test_containers_named_as_something_else_go(name):
    assert article_text(f"<body><article><p>First</p><div class='{name}'>Second</div></article></body>", frozenset()) == "First"
    assert article_text(f"<body><div id='{name}'>Second</div><article></article></body>", frozenset()) == ""


def test_an_article_inside_a_container_with_a_misleading_name_stays():
    assert article_text("<body><div class=sidebar><nav>Menu</nav>Left<article><p>Text</article></div></body>", frozenset()) == "Text"
    assert article_text("<body><main>Text<div class=comments><article>Reply</article></div></main></body>", frozenset()) == "Text"


def test_url_verdicts(spark):
    curated = {
        "http://x.com/a": ("com/", "allow"), "HTTPS://WWW.Example.COM/en/7?q": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/7": ("example.com/en/", "block"), "http://example.com": (None, "allow"), "ftp://a.net/fr/": ("net/fr/", "block"),
        "http://notcom/": (None, "allow"), None: (None, "allow"), "no scheme.com/": (None, "allow"), "": (None, "allow"),
    }
    # Made-up addresses: whatever `casino` appears in is blocked by a curated rule; an unlisted host repeats the word.
    rows = [(i, f"http://h{i % 5}.net/es/casino/{i}") for i in range(60)] + [(i, f"http://h{i % 5}.com/news/{i}") for i in range(60, 120)]
    rows += [(200, "http://other.org/casino/1"), (201, "http://other.org/news/2"), (202, "http://other.org/2")]
    rows += [(300 + i, url) for i, url in enumerate(curated)] + [(None, "http://x.com/a")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id int, url string, rule string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(got[300 + i].rule, got[300 + i].verdict) for i in range(len(curated))] == list(curated.values())
    assert [got[i].verdict for i in (200, 201, 202)] == ["block", "allow", "allow"]
    assert (got[301].host, got[301].path) == ("www.example.com", "/en/7") and len(got) == len(rows)
    assert judge_urls(pages.limit(0)).count() == 0


def subsets(items):
    return chain.from_iterable(combinations(items, k) for k in range(1, len(items) + 1))


def test_mined_rules_equal_all_combinations(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(60):
        tokens = {token for token in "abcd" if rng.random() < 0.5}
        tokens |= {"a2", "a3"} if "a" in tokens else set()  # always with `a`
        rows.append((sorted(tokens | {"all", "every"}), "block" if "b" in tokens and rng.random() < 0.9 else "allow"))
    rows += [([], "allow"), (["once"], "block")]
    support, confidence = 0.05, 0.7
    seen, with_verdict = Counter(), Counter()
    for tokens, verdict in rows:
        for part in subsets(tokens):
            seen[part] += 1
            with_verdict[part, verdict] += 1
    expected = {
        (frozenset(part), verdict): (round(n / seen[part], 9), round(n / len(rows), 9))
        for (part, verdict), n in with_verdict.items() if n >= support * len(rows) and n / seen[part] >= confidence
    }
    got = {}
    for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), support, confidence).collect():
        for choice in product(*(list(subsets(group)) for group in r.tokens)):
            got[frozenset(chain.from_iterable(choice)), r.verdict] = (round(r.confidence, 9), round(r.support, 9))
    assert got == expected


def test_urls_with_many_constant_parameters(spark):
    extra = "&".join(f"p{k}=1" for k in range(30))
    rows = [(i, f"http://h.{'net/es/casino' if i % 2 else 'com/news'}/{i}?{extra}") for i in range(320)]
    rows += [(1000, "http://other.org/casino/1?p3=1"), (1001, f"http://other.org/news/1?{extra}")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert (got[1000], got[1001]) == ("block", "allow") and len(got) == len(rows)
