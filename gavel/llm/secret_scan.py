"""Finds credentials in texts by their form, and random-looking strings by their entropy.

Three forms are searched by pattern: assignments to names such as `password`,
access keys and long runs of hexadecimal digits. Other keys only show by being
random. For each class of characters, strings of that class are candidates; a
window slides over each and keeps the count of every character, updated by the
one that enters and the one that leaves. Where the Shannon entropy of the counts
reaches what random characters of the class have, the string is reported, unless
it is of an allowed kind such as a path, a number or a UUID.

Everything is a column expression over the text, so no row leaves its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, and the least length of the pattern's first group where it has one.
FORMS = [("assign", _ASSIGNED, 6), ("access", "AKIA[A-Z0-9]{16,}", 0), ("hex", "[0-9a-f]{24,}", 0)]

WINDOW = 20
# Kind, pattern of one character, the characters that are counted, and the least entropy of a window in
# bits a character. Random windows of these classes have 3.4 and 4.0 bits; words joined together have 3.5.
CLASSES = [
    ("random_hex", "[0-9A-Fa-f]", "0123456789abcdef", 3.0),
    ("random_base64", "[A-Za-z0-9+/_-]", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-", 3.8),
]
# Harmless strings: no digit, no letter, words and numbers (`2nd`, `python3`) joined by signs, UUIDs, alphabets
# and placeholders.
ALLOWED = [
    "^[^0-9]+$",
    "^[^A-Za-z]+$",
    "^[+/_-]*([A-Za-z]+[0-9]*|[0-9]+[A-Za-z]*)([+/_-]+([A-Za-z]+[0-9]*|[0-9]+[A-Za-z]*))*+[+/_-]*$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "(?i:abcdefgh|01234567|example|placeholder|xxxx)",
]

_RUN = 256
# n times the binary logarithm of n in millionths, as integers so that updates never drift.
_WEIGHTS = [round(n * math.log2(n) * 1e6) if n else 0 for n in range(WINDOW + 1)]
_SPANS = "array<struct<start: bigint, kind_no: int, end: bigint, kind: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(values: Column) -> Column:
    """Sum of each element and all before it. Works in runs, so the time grows little faster than the array."""
    none = F.array().cast("array<bigint>")

    def last(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))

    def add_run(totals: Column, start: Column) -> Column:
        own = F.aggregate(F.slice(values, start, F.lit(_RUN)), none, lambda run, x: F.array_append(run, last(run) + x))
        return F.concat(totals, F.transform(own, lambda x: x + last(totals)))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_RUN)), none, add_run)


def matches(text: Column, pattern: str) -> Column:
    """(start, end, found) of all matches of a pattern, leftmost first and without overlap, in code points."""
    nothing = F.array().cast("array<struct<start: bigint, end: bigint, found: string>>")

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
        placed = _let(steps, lambda s: F.zip_with(found, running_totals(s), lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"))))
        return F.when(F.size(found) == 0, nothing).otherwise(placed)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def random_stretch(string: Column, characters: str, bits: float) -> Column:
    """(first, last): ends of the first and last window of a string that reach the entropy; 0 if none does."""
    weights = F.array(*map(F.lit, _WEIGHTS))
    most = round((math.log2(WINDOW) - bits) * WINDOW * 1e6)

    def weight(count: Column) -> Column:
        return F.element_at(weights, count + 1)

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            enters = F.element_at(codes, at)
            leaves = F.when(at > WINDOW, F.element_at(codes, at - WINDOW)).otherwise(0)
            more, fewer = F.element_at(state["counts"], enters), F.element_at(state["counts"], leaves)
            gained = weight(more + 1) - weight(more)
            lost = F.when(leaves > 0, weight(fewer) - weight(fewer - 1)).otherwise(0)
            total = F.when(enters == leaves, state["total"]).otherwise(state["total"] + gained - lost)
            counts = F.transform(state["counts"], lambda n, i: n + F.when(i + 1 == enters, 1).otherwise(0) - F.when(i + 1 == leaves, 1).otherwise(0))
            dense = (at >= WINDOW) & (total <= most)
            return F.struct(
                counts.alias("counts"),
                total.alias("total"),
                F.when(dense & (state["first"] == 0), at).otherwise(state["first"]).alias("first"),
                F.when(dense, at).otherwise(state["last"]).alias("last"),
            )

        empty = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0).alias("total"), F.lit(0).alias("first"), F.lit(0).alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), empty, step, lambda state: F.struct(state["first"], state["last"]))

    letters = F.filter(F.split(string, ""), lambda letter: letter != "")
    return _let(F.transform(letters, lambda letter: F.instr(F.lit(characters), letter)), slide)


def _span(kind_no: int, kind: str, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))


def _by_form(text: Column, kind_no: int, kind: str, pattern: str, least: int) -> Column:
    hits = matches(text, pattern)
    if least:
        hits = F.filter(hits, lambda hit: F.length(F.regexp_extract(hit["found"], pattern, 1)) >= least)
    return F.transform(hits, lambda hit: _span(kind_no, kind, hit["start"], hit["end"]))


def _by_entropy(text: Column, kind_no: int, kind: str, character: str, characters: str, bits: float) -> Column:
    def judge(hit: Column) -> Column:
        string = F.lower(hit["found"]) if characters == characters.lower() else hit["found"]
        span = lambda ends: _span(kind_no, kind, hit["start"] + ends["first"] - WINDOW, hit["start"] + ends["last"])
        return _let(random_stretch(string, characters, bits), lambda ends: F.when(ends["first"] > 0, span(ends)))

    candidates = F.filter(matches(text, f"{character}{{{WINDOW},}}+"), lambda hit: ~hit["found"].rlike("|".join(ALLOWED)))
    return F.filter(F.transform(candidates, judge), lambda span: span.isNotNull())


def secret_spans(text: Column) -> Column:
    """(start, kind_no, end, kind) of all findings by start, then kind; in code points, `end` exclusive.

    Findings of different kinds may overlap. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = [_by_form(text, number, *form) for number, form in enumerate(FORMS)]
    found += [_by_entropy(text, number, *kind) for number, kind in enumerate(CLASSES, len(FORMS))]
    return F.array_sort(F.concat(*[spans.cast(_SPANS) for spans in found]))


def scan_texts(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """`docs` with the findings in its text column, as (start, kind_no, end, kind)."""
    return docs.withColumn(spans, secret_spans(F.col(text)))


def listed(spans: Column) -> Column:
    """Findings as text: `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings in every document of `folder`: counts by form, a digest of those found by form, and all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_texts(docs, spans="secrets").drop("text")
    by_form = F.filter("secrets", lambda s: s["kind_no"] < len(FORMS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, _, _ in FORMS], F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
