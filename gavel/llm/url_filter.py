"""URL filtering by curated host rules and by association rules mined from what those decide.

URLs that a curated rule decides are the labelled examples. FP-growth finds the
combinations of URL tokens that go with a verdict; rules with enough support
and confidence judge all other URLs. Tokens that always occur together, such as
the constant parameters of a long address, are mined as one: they would double
the combinations with each token without telling more. URLs are matched through an inverted index
over the tokens of the rules, once for each distinct combination of such tokens.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, stored

# (verdict, host and path); a rule covers the host, its subdomains and longer paths.
CURATED = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without `://` or for a null URL."""
    rest = F.coalesce(F.expr(f"CASE WHEN instr({url}, '://') > 0 THEN substring({url}, instr({url}, '://') + 3) END"), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def curated_rule(rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits `host` and `path`; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens() -> Column:
    """Distinct parts of a URL: host labels, path segments and what follows the path."""
    extra = F.regexp_extract(F.coalesce("url", F.lit("")), "[?#](.*)$", 1)
    parts = F.concat(
        F.transform(F.split("host", "[.]"), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(F.split(extra, "[&#]"), lambda x: F.concat(F.lit("extra:"), x)),
    )
    return F.array_distinct(F.filter(parts, lambda x: ~x.endswith(":")))


def joint_tokens(labelled: DataFrame, least: int) -> DataFrame:
    """(token, together) for tokens of at least `least` rows: `together` lists all tokens of exactly the same rows, `token` is the first.

    Rows are told apart by two hashes of their tokens, summed for each token.
    """
    hashes = [F.xxhash64(F.lit(seed), "tokens").cast("decimal(20,0)").alias(f"hash_{seed}") for seed in (1, 2)]
    rows = labelled.select(F.explode("tokens").alias("token"), *hashes)
    tokens = rows.groupBy("token").agg(F.count("*").alias("n"), F.sum("hash_1").alias("sum_1"), F.sum("hash_2").alias("sum_2")).filter(F.col("n") >= least)
    together = F.array_sort(F.collect_list("token"))
    return tokens.groupBy("n", "sum_1", "sum_2").agg(together.alias("together")).select(F.element_at("together", 1).alias("token"), "together")


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, verdict, confidence, support) from labelled(tokens, verdict).

    `tokens` is an array of arrays. A URL fits if it has a token of each inner
    array: those always occur together in the labelled URLs, so each of them
    alone makes a rule of the same confidence and support.
    """
    joint = stored(joint_tokens(labelled, math.ceil(support * labelled.count())), "url-tokens")
    # A frequent token occurs in at least `support` of the URLs, which bounds how many there are.
    first = [row.token for row in joint.select("token").collect()]
    kept = F.array_intersect("tokens", F.array(*map(F.lit, first)).cast("array<string>"))
    baskets = labelled.select(F.array_append(kept, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = rules.filter(F.element_at("consequent", 1).startswith("verdict:"))
    verdict = F.substring_index(F.element_at("consequent", 1), ":", -1)
    rule_id = F.xxhash64(F.array_sort("antecedent"), verdict)
    parts = rules.select(rule_id.alias("rule_id"), verdict.alias("verdict"), "confidence", "support", F.explode("antecedent").alias("token")).join(joint, "token")
    return parts.groupBy("rule_id", "verdict", "confidence", "support").agg(F.array_sort(F.collect_list("together")).alias("tokens"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = CURATED, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    Of the mined rules that fit, the most confident decides, then the best
    supported, then the longest. URLs that none fits, such as null ones, are
    allowed, as is everything undecided when no URL is labelled.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("curated", curated_rule(rules)).withColumn("tokens", url_tokens())
    labelled = urls.filter("curated is not null").select("tokens", "curated.verdict")
    decided = urls.select("page_id", "host", "path", "curated.rule", F.coalesce("curated.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
    if labelled.isEmpty():
        return decided
    mined = stored(mine_rules(labelled, support, confidence), "url-rules")
    frequent = [row.token for row in mined.select(F.explode(F.flatten("tokens")).alias("token")).distinct().collect()]
    known = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, frequent)) if frequent else F.array().cast("array<string>")))
    urls = urls.withColumn("known", F.array_join(known, "\n"))
    kinds = urls.filter("curated is null").select("known").distinct()
    rule = ["rule_id", "needed", "verdict", "confidence", "support"]
    index = mined.withColumn("needed", F.size("tokens")).select(*rule, F.posexplode("tokens").alias("part", "together"))
    index = index.select(*rule, "part", F.explode("together").alias("token"))
    hits = kinds.select("known", F.explode(F.split("known", "\n")).alias("token")).join(index, "token")
    fitting = hits.groupBy("known", *rule).agg(F.size(F.collect_set("part")).alias("found"), F.count("*").alias("length")).filter("found = needed")
    best = fitting.groupBy("known").agg(F.max_by("verdict", F.struct("confidence", "support", "length", "verdict")).alias("mined"))
    judged = urls.join(stored(best, "url-verdicts"), "known", "left")
    return judged.select("page_id", "host", "path", "curated.rule", F.coalesce("curated.verdict", "mined", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of `folder` by its URL."""
    return judge_urls(read_table(spark, folder, "pages"))
