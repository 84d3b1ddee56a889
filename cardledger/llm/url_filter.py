"""Blocking and allowing web pages by their URL.

Explicit rules decide first. For other pages, the names in the host are cut into words by
the most likely split under a unigram model (`freebets` reads `free bets`), and a multinomial naive
Bayes classifier scores the words of host and path. Both models are counted over all pages: words from
URLs and page titles, and classes from the URLs that hold a term known to mark unwanted sites.

All counts are tables, so vocabularies may grow with the crawl. Each distinct name is split once, by the
counts of the words that it can hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from cardledger.llm.working import stored


class Rule(NamedTuple):
    """Applies to `host` and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


#: Terms in a URL that mark sites nobody trains on: gambling, pharmacy spam, adult content, link farms.
UNWANTED_TERMS = ("adult", "bets", "betting", "casino", "cialis", "escort", "jackpot", "lottery", "payday", "pills", "poker",
                  "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "xxx")
#: Letters of the longest word looked for inside a name. A whole name may be a word of any length.
MAX_INNER_WORD = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without `://`."""
    text = F.coalesce(F.col(url), F.lit(""))
    return (F.translate(F.regexp_extract(text, "://([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(text, "://[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def splitter(counts: dict[str, int], total: int | None = None) -> Callable[[str], tuple[str, ...]]:
    """A function that splits a name into its most likely words. Unknown pieces cost more the longer they are.

    `total` is the number of words behind the counts, if `counts` holds only some of them.
    """
    total = (sum(counts.values()) if total is None else total) + 1
    cost = {w: -math.log(n / total) for w, n in counts.items()}
    unknown = math.log(total)

    def split(name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + cost.get(name[start:end], unknown + 2.3 * (end - start)), start)
                            for start in range(max(0, end - MAX_INNER_WORD), end)))
        if name in cost and cost[name] <= best[-1][0]:
            return (name,)
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return tuple(reversed(words))

    return split


@pandas_udf(ArrayType(StringType()))
def _possible_words(names: pd.Series) -> pd.Series:
    return names.map(lambda name: list({name} | {name[start:end] for start in range(len(name))
                                                 for end in range(start + 1, min(len(name), start + MAX_INNER_WORD) + 1)}))


def _split_names(total: int):
    @pandas_udf(ArrayType(StringType()))
    def split(names: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([splitter(dict(zip(w, n)), total)(name) for name, w, n in zip(names, words, counts)], dtype="object")
    return split


def _names(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))


def _count_words(rows: DataFrame, pages: DataFrame, known: Sequence[str]) -> DataFrame:
    """word, n and whether it is a name in a URL, for all words of URLs and titles. `known` words count once at least."""
    words = rows.select(F.explode("names").alias("word"), F.lit(1).alias("n"), F.lit(True).alias("in_url"))
    if "html" in pages.columns:
        title = F.regexp_extract(F.coalesce("html", F.lit("")), "(?is)<title[^>]*>(.*?)</title>", 1)
        words = words.union(pages.select(F.explode(_names(title)), F.lit(1), F.lit(False)))
    if known:
        words = words.union(pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, known))), F.lit(0), F.lit(False)))
    return words.groupBy("word").agg(F.greatest(F.sum("n"), F.lit(1)).alias("n"), F.max("in_url").alias("in_url"))


def _tokens_of_names(words: DataFrame) -> DataFrame:
    """name and tokens, the words that it is made of, for every distinct name in a URL."""
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    possible = words.where("in_url").select(F.col("word").alias("name"), F.explode(_possible_words("word")).alias("word"))
    found = (possible.join(words.select("word", "n"), "word").groupBy("name")
             .agg(F.collect_list(F.struct("word", "n")).alias("found")))
    return found.select("name", _split_names(total)("name", "found.word", "found.n").alias("tokens"))


def _token_weights(page_tokens: DataFrame) -> DataFrame:
    """token and weight: its log odds of standing in an unwanted URL, in billionths, so that sums don't depend on their order."""
    counts = stored(page_tokens.select(F.explode("tokens").alias("token"), F.col("bad").cast("long").alias("bad"))
                    .groupBy("token").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")), "url-token-counts")
    distinct, n_all, n_bad = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 1) / F.lit(n_bad + distinct)) - F.log((F.col("n") - F.col("bad") + 1) / F.lit(n_all - n_bad + distinct))
    return counts.select("token", F.round(odds * 1e9).cast("long").alias("weight"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), unwanted: Sequence[str] = UNWANTED_TERMS) -> DataFrame:
    """page_id, host, path, rule and verdict (`allow` or `block`) for every row of `pages`.

    `pages` needs `page_id` and `url`; page titles in `html` add words if there are any. `rule` is
    the longest rule that fits, such as `example.com/de/`, or NULL where the classifier decides.
    URLs without a host have no words and get the verdict of the more frequent class. Repeated rows
    count, and are judged, once each.
    """
    host, path = url_parts()
    rows = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
                  .withColumn("names", _names(F.concat_ws(" ", "host", "path"))), "url-names")
    tokens = _tokens_of_names(stored(_count_words(rows, pages, unwanted), "url-words"))
    bad = F.arrays_overlap("tokens", F.array(*map(F.lit, unwanted))) if unwanted else F.lit(False)
    page_tokens = stored(rows.select("row", F.explode("names").alias("name")).join(stored(tokens.withColumn("bad", bad), "url-splits"), "name")
                         .groupBy("row").agg(F.flatten(F.collect_list("tokens")).alias("tokens"), F.max("bad").alias("bad")), "url-tokens")
    evidence = (page_tokens.select("row", F.explode("tokens").alias("token")).join(_token_weights(page_tokens), "token")
                .groupBy("row").agg(F.sum("weight").alias("evidence")))
    pages_bad, pages_all = page_tokens.where("bad").count(), rows.count()
    prior = round(1e9 * math.log((pages_bad + 1) / (pages_all - pages_bad + 1)))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(evidence, "row", "left").withColumn("match", rule).select("page_id", "host", "path", "match.rule", F.coalesce(
        "match.verdict", F.when(F.coalesce("evidence", F.lit(0)) + F.lit(prior) > 0, "block").otherwise("allow")).alias("verdict"))
