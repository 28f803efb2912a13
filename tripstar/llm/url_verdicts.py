"""Allow or block urls by host and path rules and by an exact list of hosts."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.bloom import MAX_KEYS, bloom_test
from tripstar.llm.common import saved

# (rule, verdict); a rule is a host, which stands for its subdomains too, and the beginning of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Words in the names of hosts that sell or advertise what a corpus should not hold.
UNWANTED_WORDS = ("spam", "pills", "casino", "bets", "adult", "ads")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def listed_test(universe: DataFrame) -> Callable[[Column], Column] | None:
    """A test for membership in a list, exact for every key of the universe.

    ``universe`` has one row for each different ``key`` and a boolean ``listed``.
    The first Bloom filter holds the listed keys; the second holds the other keys
    that pass the first by mistake; the third the listed keys that pass the
    second; and so on until no key passes by mistake. A key's first filter that
    turns it away tells on which side it is. Returns a function from a key column
    to a boolean column, or None if the list is longer than a filter may be.
    """
    universe = saved(universe.select("key", "listed"), "url-universe")
    levels: list[Callable[[Column], Column]] = []
    inside, outside = universe.where("listed"), universe.where("not listed")
    while n := inside.count():
        if n > MAX_KEYS:
            return None
        levels.append(bloom_test(inside, n, seed=len(levels)))
        mistaken = outside.where(levels[-1](F.col("key")))
        inside, outside = saved(mistaken, "url-mistaken"), inside

    def test(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(range(len(levels))):
            answer = F.when(levels[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return test


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Judge every url: by the longest rule that fits, else by whether its host is on the list of unwanted hosts.

    The list holds the hosts of the pages whose names contain one of ``words`` as
    a part between dots, hyphens or ends. Returns ``page_id, host, path, rule,
    verdict`` for each row, repeated rows included. A url that is null or has no
    ``://`` has an empty host and path and is allowed. Other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = urls.select(F.col("host").alias("key")).distinct()
    listed = hosts.withColumn("listed", F.col("key").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))
    test = listed_test(listed)
    if test is None:
        long_list = saved(listed.where("listed").withColumnRenamed("key", "host"), "url-list")
        judged = urls.join(long_list, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        judged = urls.withColumn("listed", test(F.col("host")))
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, said in rules:
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
