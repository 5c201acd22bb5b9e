"""Allow and block rules for URLs: a rule names a host, with all its subdomains, and a path
prefix; of the rules that fit a URL the longest decides."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import written

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``host`` without a leading dot, ``path`` empty or from its first slash on."""

    verdict: str
    host: str
    path: str = "/"


class Trie:
    """Rules by reversed host labels, then by path segments.

    A host's node holds the root of its paths. A path's node holds the next whole segments and, as
    ``ends``, the beginnings of a last segment at which a rule ends."""

    def __init__(self, rules: Iterable[Rule]):
        self.hosts: dict = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("", {"ends": {}, "next": {}})
            *whole, end = rule.path.split("/")
            for segment in whole:
                node = node["next"].setdefault(segment, {"ends": {}, "next": {}})
            rank = (len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK)
            node["ends"][end] = max(node["ends"].get(end, ((),)), (rank, rule.verdict, rule.host.lower() + rule.path))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The verdict and text of the longest rule that fits, or nothing twice."""
        best: tuple = ((), None, None)
        segments = path.split("/")
        node = self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                break
            paths = node.get("")
            for segment in segments:
                if paths is None:
                    break
                fitting = (hit for end, hit in paths["ends"].items() if segment.startswith(end))
                best = max(best, max(fitting, default=best))
                paths = paths["next"].get(segment)
        return best[1:]


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, LETTERS, LETTERS.lower())


def path_of(url: str) -> Column:
    """The path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _by_trie(parts: DataFrame, rules: list[Rule]) -> DataFrame:
    trie = parts.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.pandas_udf("verdict string, rule string")
    def find(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.find(*x) for x in zip(host, path)], columns=["verdict", "rule"])

    return parts.withColumn("found", find("host", "path"))


def _by_join(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """The same answer for rule lists of any size: every suffix of a host and every prefix of a path
    that is as long as some rule's are looked up by a join."""
    rules = rules.select("verdict", F.translate("host", LETTERS, LETTERS.lower()).alias("rule_host"), F.col("path").alias("rule_path"))
    lengths = [row.length for row in rules.select(F.length("rule_path").alias("length")).distinct().collect()]
    asked = parts.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = asked.withColumn("rule_host", F.explode(suffixes))
    asked = asked.withColumn("length", F.explode(F.lit(lengths))).where(F.col("length") <= F.length("path"))
    asked = asked.withColumn("rule_path", F.substring(F.col("path"), F.lit(1), F.col("length")))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = asked.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max(rank).alias("found"))
    return parts.join(written(best, "verdicts"), ["host", "path"], "left")


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule] | DataFrame, default: str = ALLOW, trie_rules: int = 200_000
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the ``url`` column's rows, replacing
    columns of those names.

    ``rules`` are ``Rule`` tuples or a table of them (``verdict``, ``host``, ``path``). Longest is
    the rule with the most characters of host and path, then of host; between an allow and a block
    entry for the same place, block wins. Where none fits, ``rule`` is null and ``default`` holds,
    as for a null url or one without ``://``, whose host and path are empty. Up to ``trie_rules``
    rules go to every executor as a trie; longer lists are joined."""
    parts = pages.drop("host", "path", "rule", "verdict", "found").withColumns({"host": host_of("url"), "path": path_of("url")})
    if isinstance(rules, DataFrame):
        few = [Rule(*r) for r in rules.select("verdict", "host", "path").limit(trie_rules + 1).collect()]
        found = _by_trie(parts, few) if len(few) <= trie_rules else _by_join(parts, rules)
    else:
        found = _by_trie(parts, list(rules))
    return found.withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}).drop("found")
