"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A rule is a host and the start of a path. The keys of a URL are its host and
the domains above it, each with the starts of its path; a rule fits if it is
one of those keys. Whether a key is a rule is answered by a cascade: level 1
holds the rules, level 2 the keys of the corpus that level 1 takes for rules
by mistake, level 3 the rules that level 2 takes for mistakes, and so on until
a level makes none. For every key of the URLs the cascade was built over the
answer is exact, and judging a URL is a plain expression without a join.

The first level is sized by the number of keys in the corpus, so that about
as many keys pass it by mistake as there are rules. All levels together thus
stay in proportion to the rule list, not to the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bloom import Level, bloom_level, contains
from ledgerlake.llm.staging import staged


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))


def candidate_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Keys of a URL that could be rules, longest first.

    Only as many host labels and path characters are taken as some rule has.
    """
    labels = F.size(F.split(host, r"\."))
    keys = []
    for depth, length in sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}):
        fits = (labels >= depth) & (F.length(path) >= length) & (host != "")
        keys.append(F.when(fits, F.concat(F.substring_index(host, ".", -depth), F.substring(path, 1, length))))
    found = F.array_distinct(F.filter(F.array(*keys), lambda key: key.isNotNull()))
    return F.array_sort(found, lambda a, b: F.length(b) - F.length(a))


def member(key: Column, levels: Sequence[Level]) -> Column:
    """Exact membership of a corpus key in the list that the cascade encodes."""
    answer = F.lit(False)
    for level in reversed(levels):
        answer = contains(key, level) & ~answer
    return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that answer exactly for every ``key`` of ``universe`` and of ``listed``.

    ``listed`` has distinct keys and fits the driver's memory as bits;
    ``universe`` may be of any size and repeat keys.
    """
    count = listed.count()
    if not count:
        return []
    others = universe.join(F.broadcast(listed) if count <= 100_000 else listed, "key", "left_anti")
    total = max(1, others.agg(F.approx_count_distinct("key")).first()[0])
    bits_per_key = max(2.0, 1.44 * math.log2(max(2.0, total / count)))
    levels: list[Level] = []
    inside, outside = listed, others
    while count:
        levels.append(bloom_level(inside, "key", count, bits_per_key, len(levels)))
        passed = staged(outside.filter(contains(F.col("key"), levels[-1])).distinct(), "url-keys")
        inside, outside = passed, inside
        count, bits_per_key = passed.count(), 2.0
    return levels


def judge_urls(spark: SparkSession, urls: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url`` column.

    The longest rule that fits decides; without one, ``rule`` is null and the
    verdict is ``otherwise``. A null or malformed URL has an empty host and
    path and fits no rule. Other columns pass through, except former columns
    of the four names. A key listed twice with different verdicts is an error.
    """
    verdicts: dict[str, str] = {}
    for rule in rules:
        if verdicts.setdefault(rule.host + rule.path, rule.verdict) != rule.verdict:
            raise ValueError(f"two verdicts for {rule.host}{rule.path}")
    rows = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    keys = candidate_keys(F.col("host"), F.col("path"), rules) if rules else F.array().cast("array<string>")
    universe = rows.select(F.explode(keys).alias("key"))
    cascades = {}
    for verdict in sorted(set(verdicts.values())):
        listed = spark.createDataFrame([(key,) for key, v in verdicts.items() if v == verdict], "key string")
        cascades[verdict] = build_cascade(listed, universe)

    def decided(key: Column) -> Column:
        return F.coalesce(*[F.when(member(key, levels), F.lit(verdict)) for verdict, levels in cascades.items()], F.lit(None).cast("string"))

    hits = F.filter(F.transform(keys, lambda key: F.struct(key.alias("rule"), decided(key).alias("verdict"))), lambda hit: hit["verdict"].isNotNull())
    return (
        rows.withColumn("_hit", F.get(hits, 0))
        .withColumns({"rule": F.col("_hit.rule"), "verdict": F.coalesce(F.col("_hit.verdict"), F.lit(otherwise))})
        .drop("_hit")
    )
