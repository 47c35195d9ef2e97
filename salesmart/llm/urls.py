"""Allow and block rules for urls, found through an index of rare tokens.

A rule is indexed under the one of its literal tokens that is rarest among the urls. The tokens
of a url fetch the few rules indexed under them, and only those run their regular expression.
All of it is column expressions on the url, without joins or exchanges of rows.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read


@dataclass(frozen=True)
class Rule:
    """``||host/path`` covers a host with its subdomains and a start of the path; any other text
    is looked for anywhere in host and path. ``*`` stands for any characters and ``^`` for one
    that is no letter, digit, ``_``, ``-``, ``.`` or ``%``, or for the end."""

    pattern: str
    verdict: str

    @property
    def anchored(self) -> bool:
        return self.pattern.startswith("||")

    @property
    def text(self) -> str:
        return self.pattern.removeprefix("||")

    @property
    def regex(self) -> str:
        body = "".join({"*": ".*", "^": r"(?:[^\w\-.%]|$)"}.get(c, re.escape(c)) for c in self.text)
        return r"(?s)^(?:[^/]*\.)?" + body if self.anchored else "(?s)" + body

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that a matching url has as whole tokens."""
        start = "" if self.anchored else r"(?<=[^A-Za-z0-9*])"
        runs = re.finditer(start + r"[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.text)
        return [m[0] for m in runs if self.anchored or m.start()]


@dataclass(frozen=True)
class HostWords(Rule):
    """Whole words of a host's labels, one after another as in ``free-money``."""

    @property
    def regex(self) -> str:
        return r"(?<![\p{L}\p{N}])" + re.escape(self.pattern) + r"(?![\p{L}\p{N}])"

    @property
    def tokens(self) -> list[str]:
        return self.pattern.split("-")


SITE_RULES = [Rule("||net/", "block"), Rule("||example.net/en/", "allow"),
              Rule("||example.com/de/", "block"), Rule("||org/fr/", "allow")]
# words that hosts of unwanted kinds have in their names
UNWANTED = {
    "gambling": "casino casinos bet bets betting gamble gambling poker roulette blackjack baccarat jackpot jackpots slots "
                "sportsbook sportsbooks bookmaker bookmakers bookie bookies wager wagers",
    "ad tracking": "ads adserver adservers adservice adserving adclick adclicks adtrack adtracker adtracking adnetwork adnxs "
                   "ad-server ad-service ad-click ad-clicks ad-track ad-tracker ad-tracking ad-network click-track click-tracker "
                   "click-tracking clicktrack clicktracker clicktracking popunder popunders",
    "pills": "pills viagra cialis levitra sildenafil tadalafil kamagra tramadol xanax steroids cheap-meds cheap-drugs "
             "no-prescription diet-pill",
    "adult": "adult adults porn porno pornos xxx sex sexcam sexcams nude nudes hentai milf escorts camgirl camgirls webcam-girls erotic erotica",
    "link farms": "spam-farm link-farm linkfarm link-farms linkfarms buy-links buy-backlinks backlinks link-exchange linkexchange "
                  "free-money free-traffic seo-links",
}
SPAM_RULES = [HostWords(words, "block") for kind in UNWANTED.values() for words in kind.split()]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(target: Column) -> Column:
    return F.array_distinct(F.split(target, "[^A-Za-z0-9]+"))


def rule_index(rules: list[Rule], seen: dict[str, int]) -> list[list[tuple[str, str, str, str, int]]]:
    """Slots of ``(token, regex, text, verdict, length)``; a token's slot follows its checksum."""
    slots: list[list] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.pattern!r} has no whole literal token to index it by")
        rarest = min(rule.tokens, key=lambda t: (seen.get(t, 0), t))
        slots[zlib.crc32(rarest.encode()) % len(slots)].append((rarest, rule.regex, rule.text, rule.verdict, len(rule.text)))
    return slots


def matching_rule(target: Column, rules: list[Rule], seen: dict[str, int]) -> Column:
    """The longest rule that fits, as a struct ``(length, verdict, rule)``; null if none does.

    Of two rules of one length, ``block`` wins.
    """
    kind = "array<array<struct<token:string,regex:string,rule:string,verdict:string,length:int>>>"
    slots = rule_index(rules, seen)
    index = F.array(*(F.array(*(F.struct(*map(F.lit, entry)) for entry in slot)) if slot else F.array() for slot in slots)).cast(kind)
    fetched = F.flatten(F.transform(url_tokens(target), lambda t: F.filter(
        F.get(index, F.pmod(F.crc32(t.cast("binary")), F.lit(len(slots))).cast("int")), lambda r: r["token"] == t)))
    fitting = F.filter(fetched, lambda r: F.regexp(target, r["regex"]))
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["verdict"], r["rule"])))


def judge_urls(pages: DataFrame, site_rules: list[Rule] = SITE_RULES, spam_rules: list[Rule] = SPAM_RULES) -> DataFrame:
    """Add ``host``, ``path``, the site ``rule`` that decides (null if none) and a ``verdict``.

    A url without a fitting site rule is blocked if a spam rule fits its host, else allowed. Null and
    broken urls have an empty host and path and are allowed. Rows are judged each on its own,
    so repeated rows stay; an empty table stays empty; columns of these names are replaced.
    """
    host, path = split_url(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    target = F.concat("host", "path")
    wanted = sorted({t for r in [*site_rules, *spam_rules] for t in r.tokens})
    counts = (parts.select(F.explode(F.filter(url_tokens(target), lambda t: t.isin(wanted))).alias("token"))
              .groupBy("token").count())
    seen = {r["token"]: r["count"] for r in counts.collect()}
    site = matching_rule(target, site_rules, seen)
    spam = matching_rule(F.col("host"), spam_rules, seen)
    judged = parts.withColumn("_site", site)
    return (judged.withColumn("rule", F.col("_site")["rule"])
            .withColumn("verdict", F.coalesce(F.col("_site")["verdict"], spam["verdict"], F.lit("allow")))
            .drop("_site"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for the url of every page."""
    return judge_urls(read(spark, sf_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
