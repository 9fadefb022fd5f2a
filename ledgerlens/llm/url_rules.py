"""Judging URLs by pattern rules that are indexed by their rarest literal token.

A rule is a pattern over host and path in the style of blocking lists:

* ``||`` at the start stands for the beginning of a host or of one of its
  parent domains;
* ``*`` stands for any characters, ``^`` for one that is no letter or digit,
  or for the end;
* everything else stands for itself.

A rule applies to a URL only if all its literal tokens occur there, so it is
filed under the one that occurs in the fewest URLs. A URL's own tokens then
fetch the few rules whose regular expressions need to run. A rule that has no
whole token, such as ``*casino*``, is filed under a piece of up to four
characters instead, and the pieces of a URL's tokens fetch it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")
#: Characters of the pieces that rules without a whole token are filed under.
PIECE = 4


def _pieces(token: str, size: int) -> set[str]:
    return {token[i:i + size] for i in range(len(token) - size + 1)} if size else set()


@dataclass(frozen=True)
class UrlRule:
    """What to say about a URL that ``pattern`` matches; ``name`` is reported if given."""

    pattern: str
    verdict: str
    name: str | None = None

    def regex(self) -> re.Pattern[str]:
        """Matched from the start of host + path."""
        anchored = self.pattern.startswith("||")
        parts = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|$)"}
        body = "".join(parts.get(c, re.escape(c)) for c in self.pattern[2 * anchored:])
        return re.compile(("(?:[^/]*\\.)?" if anchored else ".*") + body, re.DOTALL)

    def tokens(self) -> list[str]:
        """Literal letter-and-digit runs that must occur whole in a matching URL."""
        anchored = self.pattern.startswith("||")
        body = self.pattern[2 * anchored:]
        whole = []
        for m in re.finditer(r"[A-Za-z0-9]+", body):
            before = body[m.start() - 1] if m.start() else ("." if anchored else "*")
            after = body[m.end()] if m.end() < len(body) else "*"
            if before != "*" and after != "*":
                whole.append(m[0].lower())
        return whole

    def keys(self) -> list[str]:
        """What the rule may be filed under: a whole token, else (after ``*``) a piece of one, else nothing."""
        longest = max(_TOKEN.findall(self.pattern.lower()), key=len, default="")
        return self.tokens() or [f"*{piece}" for piece in _pieces(longest, min(len(longest), PIECE))]

    def weight(self) -> int:
        """Of several matching rules the one with the highest weight decides."""
        return len(self.name or self.pattern)


@dataclass(frozen=True)
class HostRule(UrlRule):
    """Applies where the host has ``pattern`` as whole words, or anywhere if it starts with ``*``."""

    def regex(self) -> re.Pattern[str]:
        if self.pattern.startswith("*"):
            return re.compile("[^/]*" + re.escape(self.pattern[1:]))
        return re.compile(rf"(?:[^/]*[^a-z0-9/])?{re.escape(self.pattern)}(?![a-z0-9])")

    def tokens(self) -> list[str]:
        return [] if self.pattern.startswith("*") else _TOKEN.findall(self.pattern)


@dataclass(frozen=True)
class FolderRule(UrlRule):
    """Applies where ``pattern`` is a whole part of the path, in any case."""

    def regex(self) -> re.Pattern[str]:
        return re.compile(rf"[^/]*/(?:.*/)?{re.escape(self.pattern)}(?:/|$)", re.DOTALL | re.IGNORECASE)

    def tokens(self) -> list[str]:
        return _TOKEN.findall(self.pattern)


#: Words in the names of gambling, adult, spam, and advertising or tracking hosts.
UNWANTED_WORDS = """
    bets betting blackjack casino casinos gambling jackpot poker roulette slots sportsbook
    adult adults camgirls erotic escorts hentai milf nude nudes porn porno sex xxx
    cialis levitra payday pills spam spammer viagra warez
    ads adserver adservice adtrack advertising banners clicktrack doubleclick popunder popups telemetry tracker trackers
    tracking""".split()
#: Words that mean the same inside of longer ones, as in bestcasino.
UNWANTED_PARTS = ["casino", "pornhub", "sportsbet", "viagra"]
#: Parts of a path that only such pages have.
UNWANTED_FOLDERS = ["ads", "adserver", "casino", "porn", "viagra", "xxx"]
#: Harmless names with one of these words; they are longer, so they win.
HARMLESS_NAMES = ["adult-education", "adult-learning", "adult-literacy", "bug-tracker", "issue-tracker", "issues-tracker",
                  "parcel-tracking", "sex-education"]
#: What is said about hosts and paths that no other rule names.
UNWANTED = [*[HostRule(w, "block") for w in UNWANTED_WORDS], *[HostRule(f"*{w}", "block") for w in UNWANTED_PARTS],
            *[FolderRule(w, "block") for w in UNWANTED_FOLDERS], *[HostRule(w, "allow") for w in HARMLESS_NAMES]]


def domain_rule(host: str, path: str, verdict: str) -> UrlRule:
    """Rule for ``host`` and its subdomains where the path starts with ``path``."""
    return UrlRule(f"||{host}{path}", verdict, f"{host}{path}")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(address: str, sizes: list[int]) -> set[str]:
    """Keys of the rules that may match: the address's tokens, and their pieces of the given sizes after ``*``."""
    tokens = set(_TOKEN.findall(address.lower()))
    return tokens | {f"*{piece}" for size in sizes for token in tokens for piece in _pieces(token, size)}


def key_counts(urls: DataFrame, keys: list[str]) -> dict[str, int]:
    """How many rows of column ``address`` have each of the rules' keys."""
    wanted = frozenset(keys)
    sizes = sorted({len(k) - 1 for k in keys if k.startswith("*")})

    @F.arrow_udf("array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in batches:
            yield pa.array([list(url_keys(a, sizes) & wanted) for a in addresses.to_pylist()], pa.list_(pa.string()))

    rows = urls.select(F.explode(found("address")).alias("key")).groupBy("key").count().collect()
    return {r["key"]: r["count"] for r in rows}


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", otherwise: str = "allow",
               fallback: list[UrlRule] = UNWANTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    Of the ``rules`` that match, the one with the highest weight (the longest
    name or pattern) decides, the first of equals. Where none does, ``rule`` is
    NULL and ``fallback`` decides: the longest match there, else
    ``otherwise``. A URL that is NULL or has no host matches nothing. Columns
    of these names in ``pages`` are replaced.
    """
    host, path = host_and_path(url)
    every = [*rules, *fallback]
    named = pages.select(F.concat(host, path).alias("address"))
    keys = [sorted(r.keys()) for r in every]
    literal = sorted({k for some in keys for k in some})
    seen = key_counts(named, literal) if literal else {}
    index: dict[str, list[int]] = defaultdict(list)
    for i, some in enumerate(keys):
        index[min(some, key=lambda k: seen.get(k, 0), default="")].append(i)
    sizes = sorted({len(k) - 1 for k in index if k.startswith("*")})
    rank = sorted(range(len(every)), key=lambda i: (i >= len(rules), -every[i].weight(), i))
    place = {i: k for k, i in enumerate(rank)}

    @F.arrow_udf("int")
    def first_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        regexes: dict[int, re.Pattern[str]] = {}

        def matches(i: int, address: str) -> bool:
            if i not in regexes:
                regexes[i] = every[i].regex()
            return regexes[i].match(address) is not None

        for addresses in batches:
            out = []
            for address in addresses.to_pylist():
                fetched = {i for key in {"", *url_keys(address, sizes)} for i in index.get(key, ())}
                ordered = sorted(fetched, key=place.__getitem__)
                out.append(next((i for i in ordered if address and matches(i, address)), -1))
            yield pa.array(out, pa.int32())

    # The rule's own words come from its number, so the answer stays small.
    # Both lists are one text each, split once: thousands of rules would make a slow plan as single values.
    names = F.split(F.lit("\n".join(r.name or r.pattern for r in rules)), "\n")
    verdicts = F.split(F.lit("\n".join([*(r.verdict for r in every), otherwise])), "\n")
    # F.get counts from 0 and gives NULL outside of the list.
    return (pages.withColumn("host", host).withColumn("path", path)
            .withColumn("_match", first_match(F.concat("host", "path")))
            .withColumn("rule", F.when(F.col("_match") < len(rules), F.get(names, F.col("_match"))))
            .withColumn("verdict", F.coalesce(F.get(verdicts, F.col("_match")), F.lit(otherwise)))
            .drop("_match"))
