"""URL rules from public blocking lists.

Two common formats are read, also mixed in one file:

* filter lists: ``||ads.example^`` blocks a host and its subdomains,
  ``@@||good.example^`` makes an exception, ``|`` stands for the start or end
  of the address, ``!`` starts a comment;
* hosts files: ``0.0.0.0 ads.example`` blocks that host, ``#`` starts a comment.

Filters with options after ``$`` or selectors after ``##`` speak of requests
and elements inside of pages, not of whole pages, and are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerlens.llm.url_rules import UrlRule

_HOSTS_LINE = re.compile(r"(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s+([^\s#]+)")
_INSIDE_PAGES = re.compile(r"#[@?$%]*#|\$[a-z~0-9_-]+(?:[=,]|$)")
#: Names that hosts files give to the machine itself.
_LOCAL = {"localhost", "localhost.localdomain", "local", "broadcasthost", "ip6-localhost", "ip6-loopback", "0.0.0.0"}


@dataclass(frozen=True)
class ListRule(UrlRule):
    """A filter in any case of letters. Exceptions win over every filter that blocks."""

    def regex(self) -> re.Pattern[str]:
        body, start = self.pattern, ".*"
        if body.startswith("||"):
            body, start = body[2:], r"(?:[^/]*\.)?"
        elif body.startswith("|"):
            body, start = body[1:], ""
        end = r"\Z" if body.endswith("|") else ""
        parts = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
        return re.compile(start + "".join(parts.get(c, re.escape(c)) for c in body.removesuffix("|")) + end,
                          re.DOTALL | re.IGNORECASE)

    def weight(self) -> int:
        return len(self.pattern) + (1 << 20) * (self.verdict == "allow")


def parse_line(line: str) -> ListRule | None:
    """The rule that a line of a list states; None for comments and what doesn't judge whole pages."""
    line = line.strip()
    host = _HOSTS_LINE.match(line)
    if host:
        return None if host[1].lower() in _LOCAL else ListRule(f"|{host[1]}^", "block", host[1])
    if not line or line[0] in "!#[" or _INSIDE_PAGES.search(line):
        return None
    pattern = line.removeprefix("@@")
    # Addresses are judged without their scheme.
    pattern = re.sub(r"^\|?(?:https?|\*)://", "|", pattern)
    if len(pattern) > 1 and pattern[0] == pattern[-1] == "/":  # a regular expression, which has no literal tokens
        return None
    return ListRule(pattern, "allow" if line.startswith("@@") else "block", line) if pattern.strip("|*^") else None


def read_rules(spark: SparkSession, *paths: str) -> list[UrlRule]:
    """Rules of all lists at ``paths``, each once, for ``judge_urls``.

    Every task holds all rules, so this is meant for lists as they are
    published, with up to some hundred thousand lines.
    """
    lines = spark.read.text(list(paths)).distinct().toLocalIterator()
    rules = {rule for row in lines if (rule := parse_line(row["value"]))}
    return sorted(rules, key=lambda r: (r.pattern, r.verdict, r.name))
