"""Finding credentials in text with SQL expressions only.

Known forms (assignments to names like ``password``, cloud access keys, long
hexadecimal strings) are found by pattern. Other random strings are found by
their Shannon entropy: a window slides over every candidate string, and its
character counts are updated by the character that enters and the one that
leaves. Hexadecimal and general strings have alphabets and limits of their
own. Allow-listed shapes such as UUIDs and placeholders are never reported by
entropy.

Spans are character offsets, end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let, running

SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"
WINDOW = 20


@dataclass(frozen=True)
class KnownForm:
    """A pattern whose matches count if capture group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


KNOWN_FORMS = [
    KnownForm("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    KnownForm("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Every maximal run matches whole, so its least length can be in the pattern and short runs cost nothing.
    KnownForm("hex", r"[0-9a-f]{16,}", 0, 16),
]


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``alphabet`` are random if a window reaches ``bits`` of entropy per character."""

    alphabet: str
    bits: float


HEX = CharacterClass("0123456789abcdef", 3.0)
GENERAL = CharacterClass("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-", 3.9)
#: Strings worth measuring: long, with digits and letters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: A part of a path or of a hyphenated name: a short lower-case word or number. Keys mix letters and digits.
_PART = "^(?:[a-z]{1,15}|[0-9]{1,4})$"
#: Shapes that look random but are no secrets: UUIDs, placeholders and counting sequences.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|placeholder|changeme|xxxx|0123456789|abcdefgh)"
#: Characters that masking cuts a text into at once, as finding a character in a long text takes long.
_CHUNK = 4096


def _is_path(piece: Column) -> Column:
    """Whether a string is a path or hyphenated name of three parts or more; the last may be empty.

    Each part is tested by itself: a pattern for all of them would repeat a
    group, and Java's patterns run out of stack on long strings then.
    """
    return let(F.split(F.regexp_replace(piece, "^/", ""), "[/_-]", -1), lambda parts: (F.size(parts) > 2) & F.forall(
        F.slice(parts, 1, F.size(parts) - 1), lambda x: x.rlike(_PART)) & F.element_at(parts, -1).rlike(_PART + "|^$"))


def _located(text: Column, pattern: str) -> Column:
    """``array<struct<start, piece>>``: all matches of ``pattern`` with their offsets.

    The text between the matches gives the offsets, as SQL has no function
    for the positions of all matches.
    """
    none = F.array().cast("array<struct<start: int, piece: string>>")
    # One part more than there are matches, so the last has no piece.
    parts = F.filter(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda gap, piece: F.struct(F.length(gap).alias("gap"), piece.alias("piece"))),
                     lambda x: x["piece"].isNotNull())
    located = let(parts, lambda found: F.zip_with(
        found, running(F.transform(found, lambda x: x["gap"] + F.length(x["piece"])), lambda a, b: a + b),
        lambda x, end: F.struct((end - F.length(x["piece"])).alias("start"), x["piece"].alias("piece"))))
    return F.when(text.rlike(pattern), located).otherwise(none)


def _span(start: Column, piece: Column, rank: int, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(piece)).alias("end"),
                    F.lit(kind).alias("kind"))


def known_spans(text: Column, form: KnownForm, rank: int) -> Column:
    """Spans of one known form: matches left to right, then those too short dropped."""
    long_enough = lambda x: F.length(F.regexp_extract(x["piece"], form.pattern, form.group)) >= form.least
    return F.transform(F.filter(_located(text, form.pattern), long_enough),
                       lambda x: _span(x["start"], x["piece"], rank, form.kind))


def highest_entropy(piece: Column, kind: CharacterClass, window: int = WINDOW) -> Column:
    """The most bits per character that any window over ``piece`` has; 0 for shorter strings.

    With counts c the entropy is log2(window) - sum(c * log2(c)) / window, so
    one character in and one out change two terms of the sum.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    places = F.transform(F.split(piece, ""), lambda c: F.call_function("instr", F.lit(kind.alphabet), c))
    steps = let(places, lambda all_places: F.transform(all_places, lambda x, i: F.struct(
        x.alias("new"), F.coalesce(F.get(all_places, i - window), F.lit(0)).alias("old"), i.alias("i"))))
    zero = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(0.0).alias("best"))

    def shift(state: Column, step: Column) -> Column:
        # The leaving character first, so that equal ones cancel out.
        out = F.get(state["counts"], step["old"])
        lower = F.when(step["i"] >= window, F.get(term, out - 1) - F.get(term, out)).otherwise(0.0)
        left = F.get(state["counts"], step["new"]) - F.when((step["i"] >= window) & (step["old"] == step["new"]), 1).otherwise(0)
        total = state["total"] + lower + F.get(term, left + 1) - F.get(term, left)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == step["new"], 1).otherwise(0)
                             - F.when((k == step["old"]) & (step["i"] >= window), 1).otherwise(0))
        bits = F.when(step["i"] >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(steps, zero, shift, lambda s: s["best"])


def entropy_spans(text: Column, rank: int) -> Column:
    """Spans of candidate strings that are random by entropy and not allow-listed.

    Those that hold a long hexadecimal string are known by that form already, so they aren't measured.
    """
    def random(x: Column) -> Column:
        bare = F.lower(x["piece"])
        return (~x["piece"].rlike(KNOWN_FORMS[-1].pattern) & ~x["piece"].rlike(ALLOWED) & ~_is_path(x["piece"])
                & F.when(bare.rlike("^[0-9a-f]+$"), highest_entropy(bare, HEX) >= HEX.bits)
                .otherwise(highest_entropy(x["piece"], GENERAL) >= GENERAL.bits))

    return F.transform(F.filter(_located(text, CANDIDATE), random),
                       lambda x: _span(x["start"], x["piece"], rank, "entropy"))


def _without_overlaps(spans: Column, rank: int) -> Column:
    """Sorted ``spans`` without those of ``rank`` that overlap one of another rank."""
    far = 2 ** 31 - 1
    own = lambda x: x["rank"] == rank
    before = running(F.transform(spans, lambda x: F.when(own(x), 0).otherwise(x["end"])), F.greatest)
    # The first start of another rank from here on, by running over the spans backwards.
    after = F.reverse(running(F.reverse(F.transform(spans, lambda x: F.when(own(x), far).otherwise(x["start"]))), F.least))
    return let(before, lambda ends: let(after, lambda starts: F.filter(
        spans, lambda x, i: ~own(x) | ((F.get(ends, i) <= x["start"]) & (F.get(starts, i) >= x["end"])))))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``: all spans by start, then in the order of the forms. A column of that name is replaced.

    Entropy adds only spans that overlap no known form. NULL and empty texts
    have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    every = F.concat(*[known_spans(whole, form, i) for i, form in enumerate(KNOWN_FORMS)],
                     entropy_spans(whole, len(KNOWN_FORMS)))
    found = docs.withColumn(into, F.sort_array(every).cast(SPANS))
    return found.withColumn(into, F.when(F.size(into) > 1, _without_overlaps(F.col(into), len(KNOWN_FORMS)))
                            .otherwise(F.col(into)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by a single mask. NULL stays NULL."""
    marked = find_secrets(docs, text, "_secrets")
    whole, spans = F.col(text), F.col("_secrets")

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first = (start / _CHUNK).cast("int")
        some = F.array_join(F.slice(chunks, first + 1, (end / _CHUNK).cast("int") - first + 1), "")
        return F.substring(some, start % _CHUNK + 1, end - start)

    def clean(chunks: Column, ends: Column) -> Column:
        """The text before each span that starts after all earlier ones, and what follows the last."""
        last = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        kept = F.transform(spans, lambda x, i: F.when(x["start"] >= last(i), F.concat(between(chunks, last(i), x["start"]), F.lit(mask))))
        return F.concat(F.array_join(kept, ""), between(chunks, F.element_at(ends, -1), F.length(whole)))

    masked = let(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0)), lambda chunks: let(
        running(F.transform(spans, lambda x: x["end"]), F.greatest), lambda ends: clean(chunks, ends)))
    return marked.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(whole)).drop("_secrets")
