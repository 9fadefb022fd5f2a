"""Quality filtering by a learned decision list, with SQL expressions only.

Text statistics are computed for every document. From labelled documents a
list of rules is learned by sequential covering: each rule is a short
conjunction of thresholds that covers rejected documents. It grows on two
thirds of the labelled rows by information gain, is cut back on the rest, and
the rows it covers leave before the next one grows. The result is a readable
list and one ordered conditional expression.

Toxic documents are told by single words or their beginnings. One is a rule if nearly all
labelled documents with it are toxic, and too many for chance. So a language
needs some labelled toxic documents of its own.

The rules' statistics are counted by Spark over all labelled rows. Words are
counted in a sample of them, whose size is a parameter, as that takes whole
texts. What returns to the driver is one row per statistic and threshold, and
the words found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.session import checkpoint_root

_SPACE = r"[\x20\x09-\x0D]"
#: Ratios that rules may test, each from the columns that ``text_statistics`` adds.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``ratio`` above or at most ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Only texts with equal window hashes go on: their windows are sorted, so
    equal ones are neighbours, and the words of those are counted without
    overlaps.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h)))


def _covered(hashes: Column) -> Column:
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeated = let(ordered, lambda rows: F.filter(rows, lambda x, i: F.coalesce(
        x["h"] == F.get(rows, i + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(rows, i - 1)["h"], F.lit(False))))
    places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, p: F.struct(
        (s["n"] + p + 3 - F.greatest(s["end"], p)).alias("n"), (p + 3).alias("end")), lambda s: s["n"])


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole text.

    Words are runs without ASCII white space. Lines without a word don't
    count; a line repeated earlier in the text counts as duplicate. NULL and
    empty texts have 0 everywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    count = {"n_symbols": r"[#*$%&|<>]", "n_exclamations": "!", "n_capitals": r"\p{Lu}"}
    return (docs.withColumn("_words", of_words).withColumn("_lines", of_lines)
            .withColumns({n: F.regexp_count(whole, F.lit(p)).cast("long") for n, p in count.items()})
            .withColumns({n: F.col(f"_words.{n}") for n in ("n_words", "word_chars", "n_repeat_words")})
            .withColumns({n: F.col(f"_lines.{n}") for n in ("n_lines", "n_dup_lines")}).drop("_words", "_lines"))


def _bin(value: Column, limits: list[float]) -> Column:
    """How many of the limits lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<double>"), lambda t: t < value))


def _gain(p: float, n: float, before: float) -> float:
    return p * (math.log2(p / (p + n)) - before) if p else 0.0


def learn_rules(labelled: DataFrame, good: str = "good", most_rules: int = 8, most_conditions: int = 3,
                least_precision: float = 0.9, cuts: int = 32) -> list[Rule]:
    """Rules that each find rejected documents, in order.

    ``labelled`` has the columns of ``text_statistics`` and ``good`` (1 or
    0). A rule is only accepted if on the rows held back for pruning at least
    ``least_precision`` of what it covers is rejected there too; if not, the
    search goes on without the rows that misled it. Without rejected examples
    the list is empty.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where(F.col(good).isNotNull()).select(
        (F.col(good) == 0).cast("int").alias("bad"), *[F.expr(e).alias(r) for r, e in RATIOS.items()])
    points = [(i + 1) / (cuts + 1) for i in range(cuts)]
    found = rows.agg(*[F.percentile_approx(r, points, 10000).alias(r) for r in RATIOS]).first()
    limits = {r: sorted(set(found[r] or ())) for r in RATIOS}
    # From here on a ratio is the number of thresholds below it.
    binned = rows.select("bad", (F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == 0).alias("held"),
                         *[_bin(F.col(r), limits[r]).alias(r) for r in RATIOS]).checkpoint()

    def holds(conditions: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for ratio, above, k in conditions:
            out = out & (F.col(ratio) > k if above else F.col(ratio) <= k)
        return out

    rules: list[list[tuple[str, bool, int]]] = []
    left = misled = F.lit(True)
    for _ in range(most_rules):
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < most_conditions:
            cells = (binned.where(~F.col("held") & left & misled & holds(rule))
                     .select("bad", F.explode(F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("k"))
                                                        for r in RATIOS])).alias("x"))
                     .groupBy("x.ratio", "x.k").agg(F.sum("bad").alias("p"), F.count("*").alias("all")).collect())
            table = {r: {c["k"]: (c["p"], c["all"] - c["p"]) for c in cells if c["ratio"] == r} for r in RATIOS}
            p, n = (sum(v[i] for v in table[next(iter(RATIOS))].values()) for i in (0, 1))
            if not p or not n:
                break
            best, before = (0.0, None), math.log2(p / (p + n))
            for ratio, by in table.items():
                low_p = low_n = 0
                for k in range(len(limits[ratio])):
                    low_p, low_n = low_p + by.get(k, (0, 0))[0], low_n + by.get(k, (0, 0))[1]
                    best = max(best, (_gain(low_p, low_n, before), (ratio, False, k)),
                               (_gain(p - low_p, n - low_n, before), (ratio, True, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        tests = [F.sum(F.when(holds(rule[:i + 1]) & (F.col("bad") == b), 1).otherwise(0)) for i in range(len(rule)) for b in (1, 0)]
        counts = [c or 0 for c in binned.where(F.col("held") & left).agg(*tests).first()]
        worth = [((p - n) / (p + n) if p + n else -1.0, i + 1) for i, (p, n) in enumerate(zip(counts[::2], counts[1::2]))]
        value, size = max(worth, key=lambda x: (x[0], -x[1]))
        if (value + 1) / 2 < least_precision:
            misled = misled & ~holds(rule[:size])
            continue
        rules.append(rule[:size])
        left = left & ~holds(rule[:size])
    return [[Condition(r, above, limits[r][k]) for r, above, k in rule] for rule in rules]


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false at the first rule that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        every = F.lit(True)
        for condition in rule:
            every = every & condition.column()
        out = F.when(every, F.lit(False)).otherwise(out)
    return out


def _signs(text: Column) -> Column:
    """Lower-case words, and their first two to four letters as ``ab*``, which stand for inflected forms too."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    begun = lambda w, k: F.transform(F.filter(w, lambda x: F.length(x) > k), lambda x: F.concat(F.substring(x, 1, k), F.lit("*")))
    return let(words, lambda w: F.concat(w, *[begun(w, k) for k in (2, 3, 4)]))


def sample_labelled(texts: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` labelled documents, or of all if there are no more.

    They are drawn by a hash of their ids before any text is read. So few ids
    are small enough to broadcast, and no text is shuffled for the join.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    total = known.count()
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) * F.lit(total) < F.lit(1_000_000 * rows)
    return texts.join(F.broadcast(known.where(share)), "doc_id").select("text", "toxic")


def learn_toxic_words(labelled: DataFrame, least_precision: float = 0.9) -> list[str]:
    """Words and beginnings of words that tell toxic documents, those in most of them first.

    ``labelled`` has the columns ``text`` and ``toxic`` (1 or 0). Copies of a
    text count once. A word needs so many toxic documents that among all
    words not even one is expected to have them by chance.
    """
    checkpoint_root(labelled.sparkSession)
    rows = (labelled.groupBy(F.xxhash64("text").alias("same"))
            .agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")).checkpoint())
    total = rows.agg(F.avg("toxic")).first()[0]
    if not total or total == 1:
        return []
    words = (rows.select("toxic", F.explode(F.array_distinct(_signs(F.col("text")))).alias("word")).where("word <> ''")
             .groupBy("word").agg(F.sum("toxic").alias("p"), F.count("*").alias("n")))
    # A vocabulary of a million words, and a chance of 1 in 10 that any of them gets in by luck.
    least = math.ceil(math.log(1e7) / -math.log(total))
    found = words.where((F.col("p") >= least) & (F.col("p") >= least_precision * F.col("n")))
    return [r["word"] for r in found.orderBy(F.desc("p"), "word").collect()]


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", least_words: int = 50, most_repeated: int = 50,
                  toxic_sample: int = 20_000) -> tuple[DataFrame, list[Rule]]:
    """Statistics, ``base_failed``, ``kept`` and ``toxic`` per document, and the rules behind ``kept``.

    Documents of under ``least_words`` words, or with over ``most_repeated``
    percent of them in repeated windows, fail whatever the rules say. Labels
    that are NULL or name no document are ignored. ``toxic`` is learned from
    the labels' column of that name, and false for all without one; it does
    not change ``kept``. About ``toxic_sample`` labelled documents are read
    for it, however many there are.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    words = []
    if "toxic" in labels.columns:
        words = learn_toxic_words(sample_labelled(texts, labels.select(F.col(doc_id).alias("doc_id"), "toxic"), toxic_sample))
    toxic = F.arrays_overlap(_signs(F.col("text")), F.array(*map(F.lit, words))) if words else F.lit(False)
    counted = text_statistics(texts, "text").withColumn("toxic", toxic).drop("text").checkpoint()
    rules = learn_rules(counted.join(labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("good")), "doc_id"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules)), rules
