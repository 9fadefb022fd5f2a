"""Main text of web pages by gradient-boosted trees over page elements.

Each element gets features of its subtree (text density, links, punctuation),
its tag and attribute tokens, its depth and its siblings. Boosted trees give
the log-odds that it holds article text. Decoding then picks the best set of
elements in which nobody is kept without its parent: a discarded menu takes
everything inside along, and a doubtful wrapper stays for the sake of a clear
article in it.

The trees are trained with Spark ML on pages composed from a bounded sample of
the corpus (see ``layouts``) and applied to whole pages inside Spark tasks.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.dom import Page, features, parse
from ledgerlens.llm.layouts import MARK, training_page

#: Paragraph used where the corpus has none to sample.
FILLER = "The rain had stopped by noon, and the market filled again with people who had waited indoors."


@dataclass(frozen=True)
class ExtractionModel:
    """Boosted trees as flat arrays, and the log-odds of tags and attribute tokens.

    Row i of ``trees`` holds feature, threshold, left, right and value of
    node i; a leaf has feature -1. ``roots`` has each tree's first node.
    """

    scores: dict[str, float]
    roots: np.ndarray
    trees: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        feature, left, right = (self.trees[:, i].astype(np.int64) for i in (0, 2, 3))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (feature[at] >= 0).any():
                low = rows[every, feature[at]] <= self.trees[at, 1]
                at = np.where(feature[at] < 0, at, np.where(low, left[at], right[at]))
            total += self.trees[at, 4]
        return 2 * total


def _labelled(pages: list[str]) -> list[tuple[Page, np.ndarray]]:
    """Training pages with, per element, whether it holds any marked block."""
    out = []
    for source in pages:
        # The mark travels as a token of the element and is taken out again.
        page = parse(source.replace(MARK, 'role="marked"'))
        holds = ["marked" in some for some in page.tokens]
        page.tokens = [[t for t in some if t != "marked"] for some in page.tokens]
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        out.append((page, np.array(holds)))
    return out


def _token_scores(pages: list[tuple[Page, np.ndarray]]) -> dict[str, float]:
    """Smoothed log-odds that an element with this tag or attribute token holds article text."""
    inside, outside = Counter(), Counter()
    for page, holds in pages:
        for tag, tokens, yes in zip(page.tags, page.tokens, holds):
            (inside if yes else outside).update({f"<{tag}>", *tokens})
    return {t: math.log((inside[t] + 1) / (outside[t] + 1)) for t in inside | outside}


def fit(paragraphs: list[str], spark: SparkSession, pages: int = 400, trees: int = 20, depth: int = 4,
        seed: int = 7) -> ExtractionModel:
    """Train on ``pages`` composed pages; the sample of paragraphs bounds what the driver holds."""
    rng = random.Random(seed)
    made = _labelled([training_page(rng, paragraphs or [FILLER]) for _ in range(pages)])
    scores = _token_scores(made)
    rows = [(float(y), Vectors.dense(x)) for page, holds in made for x, y in zip(features(page, scores), holds)]
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(2))
    roots, nodes = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        if node.numDescendants() == 0:
            nodes.append([-1, 0, 0, 0, weight * node.prediction()])
            return at
        nodes.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0])
        nodes[at][2], nodes[at][3] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    return ExtractionModel(scores, np.array(roots), np.array(nodes, float))


def decode(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which elements to keep: the best total of log-odds with no element kept without its parent."""
    best = log_odds.tolist()
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[page.parents[i]] += best[i]
    keep = [True] * len(best)
    for i in range(1, len(best)):
        keep[i] = keep[page.parents[i]] and best[i] > 0
    return np.array(keep)


def main_text(model: ExtractionModel, html: Column | str, spark: SparkSession) -> Column:
    """Text of the article's blocks, one line each; empty for NULL and for pages without any."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for sources in batches:
            out = []
            for at in range(0, len(sources), 64):
                pages = [parse(s.as_py() or "") for s in sources[at:at + 64]]
                rows = [features(page, known.scores) for page in pages]
                odds = np.split(known.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                for page, some in zip(pages, odds):
                    keep = decode(page, some)
                    out.append("\n".join(text for owner, text in page.blocks if keep[owner]))
            yield pa.array(out, pa.string())

    return extract(html)


def sample_paragraphs(pages: DataFrame, html: str = "html", count: int = 300) -> list[str]:
    """Paragraph texts of ``count`` pages, those with the smallest hash.

    A first cut by hash leaves about twice as many as wanted, so what tasks
    send to the driver doesn't grow with their number. Pages of 200,000 bytes
    or more are not learned from; their text is extracted like any other.
    """
    draw = F.pmod(F.xxhash64(*pages.columns), F.lit(1 << 30)) / float(1 << 30)
    share = 2 * count / max(pages.count(), 1)
    rows = (pages.select(F.col(html).alias("html"), draw.alias("draw"))
            .where((F.col("draw") < share) & (F.octet_length("html") < 200_000))
            .orderBy("draw", "html").limit(count).collect())
    texts = {text for row in rows for _, text in parse(row["html"]).blocks}
    return sorted(t for t in texts if t.count(" ") >= 8)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text", sample: int = 300) -> DataFrame:
    """Add column ``into`` with the main text of every page; a column of that name is replaced.

    NULL and pages without an article give an empty text, an empty table gives
    an empty result.
    """
    spark = pages.sparkSession
    model = fit(sample_paragraphs(pages, html, sample), spark)
    return pages.withColumn(into, main_text(model, html, spark))
