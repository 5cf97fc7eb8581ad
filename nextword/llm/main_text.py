"""The main text of web pages, by a graphical model over each page's tree of blocks.

Every node is main text or something else. Its names, text and links speak for one or the other, and edges speak for
children to be what their parent is. The weights are learned from labelled pages; a page's text is every stretch of text
whose marginal chance to be main text is at least one half.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.page_tree import TEXT, PageTree, marginals

#: Labelled pages that the weights are fitted on, those with the smallest hashes. Costs a few kB each on the driver.
FIT_PAGES = 400
_ROUNDS = 50
_PENALTY = 0.1


class PageModel(NamedTuple):
    """Log potentials: of a node's features, and of edges that enter or leave main text."""

    weights: dict[str, float]
    enter: float
    leave: float


def train_page_model(labelled: DataFrame, fit_pages: int = FIT_PAGES) -> PageModel:
    """Fit the weights to ``labelled(html)``, whose elements say by ``data-main`` what they are (see ``PageTree``).

    Maximises the likelihood of the labels (by resilient steps), whose slope is what was seen less what the model expects. At
    most ``fit_pages`` distinct pages are used. Null pages are left out; without any page nothing is main text.
    """
    pages = labelled.where(F.col("html").isNotNull()).select("html").distinct().orderBy(F.xxhash64("html"), "html").limit(fit_pages)
    examples = []
    for row in pages.collect():
        tree = PageTree(row["html"])
        edges = [(tree.labels[parent], label) for parent, label in zip(tree.parents[1:], tree.labels[1:])]
        examples.append((tree.parents, tree.features(), tree.labels, edges.count((0, 1)), edges.count((1, 0))))
    weights, enter, leave = defaultdict(float), -2.0, -2.0
    steps, slopes_before = defaultdict(lambda: 0.1), defaultdict(float)

    def moved(name: object, value: float, slope: float) -> float:
        """One step uphill: longer while a weight keeps its direction, shorter once it turns."""
        slope -= _PENALTY * value
        turn = slope * slopes_before[name]
        steps[name] = min(1.0, steps[name] * 1.2) if turn > 0 else max(1e-3, steps[name] * 0.5) if turn < 0 else steps[name]
        slopes_before[name] = slope
        return value + (steps[name] if slope > 0 else -steps[name] if slope < 0 else 0.0)

    for _ in range(_ROUNDS if examples else 0):
        slopes, entered, left = defaultdict(float), 0.0, 0.0
        for parents, features, labels, entries, exits in examples:
            chance, expected_in, expected_out = marginals(parents, [sum(weights[f] for f in own) for own in features], enter, leave)
            entered += entries - expected_in
            left += exits - expected_out
            for own, label, p in zip(features[1:], labels[1:], chance[1:]):
                for feature in own:
                    slopes[feature] += label - p
        enter, leave = moved(0, enter, entered), moved(1, leave, left)
        for feature, slope in slopes.items():
            weights[feature] = moved(feature, weights[feature], slope)
    return PageModel(dict(weights), enter, leave) if examples else PageModel({}, -50.0, 0.0)


def main_text(html: str, model: PageModel) -> str:
    """The main text of one page, a line for each stretch of text that no block breaks."""
    tree = PageTree(html)
    if not any(name.isalpha() for name in tree.names):
        return "\n".join(filter(None, tree.texts))  # no markup, so nothing surrounds the text
    known = model.weights.get
    evidence = [sum(known(feature, 0.0) for feature in own) for own in tree.features()]
    chance, _, _ = marginals(tree.parents, evidence, model.enter, model.leave)
    return "\n".join(text for name, text, p in zip(tree.names, tree.texts, chance) if name == TEXT and p >= 0.5)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages(page_id, url, html)``, each by its own page alone.

    Character references are decoded and white space within a stretch of text becomes one space. A null, empty or
    textless page has an empty text; a page without markup is all main text. Nothing is cut or dropped for its size.
    """
    pages = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.mapInArrow(run, f"{kinds}, text string").withColumn("n_chars", F.length("text").cast("bigint"))
