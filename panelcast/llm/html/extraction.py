"""Extract the main text from web pages in a single pass, without a shuffle."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.html import dom
from panelcast.llm.html.features import SLICE_BYTES, Forest
from panelcast.llm.html.model import NodeClassifier
from panelcast.llm.tasks import map_batches, split_text_batches
from panelcast.partitioning import repartition_if_small


def extract_text(
    pages: DataFrame, classifier: NodeClassifier | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, including the headline, for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. The text has
    one line per block in document order, with character references decoded and whitespace collapsed.

    Null or empty HTML, or a page without an article, yields an empty string. Malformed markup is
    parsed on a best-effort basis. Ids and URLs are passed through, including nulls and duplicates.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        classifier or NodeClassifier.bundled()
    )

    def extract(batches):
        for batch in split_text_batches(batches, SLICE_BYTES):
            texts = extract_main_texts(batch["text"].to_pylist(), broadcast_model.value)
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html = F.coalesce(F.make_valid_utf8(F.col("html").cast("string")), F.lit("")).alias(
        "text"
    )
    html_df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), html
    )
    return map_batches(
        repartition_if_small(html_df),
        extract,
        "page_id bigint, url string, text string",
    )


def extract_main_texts(pages: Sequence[str], classifier: NodeClassifier) -> list[str]:
    forest = Forest([dom.parse(html) for html in pages])
    selected = np.flatnonzero(
        decode(forest, classifier.log_odds(forest)) & (forest.own_chars > 0)
    )
    lines = [forest.nodes[index].text for index in selected]
    return [
        "\n".join(lines[start:end])
        for start, end in pairwise(np.searchsorted(selected, forest.offsets))
    ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the highest-scoring node mask in which every kept node's ancestors are also kept.

    Each node's log odds are weighted by its subtree's character count, so a container has the same
    weight as its children combined and the more confident prediction can override the other.
    A bottom-up pass adds positive child scores to each parent. A top-down pass then keeps a node
    if its score is positive and its parent is kept.
    """
    scores = log_odds * forest.chars
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parent[level], np.maximum(scores[level], 0))
    return forest.above(scores > 0, np.logical_and)
