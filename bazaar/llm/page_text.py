"""Main text of web pages by a linear-chain conditional random field over leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.page_blocks import Block, leaf_blocks
from bazaar.llm.page_samples import ARTICLE_MARK, labelled_pages
from bazaar.llm.texts import text_blocks

TRAINING_PAGES = 400
STEPS = 150
LEARNING_RATE = 0.1
PENALTY = 1e-4


class ArticleModel(NamedTuple):
    """Weight of each feature for "article", and of each (previous, next) label pair."""
    features: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def marked_blocks(page: str) -> tuple[list[Block], list[int]]:
    blocks = leaf_blocks(page)
    return blocks, [int(block.text.startswith(ARTICLE_MARK)) for block in blocks]


def fit_article_model(pages: list[str]) -> ArticleModel:
    """Maximise the penalised likelihood of the labels of pages marked with ``ARTICLE_MARK``.

    All pages advance together, block by block, through the forward and backward sums.
    """
    labelled = [pair for pair in map(marked_blocks, pages) if pair[0]]
    names = sorted({f for blocks, _ in labelled for block in blocks for f in block.features})
    column = {name: i for i, name in enumerate(names)}
    sizes = np.array([len(blocks) for blocks, _ in labelled])
    count, longest = len(labelled), int(sizes.max())
    inputs = np.zeros((longest, count, len(names)))
    labels = np.zeros((longest, count), np.int64)
    for page, (blocks, truth) in enumerate(labelled):
        labels[:len(truth), page] = truth
        for i, block in enumerate(blocks):
            inputs[i, page, [column[f] for f in block.features]] = 1
    present = np.arange(longest)[:, None] < sizes
    both = present[1:]
    true_moves = np.array([[np.sum(both & (labels[:-1] == a) & (labels[1:] == b)) for b in (0, 1)] for a in (0, 1)])

    weights = np.zeros(len(names) + 4)
    momentum, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        emit = np.zeros((longest, count, 2))
        emit[:, :, 1] = inputs @ weights[:-4]
        moves = weights[-4:].reshape(2, 2)
        forward, backward = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            reached = emit[t] + np.logaddexp.reduce(forward[t - 1][:, :, None] + moves, axis=1)
            forward[t] = np.where(present[t][:, None], reached, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            left = np.logaddexp.reduce(moves + (emit[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(present[t + 1][:, None], left, 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        article = np.where(present, np.exp(forward + backward - total[:, None])[:, :, 1], 0)
        pair = np.exp(forward[:-1, :, :, None] + moves + (emit + backward)[1:, :, None, :] - total[:, None, None])
        expected = (pair * both[:, :, None, None]).sum((0, 1))
        gradient = np.concatenate([np.einsum("tp,tpf->f", np.where(present, labels, 0) - article, inputs),
                                   (true_moves - expected).ravel()]) / present.sum() - PENALTY * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        weights += LEARNING_RATE * momentum / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    moves = weights[-4:].reshape(2, 2)
    return ArticleModel(dict(zip(names, weights[:-4].tolist())), tuple(map(tuple, moves.tolist())))


def article_labels(blocks: list[Block], model: ArticleModel) -> list[int]:
    """The likeliest label sequence (Viterbi)."""
    (stay_out, enter), (leave, stay_in) = model.moves
    outside = inside = 0.0
    back = []
    for i, block in enumerate(blocks):
        score = sum(model.features.get(f, 0.0) for f in block.features)
        if i:
            from_inside = inside + leave > outside + stay_out, inside + stay_in > outside + enter
            outside, inside = (max(outside + stay_out, inside + leave), max(outside + enter, inside + stay_in))
            back.append(from_inside)
        inside += score
    labels = [int(inside > outside)] if blocks else []
    for from_inside in reversed(back):
        labels.append(int(from_inside[labels[-1]]))
    return labels[::-1]


def article_text(html: str | None, model: ArticleModel) -> str:
    blocks = leaf_blocks(html or "")
    return " ".join(block.text for block, label in zip(blocks, article_labels(blocks, model)) if label)


def extract_articles(spark: SparkSession, pages: DataFrame, model: ArticleModel | None = None) -> DataFrame:
    """Extract the article of every whole page, without menus, adverts, forms and other furniture.

    The model labels the leaf blocks of a page by their ancestors, the hints in their attributes
    and their text; by default it is fitted on made-up pages of common layouts.  White space inside
    a block becomes one space, and blocks are joined by one space.

    Returns ``page_id``, ``url``, ``text`` (empty for a null or textless page) and ``n_chars``.
    """
    model = model or fit_article_model(labelled_pages(TRAINING_PAGES))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [article_text(html, model) for html in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_articles(spark, spark.read.parquet(f"{folder}/pages.parquet"))
