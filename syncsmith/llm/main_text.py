"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Every leaf block of a page is labelled as main text or not. A label's score comes from the block's ancestors
(tags, class and id names) and its text, and from the label of the block before. The weights are
learned from labelled pages; the best labels of a whole page are found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from syncsmith.llm.page_blocks import Block, leaf_blocks
from syncsmith.llm.sample_pages import labelled_pages

RARE = 3  # features of fewer training blocks are left out


@dataclass
class BlockTagger:
    """How much each feature speaks for main text, and scores of label pairs (other, main text)."""

    weights: dict[str, float]
    steps: list[list[float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks together."""
        known, steps, back = self.weights, self.steps, []
        other = main = 0.0
        for k, block in enumerate(blocks):
            score = sum(known.get(f, 0.0) for f in block.features)
            if k:
                to_other = (other + steps[0][0], main + steps[1][0])
                to_main = (other + steps[0][1], main + steps[1][1])
                back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += score
        labels = [main > other] if blocks else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return " ".join(block.text for block, main in zip(blocks, self.label(blocks)) if main)


def _expected(scores: np.ndarray, there: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text per block and expected numbers of label pairs, by forward-backward."""
    pages, length, _ = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, length):
        forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
    for t in range(length - 2, -1, -1):
        further = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
        backward[:, t] = np.where(there[:, t + 1, None], further, 0)
    total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
    single = np.exp(forward + backward - total[:, None, None])[:, :, 1]
    pair = forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    return single, np.exp(pair)[there[:, 1:]].sum(0)


def train_tagger(pages: list[str], turns: int = 180, decay: float = 1e-3) -> BlockTagger:
    """Fit a tagger to pages in which the main text is inside elements ``<maintext>``.

    Maximizes the probability of the marked labels of whole pages with Adam. All pages are held in
    memory, so give a sample of some hundreds.
    """
    read = [blocks for blocks in map(leaf_blocks, pages) if blocks]
    seen = Counter(f for blocks in read for b in blocks for f in b.features)
    names = sorted(f for f, n in seen.items() if n >= RARE and f != "in:maintext")
    number, length = {f: k for k, f in enumerate(names)}, max(map(len, read))
    held = np.zeros((len(read), length, len(names)), np.float32)
    there, truth = np.zeros((len(read), length), bool), np.zeros((len(read), length), int)
    for i, blocks in enumerate(read):
        for t, block in enumerate(blocks):
            held[i, t, [number[f] for f in block.features if f in number]] = 1
            there[i, t], truth[i, t] = True, block.marked
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[:, :-1][there[:, 1:]], truth[:, 1:][there[:, 1:]]), 1)
    rows, wanted = held[there], truth[there]
    values = np.zeros(len(names) + 4)
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, turns + 1):
        scores = np.zeros((*there.shape, 2))
        scores[there, 1] = rows @ values[:-4]
        single, expected = _expected(scores, there, values[-4:].reshape(2, 2))
        gradient = np.append((single[there] - wanted) @ rows, (expected - pairs).ravel()) / len(read) + decay * values
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values -= 0.25 * (1 - turn / (turns + 1)) * (slope / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return BlockTagger(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2).tolist())


@cache
def default_tagger() -> BlockTagger:
    """The tagger trained on the labelled sample pages."""
    return train_tagger(labelled_pages())


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", tagger: BlockTagger | None = None) -> DataFrame:
    """Replace ``html_column`` by the page's main text in ``text_column``, empty if there is none.

    The whole page is read. White space in a block becomes one blank and blocks are joined by one. NULL pages
    have no text. A column that is already called ``text_column`` is replaced, all others stay.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    shared = pages.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    schema = T.StructType([*pages.select(*kept).schema, T.StructField(text_column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(html) for html in batch.column(html_column).to_pylist()]
            yield batch.select(kept).append_column(text_column, pa.array(texts, pa.string()))

    return pages.select(*kept, html_column).mapInArrow(run, schema)
