"""Extracts the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each block becomes a vector of the tags
around it and of its hashed words; a bidirectional LSTM reads the sequence
from both ends and labels every block as main text or not, so that a label
takes account of the whole page. The network is written with numpy and learns
from invented pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from podium.llm.html_blocks import Block, Tag, leaf_blocks
from podium.llm.page_examples import PageWriter
from podium.llm.storage import table

PATH_SIZE, NEAR_SIZE, WORD_SIZE, HIDDEN = 96, 96, 48, 16
INPUT = PATH_SIZE + NEAR_SIZE + WORD_SIZE + 3
# Pages are labelled together while their blocks, padded to the longest page, stay below this.
BATCH_BLOCKS = 8192
TRAINING_PAGES, EPOCHS, BATCH_PAGES, RATE = 800, 8, 25, 0.01


@lru_cache(maxsize=10_000)
def _places(name: str) -> tuple[list[int], list[int], list[int]]:
    """Where the words of a tag count: anywhere around a block, as its nearest tag, and as the next."""
    words = name.split(".")
    near = [[PATH_SIZE + crc32(f"{depth} {word}".encode()) % NEAR_SIZE for word in words] for depth in (0, 1)]
    return [crc32(word.encode()) % PATH_SIZE for word in words], *near


def _around(tag: Tag) -> np.ndarray:
    """All tags and names around a block; each tag adds its own to those of the one outside it."""
    missing, at = [], tag
    while at and at.vector is None:
        missing.append(at)
        at = at.outer
    for each in reversed(missing):
        each.vector = each.outer.vector.copy() if each.outer else np.zeros(PATH_SIZE, np.float32)
        each.vector[_places(each.name)[0]] = 1
    return tag.vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block: all tags around it and once more its two nearest, the shares of its hashed words, its length and links."""
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for row, block in zip(rows, blocks):
        words = block.text.lower().encode("utf-8", "replace").split()
        tag = block.inside
        if tag:
            row[:PATH_SIZE] = _around(tag)
            row[_places(tag.name)[1]] = 1
            if tag.outer:
                row[_places(tag.outer.name)[2]] = 1
        row[PATH_SIZE + NEAR_SIZE : -3] = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, block.linked, 1
    return rows


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, as steps x pages x inputs, and a mask of the steps that exist."""
    longest = max(map(len, pages))
    inputs, mask = np.zeros((longest, len(pages), INPUT), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        inputs[: len(page), i], mask[: len(page), i] = page, 1
    return inputs, mask


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": normal(2 * HIDDEN, 1)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": normal(INPUT, 4 * HIDDEN), f"{way}_state": normal(HIDDEN, 4 * HIDDEN)}

    def _read(self, way: str, inputs: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """The hidden states of one direction, and what learning needs of each step."""
        order = range(len(inputs)) if way == "ahead" else range(len(inputs) - 1, -1, -1)
        driven, recurrent = inputs @ self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        state = cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*inputs.shape[:2], HIDDEN), np.float32), []
        for t in order:
            gates = driven[t] + state @ recurrent
            enter, keep, leave = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, last = cell, state
            # Padding leaves the state at zero, so a page is read as if it stood alone.
            cell = (keep * cell + enter * new) * mask[t]
            bent = np.tanh(cell)
            state = leave * bent * mask[t]
            states[t] = state
            if learning:
                steps.append((t, enter, keep, leave, new, before, last, bent))
        return states, steps

    def probabilities(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(way, inputs, mask)[0] for way in ("ahead", "back")], axis=2)
        return _sigmoid(states @ self.weights["out"])[..., 0]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradients of the mean log loss over all blocks."""
        read = {way: self._read(way, inputs, mask, learning=True) for way in ("ahead", "back")}
        states = np.concatenate([read[way][0] for way in read], axis=2)
        error = (_sigmoid(states @ self.weights["out"]) - labels[..., None]) * mask / mask.sum()
        found = {"out": np.einsum("tbh,tbo->ho", states, error)}
        arriving = error @ self.weights["out"].T
        for k, way in enumerate(read):
            own, recurrent = arriving[..., k * HIDDEN : (k + 1) * HIDDEN], self.weights[f"{way}_state"]
            to_state = to_cell = np.zeros_like(own[0])
            into, through = np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
            for t, enter, keep, leave, new, before, last, bent in reversed(read[way][1]):
                to_state = (to_state + own[t]) * mask[t]
                to_cell = (to_cell + to_state * leave * (1 - bent**2)) * mask[t]
                into[t] = np.concatenate([
                    to_cell * new * enter * (1 - enter), to_cell * before * keep * (1 - keep),
                    to_state * bent * leave * (1 - leave), to_cell * enter * (1 - new**2),
                ], axis=1)
                through += last.T @ into[t]
                to_state, to_cell = into[t] @ recurrent.T, to_cell * keep
            found |= {f"{way}_in": np.einsum("tbi,tbg->ig", inputs, into, optimize=True), f"{way}_state": through}
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, seed: int = 9) -> BlockLabeller:
        """Learn from pages, each the vectors and labels of its blocks, by Adam with a falling rate."""
        draw, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        total = epochs * -(-len(pages) // BATCH_PAGES)
        for _ in range(epochs):
            order = draw.permutation(len(pages))
            for i in range(0, len(pages), BATCH_PAGES):
                some = [pages[j] for j in order[i : i + BATCH_PAGES]]
                inputs, mask = _padded([x for x, _ in some])
                labels = np.zeros(mask.shape[:2], np.float32)
                for j, (_, y) in enumerate(some):
                    labels[: len(y), j] = y
                step += 1
                rate = RATE * (1 - (step - 1) / total)
                for k, g in self.gradients(inputs, mask, labels).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g**2 - square[k])
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def main_blocks(self, pages: list[list[Block]]) -> list[list[Block]]:
        """The blocks of main text of each page."""
        kept: list[list[Block]] = [[] for _ in pages]
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            # From the longest page on, as many as fit beside it.
            count = max(1, BATCH_BLOCKS // len(pages[order[-1]]))
            some, order = order[-count:], order[:-count]
            found = self.probabilities(*_padded([block_vectors(pages[i]) for i in some]))
            for column, i in enumerate(some):
                kept[i] = [b for b, p in zip(pages[i], found[:, column]) if p >= 0.5]
        return kept


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller after learning from TRAINING_PAGES invented pages, fitted once for each process."""
    writer, examples = PageWriter(seed=1), []
    for _ in range(TRAINING_PAGES):
        page, labels = writer.page()
        examples.append((block_vectors(leaf_blocks(page)), np.array(labels, np.float32)))
    return BlockLabeller().fit(examples)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the article without menus, headers, footers, sidebars,
    notices, adverts, forms, scripts and comments: the blocks labelled as main
    text in page order, joined by line feeds; ``n_chars`` its code points. A
    null or empty page and a page without main text give an empty text. Rows
    that repeat or have null ids are read each on their own; other columns are
    ignored; an empty table gives no rows. The time for a page grows with its
    length, also if its tags are broken or deeply nested.
    """
    labeller = labeller or trained_labeller()

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                kept = labeller.main_blocks([leaf_blocks(page.as_py()) for page in some.column(2)])
                texts = ["\n".join(b.text for b in blocks) for blocks in kept]
                yield pa.record_batch(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string, n_chars bigint")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, root, "pages"))
