"""The main text of web pages, found by a recurrent network over their blocks."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.page_blocks import VECTOR_SIZE, block_vectors, read_blocks
from riskframe.llm.page_layouts import made_page

HIDDEN = 24
TRAINING_STEPS = 300
PAGES_PER_STEP = 24
# Blocks that are labelled together, padding included.
BATCH_BLOCKS = 20_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_model(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights of two LSTMs (forward and backward through the page) and of the output."""
    def draw(*shape, scale):
        return (rng.standard_normal(shape) * scale).astype(np.float32)
    model = {"out": draw(2 * HIDDEN, scale=0.2), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        model |= {f"{side}x": draw(VECTOR_SIZE, 4 * HIDDEN, scale=0.1),
                  f"{side}h": draw(HIDDEN, 4 * HIDDEN, scale=0.2),
                  f"{side}c": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}
    return model


def _lstm(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for inputs (steps, pages, gates), and what the gradient needs."""
    steps, pages, _ = inputs.shape
    hidden, cell = np.zeros((2, pages, HIDDEN), np.float32)
    states, kept = np.zeros((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        gates = inputs[t] + hidden @ recurrent
        enter, stay, leave = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = (hidden, cell), stay * cell + enter * new
        hidden = leave * np.tanh(cell)
        states[t] = hidden
        kept.append((enter, stay, leave, new, cell, *before))
    return states, kept


def _lstm_gradient(slope: np.ndarray, kept: list, recurrent: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, given those of the hidden states."""
    inputs = np.zeros((*slope.shape[:2], 4 * HIDDEN), np.float32)
    weights = np.zeros_like(recurrent)
    d_hidden, d_cell = np.zeros((2, *slope.shape[1:]), np.float32)
    for t in range(len(kept) - 1, -1, -1):
        enter, stay, leave, new, cell, hidden_before, cell_before = kept[t]
        d_hidden = d_hidden + slope[t]
        squashed = np.tanh(cell)
        d_cell = d_cell + d_hidden * leave * (1 - squashed**2)
        inputs[t] = np.concatenate([
            d_cell * new * enter * (1 - enter), d_cell * cell_before * stay * (1 - stay),
            d_hidden * squashed * leave * (1 - leave), d_cell * enter * (1 - new**2)], 1)
        weights += hidden_before.T @ inputs[t]
        d_hidden, d_cell = inputs[t] @ recurrent.T, d_cell * stay
    return inputs, weights


def _reverse(sizes: np.ndarray, steps: int) -> np.ndarray:
    """Step numbers (steps, pages) that turn each page around and leave its padding at the end."""
    t = np.arange(steps)[:, None]
    return np.where(t < sizes, sizes - 1 - t, t)


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    out = np.zeros((sizes.max(), len(pages), VECTOR_SIZE), np.float32)
    for i, page in enumerate(pages):
        out[:len(page), i] = page
    return out, sizes


def score_blocks(model: dict[str, np.ndarray], pages: list[np.ndarray], gradient: bool = False):
    """Log odds (steps, pages) that a block belongs to the article, from all blocks of its page."""
    x, sizes = _pad(pages)
    turn, column = _reverse(sizes, len(x)), np.arange(len(pages))
    forward, kept_f = _lstm(x @ model["fx"] + model["fc"], model["fh"])
    backward, kept_b = _lstm((x @ model["bx"] + model["bc"])[turn, column], model["bh"])
    both = np.concatenate([forward, backward[turn, column]], 2)
    odds = both @ model["out"] + model["bias"]
    return (odds, sizes, x, both, kept_f, kept_b, turn, column) if gradient else (odds, sizes)


def _step(model: dict[str, np.ndarray], pages: list[np.ndarray], labels: list[np.ndarray]
          ) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over the blocks of some pages."""
    odds, sizes, x, both, kept_f, kept_b, turn, column = score_blocks(model, pages, True)
    slope = np.zeros_like(odds)
    for i, wanted in enumerate(labels):
        slope[:len(wanted), i] = (_sigmoid(odds[:len(wanted), i]) - wanted) / sizes.sum()
    out = {"out": np.einsum("tp,tph->h", slope, both), "bias": slope.sum(keepdims=True)[0]}
    d_both = slope[:, :, None] * model["out"]
    for side, kept, part in (("f", kept_f, d_both[:, :, :HIDDEN]),
                             ("b", kept_b, d_both[:, :, HIDDEN:][turn, column])):
        inputs, out[f"{side}h"] = _lstm_gradient(part, kept, model[f"{side}h"])
        inputs = inputs if side == "f" else inputs[turn, column]
        out[f"{side}x"] = np.tensordot(x, inputs, ((0, 1), (0, 1)))
        out[f"{side}c"] = inputs.sum((0, 1))
    return out


@lru_cache(1)
def train(steps: int = TRAINING_STEPS, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the labeller with Adam on made-up layouts; the same seed gives the same model."""
    model, rng = new_model(np.random.default_rng(seed)), random.Random(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for t in range(1, steps + 1):
        made = [made_page(rng) for _ in range(PAGES_PER_STEP)]
        slopes = _step(model, [block_vectors([b for b, _ in p]) for p in made],
                       [np.array([y for _, y in p], np.float32) for p in made])
        rate = 0.025 * min(1.0, 2 * (1 - t / (steps + 1)))
        for k, slope in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            model[k] -= rate * mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
    return model


def main_texts(model: dict[str, np.ndarray], pages: list[str | None]) -> list[str]:
    """The article of each page: its blocks joined by line breaks."""
    blocks = [read_blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        some = [order.pop()]
        while order and (len(some) + 1) * len(blocks[some[0]]) <= BATCH_BLOCKS:
            some.append(order.pop())
        odds, _ = score_blocks(model, [block_vectors(blocks[i]) for i in some])
        for column, i in enumerate(some):
            keep = odds[:len(blocks[i]), column] > 0
            texts[i] = "\n".join([b.text for b, k in zip(blocks[i], keep, strict=True) if k])
    return texts


def extract_text(pages: DataFrame, model: dict[str, np.ndarray] | None = None) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (code points of the text).

    The text is what the labeller takes for the article; menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments go.
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one line break in page order.  Null or
    empty html, and a page without an article, give an empty text.  Broken
    markup is read as far as it goes.  Other columns are ignored.
    """
    weights = model or train()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = main_texts(weights, part.column(2).to_pylist())
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
