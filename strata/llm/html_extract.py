"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads a page's leaf blocks in order, each as a vector of its tag path, its hashed
words and its length, and labels every block as main text or not from the whole
page's context. It learns from pages whose containers have telling names, and sees them under
many other names and with further parts added.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.buffers import text_slices
from strata.llm.html_blocks import Block, leaf_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
#: Names of page parts that are not main text, and of those that hold it.
APART = (
    "nav;ul menu;div menu;div breadcrumb;header;div header;div masthead;footer;div footer;aside;div sidebar;div related;"
    "div ad;div ads;div advert;div promo;div sponsored;div banner;div notice;div cookie;div cookie consent;div popup;"
    "div newsletter;div subscribe;form;form search;div login;section comments;div comments;div comment;div share;div social;div widget"
).split(";")
MAIN = "article;main;div content;div main;div post;div entry content;section story;div article body;div text".split(";")
_APART_WORDS = {n.split()[-1] for n in APART} | {n.split()[0] for n in APART if " " not in n}
_MAIN_WORDS = {w for n in MAIN for w in n.split()} - {"div", "section"}


def weak_label(path: tuple[str, ...]) -> int | None:
    """1 if the block lies in main text by its containers' names, 0 if apart from it, None if no name tells."""
    label = None
    for names in path:
        own = set(names.split())
        if own & _APART_WORDS or names in ("head", "title"):
            return 0
        if own & _MAIN_WORDS:
            label = 1
    return label


def _varied(blocks: list[Block], others: list[Block], draw: random.Random) -> list[tuple[Block, int]]:
    """The page with containers renamed at random and with parts of another page added."""
    renamed: dict[str, str] = {}

    def rename(names: str) -> str:
        own = set(names.split())
        pool = APART if own & _APART_WORDS else MAIN if own & _MAIN_WORDS else None
        return renamed.setdefault(names, draw.choice(pool)) if pool and draw.random() < 0.95 else names

    page = [(Block(tuple(map(rename, b.path)), b.text, b.linked), weak_label(b.path)) for b in blocks]
    page = [(b, label) for b, label in page if label is not None]
    for _ in range(draw.randrange(4)):
        if others:
            first = draw.randrange(len(others))
            place = draw.randrange(len(page) + 1)
            above = page[place - 1][0].path[:-1] if place and draw.random() < 0.5 else ("html", "body")
            path = (*above, draw.choice(APART), draw.choice(["p", "div", "li"]))
            page[place:place] = [(Block(path, b.text, b.linked), 0) for b in others[first : first + draw.randrange(1, 5)]]
    return page


def _hashed(names: list[str], size: int) -> np.ndarray:
    return np.bincount([zlib.crc32(n.encode()) % size for n in names], minlength=size).astype(np.float32)


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 3
        make = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": make(size, 4 * HIDDEN), f"{way}_own": make(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.zeros(4 * HIDDEN, np.float32)}
            self.weights[f"{way}_bias"][HIDDEN : 2 * HIDDEN] = 1
        self.weights |= {"out": make(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        self._paths: dict[tuple[str, ...], np.ndarray] = {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "_paths": {}}

    def vectors(self, blocks: list[Block]) -> np.ndarray:
        """One row per block."""
        result = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 3), np.float32)
        for row, block in zip(result, blocks):
            path = self._paths.get(block.path)
            if path is None:
                if len(self._paths) > 10_000:
                    self._paths.clear()
                # Words of a name count together with their tag as well as alone.
                names = [w for names in block.path for w in {names, *names.split()}]
                path = self._paths[block.path] = np.minimum(_hashed(names, PATH_SIZE), 1)
            words = block.text.split()
            row[:PATH_SIZE] = path
            row[PATH_SIZE:-3] = _hashed(words, WORD_SIZE) / len(words)
            row[-3:] = np.log1p(len(block.text)) / 8, min(1, block.linked / len(block.text)), np.log1p(len(words)) / 6
        return result

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> list[tuple]:
        """States of each step over ``x`` (steps, pages, values); masked steps keep the state."""
        own = self.weights[f"{way}_own"]
        gates = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps = []
        for t in range(len(x)):
            z = gates[t] + h @ own
            ifo = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = ifo[:, :HIDDEN], ifo[:, HIDDEN : 2 * HIDDEN], ifo[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            steps.append((h, c, i, f, o, g, tanh))
            c = np.where(m, new, c)
            h = np.where(m, o * tanh, h)
        steps.append((h,))
        return steps

    def _states(self, x: np.ndarray, mask: np.ndarray) -> tuple[list, list, np.ndarray]:
        ahead, back = self._run("ahead", x, mask), self._run("back", x[::-1], mask[::-1])
        both = np.concatenate([np.stack([s[0] for s in ahead[1:]]), np.stack([s[0] for s in back[1:]])[::-1]], axis=2)
        return ahead, back, both

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of being main text for each block of each page."""
        result = [np.zeros(0, np.float32)] * len(pages)
        order = sorted(range(len(pages)), key=lambda n: len(pages[n]))
        order = order[sum(not len(p) for p in pages) :]
        while order:
            most = len(pages[order[-1]])
            group = order[-max(1, min(256, 20_000 // most)) :]
            del order[-len(group) :]
            x, mask = _padded([pages[n] for n in group])
            both = self._states(x, mask)[2]
            p = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["out_bias"])[..., 0]))
            for column, n in enumerate(group):
                result[n] = p[: len(pages[n]), column]
        return result

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through time."""
        x, mask = _padded(pages)
        y = _padded([v[:, None] for v in labels])[0][..., 0]
        ahead, back, both = self._states(x, mask)
        p = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["out_bias"])[..., 0]))
        error = (np.where(mask, p - y, 0) / mask.sum()).astype(np.float32)[..., None]
        found = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "out_bias": error.sum((0, 1))}
        down = error @ self.weights["out"].T
        for way, steps, xs, masks, d in (
            ("ahead", ahead, x, mask, down[..., :HIDDEN]),
            ("back", back, x[::-1], mask[::-1], down[::-1, :, HIDDEN:]),
        ):
            own = self.weights[f"{way}_own"]
            dz = np.zeros((*xs.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((xs.shape[1], HIDDEN), np.float32)
            for t in range(len(xs) - 1, -1, -1):
                _, c, i, f, o, g, tanh = steps[t]
                m = masks[t][:, None]
                dh = dh + d[t]
                inner = np.where(m, dc + dh * o * (1 - tanh**2), 0)
                here = np.concatenate(
                    [inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * tanh, 0) * o * (1 - o), inner * i * (1 - g**2)], axis=1
                )
                dz[t] = here
                dh = np.where(m, here @ own.T, dh)
                dc = np.where(m, inner * f, dc)
            before = np.stack([s[0] for s in steps[:-1]])
            found |= {
                f"{way}_in": np.tensordot(xs, dz, ((0, 1), (0, 1))),
                f"{way}_own": np.tensordot(before, dz, ((0, 1), (0, 1))),
                f"{way}_bias": dz.sum((0, 1)),
            }
        return found

    def fit(self, pages: list[list[tuple[Block, int]]], epochs: int = 6, rate: float = 0.01, seed: int = 3) -> None:
        """Adam over groups of pages of like length."""
        data = [(self.vectors([b for b, _ in p]), np.array([v for _, v in p], np.float32)) for p in pages if p]
        data.sort(key=lambda d: len(d[0]))
        groups = [data[n : n + 32] for n in range(0, len(data), 32)]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square, step, draw = {k: np.zeros_like(w) for k, w in self.weights.items()}, 0, random.Random(seed)
        for _ in range(epochs):
            draw.shuffle(groups)
            for group in groups:
                step += 1
                for k, g in self.gradients(*map(list, zip(*group))).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages)), bool)
    for n, page in enumerate(pages):
        x[: len(page), n] = page
        mask[: len(page), n] = True
    return x, mask


def train_labeller(pages: DataFrame, html: str = "html", sample: int = 300, variants: int = 3, seed: int = 3) -> BlockLabeller:
    """Fit a labeller on at most ``sample`` pages, drawn by hash, each in several variants."""
    drawn = pages.select(html).filter(F.col(html).isNotNull()).orderBy(F.xxhash64(html, F.lit(seed)), html).limit(sample).collect()
    own = [leaf_blocks(r[0]) for r in drawn]
    draw = random.Random(seed)
    model = BlockLabeller(seed)
    model.fit([_varied(blocks, draw.choice(own), draw) for blocks in own for _ in range(variants)])
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller, html: str = "html") -> DataFrame:
    """Add ``text``: the page's main text, its blocks joined by line feeds, empty if it has none.

    References are decoded and white space inside a block is one space. NULL pages count as
    empty. An input column named ``text`` is replaced; all other columns and all rows stay.
    """

    def extract(column: pa.Array) -> pa.Array:
        texts: list[str] = []
        for rows, _, _ in text_slices(iter([pa.RecordBatch.from_arrays([column], names=["html"])]), "html", 1 << 21):
            blocks = [leaf_blocks(h or "") for h in rows.column("html").to_pylist()]
            scores = model.scores([model.vectors(b) for b in blocks])
            texts += ["\n".join(b.text for b, p in zip(own, ps) if p > 0.5) for own, ps in zip(blocks, scores)]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")(F.col(html)))
