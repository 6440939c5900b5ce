"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM reads for each block
a vector of its element path and its hashed words, and labels every block as
article or not with the whole page as context. It is trained on generated
layouts, so no page needs labels.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.page_blocks import Block, blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 20
INPUT = 2 * PATH_SIZE + WORD_SIZE + 4
TRAINING_PAGES, BATCH, PASSES = 1600, 40, 8

_random = np.random.default_rng(31)
_PATH_VECTORS = _random.normal(0, 1, (4096, PATH_SIZE)).astype(np.float32)
_WORD_VECTORS = _random.normal(0, 1, (4096, WORD_SIZE)).astype(np.float32)

# Names that page authors give to the parts around an article, and to the article.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb topbar tabs",
    "header": "header masthead branding banner top logo",
    "aside": "sidebar widget related recommended popular trending promo",
    "div": "ad ads advert advertisement sponsor sponsored banner cookie consent notice alert popup modal newsletter subscribe share social comments comment reply respond login search tags pagination",
    "form": "form search login signup newsletter contact comment",
    "section": "comments related discussion responses newsletter ads",
    "footer": "footer copyright legal bottom colophon",
}
ARTICLE = "content article post entry story text main body maincontent page"


@functools.lru_cache(maxsize=100_000)
def _slot(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % 4096


@functools.lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The elements around a block, and apart from them their class names, so many names do not drown an element."""
    distinct = sorted(set(path))
    sides = [[_slot(n) for n in distinct if n.startswith(".") == named] for named in (False, True)]
    return np.concatenate([_PATH_VECTORS[side].sum(axis=0) / max(1, len(side)) ** 0.5 for side in sides])


def block_vectors(page: list[Block]) -> np.ndarray:
    """One input row per block: element path, words, length, links, punctuation and place."""
    rows = np.zeros((len(page), INPUT), np.float32)
    for i, block in enumerate(page):
        words = [_slot(w) for w in block.text.lower().split()]
        rows[i, : 2 * PATH_SIZE] = _path_vector(block.path)
        rows[i, 2 * PATH_SIZE : 2 * PATH_SIZE + WORD_SIZE] = _WORD_VECTORS[words].sum(axis=0) / (4 * len(words) ** 0.5)
        n = len(block.text)
        rows[i, -4:] = np.log1p(n) / 4, block.linked / n, min(1.0, 20 * sum(block.text.count(c) for c in ".,;") / n), i / len(page)
    return rows


class Recurrent:
    """One direction of an LSTM."""

    def __init__(self, random: np.random.Generator):
        self.params = [
            random.normal(0, INPUT**-0.5, (INPUT, 4 * HIDDEN)),
            random.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)),
            np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN),
        ]

    def forward(self, x: np.ndarray) -> np.ndarray:
        into, over, bias = self.params
        ahead = x @ into + bias
        h = c = np.zeros((x.shape[0], HIDDEN))
        self.trace, out = [], np.empty((*x.shape[:2], HIDDEN))
        for t in range(x.shape[1]):
            z = ahead[:, t] + h @ over
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -40, 40)))
            enter, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, keep * c + enter * new
            shown = np.tanh(c)
            self.trace.append((h, before, enter, keep, show, new, shown))
            h = out[:, t] = show * shown
        return out

    def backward(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        over = self.params[1]
        dz = np.empty((*x.shape[:2], 4 * HIDDEN))
        d_over, dh, dc = np.zeros_like(over), 0.0, 0.0
        for t in range(x.shape[1] - 1, -1, -1):
            h, before, enter, keep, show, new, shown = self.trace[t]
            dh = dh + slope[:, t]
            dc = dc + dh * show * (1 - shown**2)
            dz[:, t] = np.hstack((dc * new * enter * (1 - enter), dc * before * keep * (1 - keep), dh * shown * show * (1 - show), dc * enter * (1 - new**2)))
            d_over += h.T @ dz[:, t]
            dh, dc = dz[:, t] @ over.T, dc * keep
        return [np.einsum("btd,btg->dg", x, dz, optimize=True), d_over, dz.sum(axis=(0, 1))]


class BlockLabeller:
    """Bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 37):
        random = np.random.default_rng(seed)
        self.onward, self.back = Recurrent(random), Recurrent(random)
        self.out = [random.normal(0, 0.1, 2 * HIDDEN), np.zeros(1)]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages as one array with padding at the end, the order that reverses each, and which rows are real."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((len(pages), lengths.max(), INPUT))
        for row, page in zip(x, pages, strict=True):
            row[: len(page)] = page
        steps = np.arange(x.shape[1])
        real = steps < lengths[:, None]
        return x, np.where(real, lengths[:, None] - 1 - steps, steps), real

    def _forward(self, x: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(x))[:, None]
        hidden = np.concatenate((self.onward.forward(x), self.back.forward(x[rows, turned])[rows, turned]), axis=2)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.out[0] + self.out[1], -40, 40)))

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being article text for every block; pages of similar length are labelled together."""
        found: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            some = order[-max(1, min(256, 20_000 // len(pages[order[-1]]))) :]
            del order[-len(some) :]
            x, turned, _ = self._padded([pages[i] for i in some])
            for i, p in zip(some, self._forward(x, turned)[1], strict=True):
                found[i] = p[: len(pages[i])]
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> None:
        """Train with Adam on batches of whole pages."""
        params = [*self.onward.params, *self.back.params, *self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        random, step = np.random.default_rng(41), 0
        for _ in range(PASSES):
            shuffled = random.permutation(len(pages))
            for some in np.array_split(shuffled, max(1, len(pages) // BATCH)):
                x, turned, real = self._padded([pages[i] for i in some])
                target = np.zeros(real.shape)
                for row, i in zip(target, some, strict=True):
                    row[: len(labels[i])] = labels[i]
                hidden, p = self._forward(x, turned)
                error = (p - target) * real / real.sum()
                slope, rows = error[:, :, None] * self.out[0], np.arange(len(x))[:, None]
                slopes = [
                    *self.onward.backward(x, slope[:, :, :HIDDEN]),
                    *self.back.backward(x[rows, turned], slope[:, :, HIDDEN:][rows, turned]),
                    np.einsum("bt,bth->h", error, hidden),
                    error.sum(keepdims=True)[0],
                ]
                step += 1
                for param, gradient, (mean, square) in zip(params, slopes, moments, strict=True):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    param -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.onward.trace = self.back.trace = []


def generated_page(random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A random page layout with made-up words, and which of its blocks are article text."""
    wanted: set[str] = set()

    def words(least: int, most: int) -> str:
        letters = random.integers(97, 123, (int(random.integers(least, most)), 6))
        return " ".join(bytes(w[: 2 + w[0] % 5].tolist()).decode() for w in letters).capitalize() + random.choice([".", "", "!"], p=[0.7, 0.25, 0.05])

    def named(tag: str, names: str, share: float) -> str:
        return f'<{tag} class="{random.choice(names.split())}">' if random.random() < share else f"<{tag}>"

    def nested(inner: str) -> str:
        for _ in range(random.integers(1, 9) if random.random() < 0.3 else 0):
            inner = f'<div class="{words(1, 9)}">{inner}</div>'
        return inner

    def around() -> str:
        tag = str(random.choice(list(AROUND)))
        inner = []
        for _ in range(random.integers(1, 7)):
            item, text = random.choice(["li", "p", "div", "span", ""]), words(1, 40 if random.random() < 0.4 else 6)
            text = f'<a href="#">{text}</a>' if random.random() < 0.5 else text
            inner.append(f"<{item}>{text}</{item}>" if item else text)
        return named(tag, AROUND[tag], 1.0 if tag in ("div", "section") else 0.4) + nested("".join(inner)) + f"</{tag}>"

    def article() -> str:
        parts = []
        for i in range(random.integers(1, 14)):
            tag = "h1" if i == 0 and random.random() < 0.8 else str(random.choice(["p", "h2", "li", "blockquote", "pre", "td"], p=[0.8, 0.06, 0.05, 0.04, 0.03, 0.02]))
            text = words(1, 12) if tag[0] == "h" else words(1, 90)
            wanted.add(text)
            parts.append(f"<{tag}>{text}</{tag}>")
            if random.random() < 0.05:
                parts.append(around())
        tag = str(random.choice(["article", "main", "div", "section"], p=[0.5, 0.15, 0.25, 0.1]))
        return named(tag, ARTICLE, 1.0 if tag in ("div", "section") else 0.3) + nested("".join(parts)) + f"</{tag}>"

    before, after = ("".join(around() for _ in range(random.integers(0, 4))) for _ in range(2))
    page = blocks(f"<html><head><title>{words(1, 9)}</title></head><body>{nested(before + article() + after)}</body></html>")
    return page, np.array([b.text in wanted for b in page], float)


@functools.lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller, trained once per process; the same every time."""
    random, labeller = np.random.default_rng(43), BlockLabeller()
    pages = [generated_page(random) for _ in range(TRAINING_PAGES)]
    labeller.fit([block_vectors(p) for p, _ in pages], [labels for _, labels in pages])
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The article of each page, its blocks joined by an empty line."""
    cut = [blocks(p) for p in pages]
    chosen = labeller.predict([block_vectors(p) for p in cut])
    return ["\n\n".join(b.text for b, p in zip(page, share, strict=True) if p >= 0.5) for page, share in zip(cut, chosen, strict=True)]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """The main text of whole pages.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    one row per input row: ``page_id``, ``url``, ``text`` (empty if the page has
    no article) and ``n_chars``. A null page is empty.
    """
    labeller = labeller or trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = main_texts(rows.column("html").to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
