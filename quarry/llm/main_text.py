"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks, each with the tags it lies in. A small
bidirectional LSTM reads a vector per block, made of its hashed tag path, its hashed words
and a few measures, and decides for every block with the whole page in view whether it
belongs to the article.

The network is trained on a bounded sample of the pages themselves. Pages that mark their
article and their furniture with elements made for it supply labelled blocks; these are
laid out again under many other tags and class names, with sidebars, notices, forms and
reader comments around them, so that the labeller does not depend on one way of markup.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import texts_of
from quarry.llm.sampling import hashed_sample
from quarry.sources.tables import read_table

SAMPLE_PAGES = 400
PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 24
STEPS, BATCH, RATE = 260, 48, 0.01
TRAINED_BLOCKS = 80  # of each page that the network learns from; pages are labelled whole

# Only a quote after an equals sign opens a value, in which > is ordinary text.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "svg", "textarea", "title", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
           "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_ARTICLE = {"article", "main"}
_FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "ad", "ads", "advert", "comments", "menu", "sidebar", "cookie"}

# Ways in which sites mark articles and what surrounds them, as tag paths with class names.
ARTICLE_LAYOUTS = ("article", "main", "main article", "div content", "div post div entry-content", "div article-body", "section story",
                   "div main div text", "td content", "div page section article", "div")
FURNITURE_LAYOUTS = (
    "nav ul li", "div menu ul li", "header", "header h1", "header div logo", "div header", "div navbar ul li", "ul breadcrumb li", "aside", "aside div widget",
    "div sidebar ul li", "div related ul li", "div ad", "div advert", "div banner", "div sponsored", "div cookie-notice", "div notice", "div popup",
    "form", "form label", "div newsletter form", "div search form", "footer", "div footer", "footer ul li", "div copyright", "div share ul li")
COMMENT_LAYOUTS = ("section comments article", "div comments ul li", "div comments div comment", "section comments div comment", "div reader-comments",
                   "ol comment-list li", "div replies div reply", "article section comments div comment", "article div comments", "article aside", "article div advert",
                   "div content div advert", "div related div")

Block = tuple[tuple[str, ...], str, float]  # names on the path, text, share of the text in links


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append((tuple(n for _, names in stack for n in names), joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    at, size = 0, len(html)
    while at < size:
        match = _TAG.search(html, at)
        chunk = html[at:match.start() if match else size]
        text.append(chunk)
        linked += len(chunk) if in_link else 0
        if not match:
            break
        at = match.end()
        ending, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW:
            if not ending and not attributes.endswith("/"):
                end = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
                at = end.end() if end else size
            continue
        if tag == "a":
            in_link = not ending
        if tag in _INLINE:
            continue
        close()
        if tag in _VOID:
            continue
        if ending:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if place is not None:
                del stack[place:]
            in_link = 0
        else:
            if stack and tag == stack[-1][0] in ("p", "li", "option", "td", "tr"):
                stack.pop()
            names = [tag, *(w for found in _NAMES.findall(attributes) for w in re.split(r"[\s_]+", "".join(found).lower()) if w)]
            stack.append((tag, tuple(names)))
    close()
    return blocks


@lru_cache(1 << 16)
def _vector(word: str, size: int) -> np.ndarray:
    """A fixed random direction for a word."""
    return np.random.default_rng(zlib.crc32(word.encode("utf-8", "replace"))).standard_normal(size).astype(np.float32) / np.float32(np.sqrt(size))


# Words share a table of random directions, as drawing one for every word of a corpus takes far longer than labelling it.
_WORDS = np.random.default_rng(7).standard_normal((1 << 14, WORD_SIZE)).astype(np.float32) / np.float32(np.sqrt(WORD_SIZE))


def _names_of(path: tuple[str, ...]) -> list[str]:
    """The names on a path and their parts, so that ``reader-comments`` also counts as ``comments``."""
    return [p for name in path if name not in ("html", "body") for p in ({name, *name.split("-")} if "-" in name else (name,))]


@lru_cache(1 << 14)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = _names_of(path)
    return sum((_vector(n, PATH_SIZE) for n in names), np.zeros(PATH_SIZE, np.float32))


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, mean of the hashed words, and measures of length, links and place."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 6), np.float32)
    for i, (path, text, links) in enumerate(blocks):
        count = text.count(" ") + 1
        words = text.lower().encode("utf-8", "replace").split(b" ")
        rows[i, :PATH_SIZE] = _path_vector(path)
        rows[i, PATH_SIZE:PATH_SIZE + WORD_SIZE] = _WORDS[[zlib.crc32(w.strip(b".,:;!?")) % len(_WORDS) for w in words]].mean(axis=0)
        rows[i, -6:] = (np.log1p(count) / 4, links, text[-1] in ".!?…\"”", i / len(blocks), 1 - i / len(blocks), text.count(",") / count)
    return rows


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, width: int, seed: int = 3):
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(width + HIDDEN)
        self.weights = [random.normal(0, scale, (width + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in self.weights:
            w[-1, HIDDEN:2 * HIDDEN] = 1  # remember by default
        self.weights.append(random.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32))

    @staticmethod
    def _gates(z: np.ndarray) -> np.ndarray:
        gates = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        gates[:, 3 * HIDDEN:] = np.tanh(z[:, 3 * HIDDEN:])
        return gates

    def _read(self, inputs: np.ndarray, present: np.ndarray, w: np.ndarray, keep: bool):
        """Hidden states over time; inputs are (time, page, feature)."""
        steps, pages, width = inputs.shape
        projected = inputs.reshape(-1, width) @ w[:width] + w[-1]
        projected = projected.reshape(steps, pages, -1)
        hidden = cell = np.zeros((pages, HIDDEN), np.float32)
        states, trace = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            gates = self._gates(projected[t] + hidden @ w[width:-1])
            i, f, o, g = np.split(gates, 4, axis=1)
            on = present[t][:, None]
            new = np.where(on, f * cell + i * g, cell)
            if keep:
                trace.append((hidden, cell, new, gates))
            hidden, cell = np.where(on, o * np.tanh(new), hidden), new
            states[t] = hidden
        return states, trace

    def predict(self, inputs: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Probability (time, page) that a block belongs to the article."""
        forward, _ = self._read(inputs, present, self.weights[0], False)
        backward, _ = self._read(inputs[::-1], present[::-1], self.weights[1], False)
        out = self.weights[2]
        return 1 / (1 + np.exp(-np.clip(forward @ out[:HIDDEN] + backward[::-1] @ out[HIDDEN:-1] + out[-1], -30, 30)))

    def gradient(self, inputs: np.ndarray, present: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy by backpropagation through time."""
        out, grads, states, traces = self.weights[2], [], [], []
        sides = ((inputs, present), (inputs[::-1], present[::-1]))
        for (x, on), w in zip(sides, self.weights):
            s, trace = self._read(x, on, w, True)
            states.append(s)
            traces.append(trace)
        both = np.concatenate([states[0], states[1][::-1]], axis=2)
        logits = both @ out[:-1] + out[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * present / present.sum()
        last = np.append(np.einsum("tp,tph->h", error, both), error.sum())
        for side, ((x, on), w) in enumerate(zip(sides, self.weights)):
            into = error if side == 0 else error[::-1]
            own = out[side * HIDDEN:(side + 1) * HIDDEN]
            grad, width = np.zeros_like(w), x.shape[2]
            d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1):
                hidden, cell, new, gates = traces[side][t]
                i, f, o, g = np.split(gates, 4, axis=1)
                here = on[t][:, None]
                d_hidden = d_hidden + into[t][:, None] * own
                squashed = np.tanh(new)
                d_new = np.where(here, d_cell + d_hidden * o * (1 - squashed ** 2), 0)
                d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f),
                                          np.where(here, d_hidden * squashed, 0) * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
                grad[:width] += x[t].T @ d_gates
                grad[width:-1] += hidden.T @ d_gates
                grad[-1] += d_gates.sum(axis=0)
                d_hidden = np.where(here, d_gates @ w[width:-1].T, d_hidden)
                d_cell = np.where(here, d_new * f, d_cell)
            grads.append(grad)
        return [*grads, last.astype(np.float32)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    present = np.zeros((steps, len(pages)), bool)
    for i, rows in enumerate(pages):
        inputs[:len(rows), i], present[:len(rows), i] = rows, True
    return inputs, present


def marked_blocks(blocks: list[Block]) -> list[tuple[Block, bool]]:
    """Blocks whose place in the page says whether they belong to the article."""
    marked = []
    for block in blocks:
        names = set(_names_of(block[0]))
        if names & (_ARTICLE | _FURNITURE):
            marked.append((block, not names & _FURNITURE))
    return marked


def marks_article(html: str) -> bool:
    return any(good for _, good in marked_blocks(blocks_of(html)))


def training_pages(pages: DataFrame, about: int = SAMPLE_PAGES) -> list[str]:
    """Html of about ``about`` pages that mark their article, chosen by the hash of page_id.

    Where few pages of a first sample do, all pages are searched for them.
    """
    pages = pages.where("html is not null").select("page_id", F.col("html").cast("string").alias("html"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([marks_article(html.decode()) for html in texts_of(batch.column("html"))], pa.bool_()))

    chosen = [row["html"] for row in hashed_sample(pages, "page_id", about) if marks_article(row["html"])]
    if len(chosen) < about // 2:
        chosen = [row["html"] for row in hashed_sample(pages.mapInArrow(marked, pages.schema), "page_id", about)]
    return chosen


def _laid_out(random: np.random.Generator, own: list[tuple[Block, bool]], others: list[tuple[Block, bool]]) -> list[tuple[Block, bool]]:
    """A page with the article of ``own`` under other markup and furniture made from labelled blocks."""
    pick = lambda options: tuple(options[random.integers(len(options))].split())
    prose = [b for b, good in others if good and len(b[1]) > 40] or [b for b, _ in others]
    short = [b for b, good in others if not good] or [b for b, _ in others]
    wrap = ("html", "body", *(("div", "page") if random.random() < 0.4 else ()))

    def furniture() -> list[tuple[Block, bool]]:
        path, made = wrap + pick(FURNITURE_LAYOUTS), []
        source = prose if random.random() < 0.35 else short
        for _ in range(random.integers(1, 7 if path[-1] == "li" else 3)):
            _, text, links = source[random.integers(len(source))]
            made.append(((path, text, 1.0 if path[-1] == "li" else links), False))
        return made

    layout = wrap + pick(ARTICLE_LAYOUTS)
    inner = lambda path: tuple(n for n in path[-1:] if n in ("p", "h1", "h2", "h3", "li", "td", "blockquote", "pre"))
    article = [((layout + inner(path), text, links), True) for (path, text, links), good in own if good]
    page = [b for _ in range(random.integers(1, 4)) for b in furniture()] + article
    if random.random() < 0.4:
        comments = wrap + pick(COMMENT_LAYOUTS)
        page += [((comments + ("p",) * int(random.integers(2)), prose[random.integers(len(prose))][1], 0.0), False) for _ in range(random.integers(1, 6))]
    return page + [b for _ in range(random.integers(1, 4)) for b in furniture()]


def train(pages: list[str], steps: int = STEPS, seed: int = 1) -> BlockLabeller:
    """Train on pages as they are and on new layouts of their labelled blocks, by Adam.

    At least one page has to mark its article, or there is nothing to learn from.
    """
    random = np.random.default_rng(seed)
    marked = [m for m in (marked_blocks(blocks_of(p)) for p in pages) if any(good for _, good in m)]
    if not marked:
        raise ValueError("No page marks its article by an element, class or id named article or main, so no labeller can be trained")
    labeller = BlockLabeller(PATH_SIZE + WORD_SIZE + 6)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in labeller.weights]
    for step in range(1, steps + 1):
        batch = []
        for _ in range(BATCH):
            own, other = marked[random.integers(len(marked))], marked[random.integers(len(marked))]
            batch.append(own if random.random() < 0.3 else _laid_out(random, own, other))
        batch = [page[:TRAINED_BLOCKS] for page in batch]
        inputs, present = _padded([features([b for b, _ in page]) for page in batch])
        labels = np.zeros(present.shape, np.float32)
        for i, page in enumerate(batch):
            labels[:len(page), i] = [good for _, good in page]
        rate = RATE * (1 - step / (steps + 1))
        for w, g, m in zip(labeller.weights, labeller.gradient(inputs, present, labels), moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-7)
    return labeller


def main_texts(labeller: BlockLabeller, pages: list[str]) -> list[str]:
    """The article of each page: its blocks in order, joined by a space."""
    blocks = [blocks_of(p) for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and end - at < 256 and (end - at + 1) * len(blocks[order[end]]) <= 20_000:
            end += 1
        own = order[at:end]
        good = labeller.predict(*_padded([features(blocks[i]) for i in own])) >= 0.5
        for column, i in enumerate(own):
            texts[i] = " ".join(text for (_, text, _), kept in zip(blocks[i], good[:, column]) if kept)
        at = end
    return texts


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Replace html by text, the page's article; a NULL, empty or textless page gives an empty text."""
    others = [f for f in pages.schema if f.name not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = main_texts(labeller, [html.decode() for html in texts_of(part.column("html"))])
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), pa.array(texts, pa.string())],
                                                 [*(f.name for f in others), "text"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "text string"])
    return pages.select(*(f.name for f in others), F.col("html").cast("string").alias("html")).mapInArrow(run, schema)


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    if pages.where("trim(html) <> ''").isEmpty():
        return pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    labeller = train(training_pages(pages))
    return extract_main_text(pages, labeller).withColumn("n_chars", F.length("text").cast("long"))
