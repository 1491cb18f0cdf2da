"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks, pieces of text between block-level tags.
The field labels each as main text or not from its ancestors' tags and names
and from its own text, together with the labels next to it; the best sequence
is found with the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.labelled_pages import PageMaker
from podium.session import ship_package

SLOTS = 1 << 14
DEEPEST = 512  # as in browsers, elements are nested no deeper
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre search "
    "section select summary table tbody td textarea tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one that its author did not close.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
                "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# A quote opens a value only right after an equals sign; nothing is read twice, so time is linear in the page.
ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"  # an svg element may be closed in its own tag
    rf"|<(script|style|title|noscript|template|iframe|svg)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked: int
    path: tuple[tuple[str, tuple[str, ...]], ...]


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order; character references decoded, white space single."""
    blocks: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = anchors = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, tuple(path)))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            piece = token[0]
            if piece[0] != "<" or piece == "<":
                parts.append(piece)
                if anchors:
                    linked += len(piece)
            continue
        tag = tag.lower()
        if tag not in BLOCK_TAGS:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                anchors = 0 if token[2] else 1
            continue
        flush()
        anchors = 0
        if token[2]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
        elif tag not in EMPTY_TAGS and len(path) < DEEPEST:
            ends = SELF_CLOSING.get(tag)
            if ends:
                while path and path[-1][0] in ends:
                    path.pop()
            names = tuple(w for m in NAMES.findall(token[4]) for w in PARTS.findall("".join(m).lower())) if "=" in token[4] else ()
            path.append((tag, names))
    flush()
    return blocks


def _features(block: Block) -> list[int]:
    found = {"bias"}
    for up, (tag, names) in enumerate(reversed(block.path)):
        found.add(f"in {tag}")
        if up < 2:
            found.add(f"{up} {tag}")
        for name in names:
            found.add(f"name {name}")
    size, words = len(block.text), block.text.count(" ") + 1
    found.add(f"words {min(words.bit_length(), 7)}")
    found.add(f"linked {min(4, 4 * block.linked // size)}")
    found.add(f"end {block.text[-1] in '.!?:'}")
    if "©" in block.text:
        found.add("copyright")
    return [crc32(f.encode()) % SLOTS for f in found]


@dataclass
class PageModel:
    """Weight of every feature for main text, and of each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """Best labels of a page's blocks (Viterbi)."""
        (a, b), (c, d) = self.moves.tolist()
        out, text, back = 0.0, 0.0, []
        known: dict[tuple, float] = {}
        for i, block in enumerate(blocks):
            key = tuple(_features(block))
            gain = known.get(key)
            if gain is None:
                gain = known[key] = float(self.weights[list(key)].sum())
            if i:
                back.append((text + c > out + a, text + d > out + b))
                out, text = max(out + a, text + c), max(out + b, text + d) + gain
            else:
                text = gain
        labels = [text > out] if blocks else []
        for from_out, from_text in reversed(back):
            labels.append(from_text if labels[-1] else from_out)
        return labels[::-1]


def fit_field(pages: Iterable[tuple[str, set[str]]], passes: int = 150, decay: float = 1e-4) -> PageModel:
    """Train on (html, texts of the main blocks) by gradient steps on the label likelihood."""
    chains = []
    for page, main in pages:
        blocks = leaf_blocks(page)
        if blocks:
            rows = [_features(b) for b in blocks]
            chains.append((np.concatenate(rows), np.array([len(r) for r in rows]), np.array([b.text in main for b in blocks], int)))
    longest, n = max(len(c[2]) for c in chains), len(chains)
    ids = np.concatenate([c[0] for c in chains])
    row = np.repeat(np.concatenate([np.arange(len(c[2])) + i * longest for i, c in enumerate(chains)]),
                    np.concatenate([c[1] for c in chains]))
    size = np.array([len(c[2]) for c in chains])
    truth = np.zeros((n, longest), int)
    for i, c in enumerate(chains):
        truth[i, :size[i]] = c[2]
    real = np.arange(longest) < size[:, None]
    pair = real[:, 1:]
    weights, moves = np.zeros(SLOTS), np.zeros((2, 2))
    square, move_square = np.full(SLOTS, 1e-8), np.full((2, 2), 1e-8)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pair], truth[:, 1:][pair]), 1)
    for _ in range(passes):
        gain = np.bincount(row, weights[ids], n * longest).reshape(n, longest)
        level = np.stack((np.zeros_like(gain), gain), -1)
        ahead, behind = np.zeros_like(level), np.zeros_like(level)
        ahead[:, 0] = level[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + level[:, t]
        for t in range(longest - 2, -1, -1):
            step = behind[:, t + 1] + level[:, t + 1]
            after = np.logaddexp(step[:, :1] + moves[:, 0], step[:, 1:] + moves[:, 1])
            behind[:, t] = np.where(pair[:, t, None], after, 0)
        both = ahead + behind
        whole = np.logaddexp(both[:, :1, 0], both[:, :1, 1])
        chance = np.exp(both[..., 1] - whole)
        slope = np.where(real, truth - chance, 0).ravel()
        grad = np.bincount(ids, slope[row], SLOTS) / n - decay * weights
        joint = np.exp(ahead[:, :-1, :, None] + moves + (behind + level)[:, 1:, None, :] - whole[..., None, None])
        move_grad = (seen - joint[pair].sum(0)) / n
        square += grad ** 2
        move_square += move_grad ** 2
        weights += 0.3 * grad / np.sqrt(square)
        moves += 0.3 * move_grad / np.sqrt(move_square)
    return PageModel(weights, moves)


def train_page_model(pages: int = 800, seed: int = 5) -> PageModel:
    """Fit on labelled pages drawn from many layouts."""
    maker = PageMaker(seed)
    return fit_field(maker.page() for _ in range(pages))


def main_text(model: PageModel, page: str | None) -> str:
    blocks = leaf_blocks(page or "")
    return "\n".join(b.text for b, kept in zip(blocks, model.label(blocks)) if kept)


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Per row of (page_id, url, html): page_id, url, text, n_chars.

    text joins the main blocks by line feeds; it is empty if there are none,
    as for a null page.  n_chars counts its characters.  Pages are read whole.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(model, page.as_py()) for page in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.drop("html").schema.add("text", "string").add("n_chars", "long"))
