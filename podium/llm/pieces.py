"""SentencePiece encoding and decoding of whole corpora.

A text is cut into segments at spaces and line ends.  Each distinct segment is
encoded once per task: its substrings that are pieces form a lattice, found by
joining substring hashes to the piece table, and the path through it is folded
in the order in which the model merges pieces, for all segments of a batch at
once.  That gives the ids of the model's own encoder.  A best path by summed
scores would not: the scores of a merge-based model are ranks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from podium.llm.wordhash import prefix_sums, span_hashes, text_chunks
from podium.session import ship_package

CHUNK, RUN = 1 << 20, 1 << 18
REMEMBERED = 500_000
NONE = np.int64(1) << 40
SPACE_MARK = "▁"


@dataclass
class PieceTable:
    """Pieces of a model by id; spaces stand for its space mark."""

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in the table, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def load_pieces(path: str | None = None) -> PieceTable:
    """Read a merge-based model with byte fallback; by default piece_bpe_32k.model below TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = model.get_piece_size()
    texts, scores, usable, byte_ids = [], np.zeros(n), np.zeros(n, bool), np.full(256, -1)
    for i in range(n):
        piece = model.id_to_piece(i)
        scores[i] = model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace(SPACE_MARK, " ").encode())
            usable[i] = True
    if (byte_ids < 0).any():
        raise ValueError("the model has no pieces for single bytes")
    ids = np.flatnonzero(usable)
    data = np.frombuffer(b"".join(texts[i] for i in ids), np.uint8)
    ends = np.cumsum([len(texts[i]) for i in ids])
    hashes = span_hashes(prefix_sums(data), np.concatenate(([0], ends[:-1])), ends)
    order = np.argsort(hashes)
    rank = np.empty(n, np.int64)
    rank[np.argsort(-scores, kind="stable")] = np.arange(n)
    return PieceTable(texts, hashes[order], ids[order], rank[ids][order], byte_ids)


def encode_segments(table: PieceTable, data: np.ndarray, sums: np.ndarray, starts: np.ndarray,
                    ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds) of the pieces of each segment of the bytes."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(of))
    head = np.flatnonzero((data[at] & 0xC0) != 0x80)
    word, begin = of[head], at[head]
    last = np.concatenate((word[1:] != word[:-1], [True]))
    end = np.where(last, ends[word], np.concatenate((begin[1:], [0])))

    def rank_pairs(i: np.ndarray) -> np.ndarray:
        out = np.full(len(i), NONE)
        inner = np.flatnonzero((i >= 0) & (i + 1 < len(word)))
        inner = inner[word[i[inner]] == word[i[inner] + 1]]
        row = table.find(span_hashes(sums, begin[i[inner]], end[i[inner] + 1]))
        out[inner] = np.where(row >= 0, table.ranks[row], NONE)
        return out

    rank = rank_pairs(np.arange(len(word)))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(word):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(rank, first)
        length = np.diff(np.concatenate((first, [len(word)])))
        over = np.repeat(best == NONE, length)
        if over.any():
            done.append((word[over], begin[over], end[over]))
            word, begin, end, rank = word[~over], begin[~over], end[~over], rank[~over]
            length, best = length[best < NONE], best[best < NONE]
            if not len(word):
                break
        merge = np.flatnonzero(rank == np.repeat(best, length))
        merge = merge[np.concatenate(([True], word[merge][1:] != word[merge][:-1]))]
        end[merge] = end[merge + 1]
        keep = np.ones(len(word), bool)
        keep[merge + 1] = False
        word, begin, end, rank = word[keep], begin[keep], end[keep], rank[keep]
        merge -= np.arange(len(merge))
        rank[merge] = rank_pairs(merge)
        before = merge[merge > 0] - 1
        rank[before] = rank_pairs(before)
    word, begin, end = (np.concatenate([d[k] for d in done]) for k in range(3))
    order = np.argsort(begin, kind="stable")
    order = order[np.argsort(word[order], kind="stable")]
    word, begin, end = word[order], begin[order], end[order]
    row = table.find(span_hashes(sums, begin, end))
    # A character that is no piece is written as its bytes.
    count = np.where(row >= 0, 1, end - begin)
    source = np.repeat(np.arange(len(word)), count)
    step = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    ids = np.where(row[source] >= 0, table.ids[row[source]], table.byte_ids[data[begin[source] + step]])
    return ids.astype(np.int32), np.searchsorted(word[source], np.arange(len(starts) + 1))


class Encoder:
    """Encodes columns of text and remembers recent segments, up to a fixed number."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode_new(self, data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments in runs of bounded size, however long the text is that they come from."""
        total = np.cumsum(ends - starts)
        cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], RUN)), len(starts)))
        parts = [encode_segments(self.table, data, sums, starts[a:b], ends[a:b]) for a, b in zip(cuts, cuts[1:])]
        sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate(([0], np.cumsum(sizes)))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, bounds) of runs of texts; a null or empty text has no ids."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        column = pc.replace_substring(column, SPACE_MARK, " ")
        mark = pc.if_else(pc.equal(column, ""), "", " ").cast(pa.large_string())
        column = pc.binary_join_element_wise(mark, column, pa.scalar("", pa.large_string()))
        for first, data, offsets in text_chunks(column, CHUNK):
            if not len(data):
                yield first, np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
                continue
            space, line = data == 32, data == 10
            fresh = line.copy()
            fresh[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
            fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(fresh)
            ends = np.concatenate((starts[1:], [len(data)]))
            sums = prefix_sums(data)
            words, at, of = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.forget()
            place = np.searchsorted(self.known, words)
            new = place == len(self.known)
            new[~new] = self.known[place[~new]] != words[~new]
            if new.any():
                ids, bounds = self._encode_new(data, sums, starts[at[new]], ends[at[new]])
                self.known = np.insert(self.known, place[new], words[new])
                self.begin = np.insert(self.begin, place[new], bounds[:-1] + len(self.ids))
                self.count = np.insert(self.count, place[new], np.diff(bounds))
                self.ids = np.concatenate((self.ids, ids))
                place = np.searchsorted(self.known, words)
            row = place[of]
            count = self.count[row]
            total = np.concatenate(([0], np.cumsum(count)))
            ids = self.ids[np.repeat(self.begin[row] - total[:-1], count) + np.arange(total[-1])]
            yield first, ids, total[np.searchsorted(starts, offsets)]


def decode(table: PieceTable, ids: np.ndarray) -> str:
    """The text of a list of ids, without the space that encoding puts before it."""
    text = b"".join([table.texts[i] for i in ids.tolist()]).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def encode_documents(docs: DataFrame, keep: list[str], model_path: str | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` with piece_ids, n_pieces and restored.

    A null text has null ids and restored; an empty one has none.  restored
    says that decoding the ids gives the text back, which holds unless the
    text has the model's own space mark in it.  Texts are encoded whole.
    """
    ship_package(docs.sparkSession)
    table = load_pieces(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table)
        for batch in batches:
            text = batch["__text"]
            for first, ids, bounds in encoder.encode(text):
                n = len(bounds) - 1
                part = text.slice(first, n)
                missing = part.is_null().to_numpy(zero_copy_only=False)
                same = [t == decode(table, ids[a:b]) for t, a, b in zip(part.to_pylist(), bounds, bounds[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.record_batch({c: batch[c].slice(first, n) for c in keep} | {
                    "piece_ids": pc.if_else(pa.array(missing), None, lists),
                    "n_pieces": pa.array(np.diff(bounds)),
                    "restored": pa.array(same, mask=missing)})

    schema = docs.select(*keep).schema.add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "long").add("restored", "boolean")
    return docs.selectExpr(*[f"`{c}`" for c in keep], "text as __text").mapInArrow(encode, schema)
