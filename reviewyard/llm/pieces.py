"""Encode texts into the pieces of a SentencePiece model, and back.

An Aho-Corasick automaton over all pieces reads each text once. At every byte, its output links
name the pieces that end there, and each of them may improve the best score of a segmentation up
to that byte (Viterbi). The automaton reads all distinct words of a batch side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from reviewyard.llm import arrow_text
from reviewyard.llm.arrow_text import flat

UNKNOWN_PENALTY = 10.0  # below the least score, for a character that no piece holds
RANK_SHIFT = 50  # of the Zipf-Mandelbrot law; flattens the first ranks
_SPACE, _LINE = 0x20, 0x0A


@dataclass(frozen=True)
class Pieces:
    """The pieces of a model as bytes with plain spaces, their ids and scores, and the byte pieces' ids."""

    texts: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton(self)


def read_pieces(model: str) -> Pieces:
    """Read a model file. It needs a piece for every byte, so that any text can be encoded.

    A unigram model's scores are log-probabilities and are taken as they are. A merge (BPE) model
    only ranks its pieces; their log-probabilities then follow from the ranks by the
    Zipf-Mandelbrot law.
    """
    spec = model_format.ModelProto()
    with open(model, "rb") as file:
        data = file.read()
    spec.ParseFromString(data)
    kinds = model_format.ModelProto.SentencePiece
    byte_ids = np.full(256, -1, np.int32)
    texts, ids, scores = [], [], []
    for number, piece in enumerate(spec.pieces):
        if piece.type == kinds.BYTE:
            byte_ids[int(piece.piece[1:-1], 16)] = number
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            texts.append(piece.piece.replace("▁", " ").encode())
            ids.append(number)
            scores.append(piece.score)
    if (byte_ids < 0).any():
        raise ValueError(f"{model} lacks pieces for single bytes")
    values = np.array(scores, np.float64)
    if spec.trainer_spec.model_type == model_format.TrainerSpec.BPE:
        ranks = np.arange(len(texts)) + RANK_SHIFT
        values = -np.log(ranks) - np.log(np.sum(1 / ranks))
    return Pieces(texts, np.array(ids, np.int32), values, byte_ids)


class Automaton:
    """A trie over bytes with failure links; each state knows the longest piece that ends there and the next one.

    Only the arcs of the trie are kept, sorted by state and byte: half a megabyte, where a table of
    all transitions would take a hundred times as much in every Python worker.
    """

    def __init__(self, pieces: Pieces):
        children: list[dict[int, int]] = [{}]
        self.piece = [-1]
        for number, text in enumerate(pieces.texts):
            state = 0
            for byte in text:
                following = children[state].get(byte)
                if following is None:
                    following = children[state][byte] = len(children)
                    children.append({})
                    self.piece.append(-1)
                state = following
            self.piece[state] = number
        size = len(children)
        self.piece = np.array(self.piece, np.int32)
        self.fail = np.zeros(size, np.int32)
        self.output = np.where(self.piece >= 0, np.arange(size), 0).astype(np.int32)  # 0: no piece ends here
        self.next_output = np.zeros(size, np.int32)
        level = [0]
        while level:
            following = []
            for state in level:
                self.next_output[state] = self.output[self.fail[state]]
                if not self.output[state]:
                    self.output[state] = self.next_output[state]
                for byte, child in children[state].items():
                    shorter = int(self.fail[state])
                    while shorter and byte not in children[shorter]:
                        shorter = int(self.fail[shorter])
                    self.fail[child] = children[shorter].get(byte, 0) if state else 0
                    following.append(child)
            level = following
        arcs = sorted((state * 256 + byte, child) for state, x in enumerate(children) for byte, child in x.items())
        self.arcs, self.targets = np.array(arcs, np.int32).reshape(-1, 2).T.copy()
        self.length = np.array([len(x) for x in pieces.texts], np.int64)

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The states after reading one byte in each of ``state``."""
        state = state.copy()
        open_ = np.arange(len(state))
        while len(open_):
            here = state[open_]
            arc = here * 256 + byte[open_]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[at] == arc
            state[open_] = np.where(found, self.targets[at], self.fail[here])
            open_ = open_[~found & (here > 0)]
        return state


def _segment(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every word and their number, for words that lie one after the other in ``data``."""
    table = pieces.automaton
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start = offsets[:-1][order]
    lengths = lengths[order]
    base = start + order  # a word has one more cell than bytes
    best = np.full(len(data) + len(order), -np.inf)
    back = np.full(len(best), -1, np.int32)  # -1: a single byte
    best[base] = 0.0
    unknown = pieces.scores.min() - UNKNOWN_PENALTY
    state = np.zeros(len(order), np.int32)
    character = np.zeros(len(order), np.int64)
    for at in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -at, side="left"))
        here, cell = start[:active] + at, base[:active] + at + 1
        byte = data[here]
        character[:active] = np.where((byte & 0xC0) == 0x80, character[:active], at)
        state[:active] = table.step(state[:active], byte)
        size = at + 1 - character[:active]
        whole = np.zeros(active, dtype=bool)
        output = table.output[state[:active]]
        found = np.flatnonzero(output)
        link = output[found]
        while len(found):
            piece = table.piece[link]
            length = table.length[piece]
            score = best[cell[found] - length] + pieces.scores[piece]
            whole[found[length == size[found]]] = True
            better = score > best[cell[found]]
            target = cell[found[better]]
            best[target] = score[better]
            back[target] = piece[better]
            link = table.next_output[link]
            more = link > 0
            found, link = found[more], link[more]
        lone = np.flatnonzero(~whole)
        if len(lone):
            end = np.minimum(here[lone] + 1, len(data) - 1)
            lone = lone[(lengths[lone] == at + 1) | ((data[end] & 0xC0) != 0x80)]
            score = best[cell[lone] - size[lone]] + unknown
            better = score > best[cell[lone]]
            target = cell[lone[better]]
            best[target] = score[better]
            back[target] = -1
    # From the end of each word back to its start; steps[k] holds the k-th piece from the end.
    steps, counts = [], np.zeros(len(order), np.int64)
    left, who = lengths.copy(), np.flatnonzero(lengths)
    while len(who):
        piece = back[base[who] + left[who]]
        one = data[start[who] + left[who] - 1]
        steps.append((who, np.where(piece < 0, pieces.byte_ids[one], pieces.ids[piece])))
        counts[who] += 1
        left[who] -= np.where(piece < 0, 1, table.length[piece])
        who = who[left[who] > 0]
    number = np.zeros(len(order), np.int64)
    number[order] = counts
    ends = np.cumsum(number)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
    for k, (who, found) in enumerate(steps):
        ids[ends[order[who]] - k - 1] = found
    return ids, number


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + count]`` of all rows."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


def encode(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts, one after the other, and their number per text.

    Like the model's own encoder, this puts one space before a text that is not empty. No piece
    spans the start of a run of spaces or a line end, so each such word is segmented once.
    """
    data, offsets = flat(texts)
    filled = offsets[1:] > offsets[:-1]
    data = np.insert(data, offsets[:-1][filled], _SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    first = np.zeros(len(data), dtype=bool)
    space, line = data == _SPACE, data == _LINE
    first[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    first[offsets[:-1][filled]] = True
    starts = np.flatnonzero(first)
    cuts = pa.array(np.append(starts, len(data)).astype(np.int32))
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, cuts.buffers()[1], pa.py_buffer(data)])
    coded = words.dictionary_encode()
    ids, counts = _segment(pieces, *flat(coded.dictionary))
    codes = coded.indices.to_numpy()
    number = counts[codes]
    total = np.concatenate([[0], np.cumsum(number)])
    per_text = np.diff(total[np.searchsorted(starts, offsets)])
    return _gather(ids, (np.cumsum(counts) - counts)[codes], number), per_text


def decode(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts whose pieces are ``ids``, ``counts`` of them for each text."""
    size = int(max(pieces.ids.max(), pieces.byte_ids.max())) + 1
    surface = [b""] * size
    for number, text in zip(pieces.ids, pieces.texts, strict=True):
        surface[number] = text
    for byte, number in enumerate(pieces.byte_ids):
        surface[number] = bytes([byte])
    length = np.array([len(x) for x in surface], np.int64)
    every = np.frombuffer(b"".join(surface), np.uint8)
    data = _gather(every, (np.cumsum(length) - length)[ids], length[ids])
    total = np.concatenate([[0], np.cumsum(length[ids])])
    offsets = total[np.concatenate([[0], np.cumsum(counts)])]
    filled = offsets[1:] > offsets[:-1]
    data = np.delete(data, offsets[:-1][filled])
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _encode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in arrow_text.slices(batches, "text"):
        texts = batch.column("text")
        ids, counts = encode(pieces, texts)
        back = decode(pieces, ids, counts)
        same = np.array(back.equals(texts)) if not texts.null_count else None
        restored = (pa.array(np.ones(len(texts), dtype=bool)) if same is not None and same
                    else pa.compute.equal(back, texts.fill_null("")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), arrow_text.list_array(pa.array(ids), counts), restored],
            names=["doc_id", "n_tokens", "token_ids", "restored"])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text with the pieces of the SentencePiece model file ``model``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Only Spark's driver reads the file.
    A null or empty text has no tokens. Characters without a piece become byte pieces, so decoding
    gives back every text exactly.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored``: whether decoding the tokens
    gave the text (the empty text for null).
    """
    pieces = read_pieces(model)
    pieces.automaton  # built once, here, and sent to the tasks with the pieces
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, pieces=pieces),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids array<int>, restored boolean")
