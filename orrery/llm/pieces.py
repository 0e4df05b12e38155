"""SentencePiece encoding and decoding with a unigram model.

A text is split into the pieces whose log scores add up highest (Viterbi).
Candidate pieces are found with a double-array trie, walked from every
character of a block of texts at once. Pieces hold white space only at their
start, so each word is solved by itself, and equal words of a block once.

White space is marked as in the model's pieces; characters that no piece
covers become byte pieces, a literal marker character too, so that decoding
gives back every text exactly. Null texts have null tokens; empty texts none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from orrery.llm.words import _powers, blocks, mix

MARKER = "▁"
LONG_WORD = 200  # longer words are solved one by one
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceModel:
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # per trie node, the piece that ends there, or -1
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    data: np.ndarray  # the pieces' bytes, one after the other
    starts: np.ndarray

    @classmethod
    def build(cls, pieces: list[str], scores: list[float], kinds: list[str]) -> PieceModel:
        """From pieces with log scores; a kind is normal, byte, unknown or control."""
        byte_ids = np.full(256, next((i for i, k in enumerate(kinds) if k == "unknown"), 0), np.int32)
        data, known = [], {}
        for i, (piece, kind) in enumerate(zip(pieces, kinds, strict=True)):
            if kind == "byte":
                byte_ids[int(piece[3:5], 16)] = i
                data.append(bytes([int(piece[3:5], 16)]))
            elif kind == "normal":
                text = piece.replace(MARKER, " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} has white space after other characters")
                data.append(text.encode())
                known[data[-1]] = i
            else:
                data.append(b"")
        base, check, piece = double_array(known)
        return cls(base, check, piece, np.array(scores, np.float64), max(map(len, known), default=0), byte_ids,
                   np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file. Merge ranks, which some hold for scores, are taken as ranks by frequency (Zipf)."""
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(read.get_piece_size())
        kinds = ["byte" if read.is_byte(i) else "unknown" if read.is_unknown(i) else
                 "control" if read.is_control(i) or read.is_unused(i) else "normal" for i in ids]
        scores = np.array([read.get_score(i) for i in ids])
        normal = np.array([k == "normal" for k in kinds])
        if normal.any() and np.array_equal(scores, np.round(scores)):
            scores = -np.log((1 - np.minimum(scores, 0)) * np.log(normal.sum() + 1))
        return cls.build([read.id_to_piece(i) for i in ids], scores.tolist(), kinds)


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie in two arrays: the child of node n by byte b is base[n] + b if check there is n."""
    children: dict[bytes, set[int]] = {b"": set()}
    for key in keys:
        for k in range(len(key), 0, -1):
            more = key[:k - 1] in children
            children.setdefault(key[:k], set())
            children.setdefault(key[:k - 1], set()).add(key[k - 1])
            if more:
                break
    size = 2 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    free, wide, queue = 256, 256, [(b"", 0)]  # first places to try for one child, and for several
    for prefix, node in queue:
        piece[node] = keys.get(prefix, -1)
        after = sorted(children[prefix])
        if not after:
            continue
        while used[free]:
            free += 1
        at = tried = (free if len(after) == 1 else max(free, wide)) - after[0]
        while any(used[at + b] for b in after):
            at += 1
        if at - tried > 100:  # too crowded to search again
            wide = at + after[0]
        base[node] = at
        for b in after:
            used[at + b], check[at + b] = 1, node
            queue.append((prefix + bytes([b]), at + b))
        if at + 600 > size:  # keep room for any byte behind the last node
            base, check, piece = (np.concatenate([x, np.full(size, fill, np.int32)]) for x, fill in ((base, 0), (check, -1), (piece, -1)))
            used += bytearray(size)
            size *= 2
    return base, check, piece


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encode(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts, and the texts' offsets."""
    encoded = [(" " + t).encode() if t else b"" for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.cumsum([0, *map(len, encoded)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[ends[:-1][np.diff(ends) > 0]] = True
    begins = np.flatnonzero(first)
    lengths = np.diff(begins, append=len(data))

    powers, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * powers[: len(data)])])
    hashes = mix((sums[begins + lengths] - sums[begins]) * inverse[begins])
    _, chosen, which = np.unique(hashes, return_index=True, return_inverse=True)
    tokens, offsets = solve(model, data[spans(begins[chosen], lengths[chosen])], lengths[chosen])

    counts = np.diff(offsets)[which]
    of_text = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begins, ends)]
    return tokens[spans(offsets[:-1][which], counts)], of_text


def solve(model: PieceModel, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of words that lie one after the other in ``data``."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    end_of = np.repeat(ends, lengths)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    char = np.diff(at, append=len(data))
    covered = np.zeros(len(data), bool)
    width = np.zeros(len(data), np.int64)
    width[at] = char

    froms, tos, ids = [], [], []
    place, node = at, np.zeros(len(at), np.int32)
    for depth in range(model.longest):
        inside = place + depth < end_of[place]
        place, node = place[inside], node[inside]
        after = model.base[node] + data[place + depth]
        fits = model.check[after] == node
        place, node = place[fits], after[fits]
        found = model.piece[node]
        hit = found >= 0
        froms.append(place[hit])
        tos.append(place[hit] + depth + 1)
        ids.append(found[hit])
        covered[place[hit & (width[place] == depth + 1)]] = True
        if not len(place):
            break
    alone = at[~covered[at]]
    begin = np.concatenate([*froms, alone])
    end = np.concatenate([*tos, alone + width[alone]])
    piece = np.concatenate([*ids, np.full(len(alone), -1, np.int32)])
    lowest = model.scores.min() - UNKNOWN_PENALTY
    score = np.where(piece >= 0, model.scores[piece], lowest)

    # best[p]: the highest score of a split that ends before byte p + 1 of the data; last[p]: its last piece
    best, last = np.full(len(data) + 1, -np.inf), np.zeros(len(data) + 1, np.int64)
    value_at_start = np.zeros(len(data), bool)
    value_at_start[starts] = True
    step = np.minimum(begin - np.repeat(starts, lengths)[begin], LONG_WORD).astype(np.int16)
    step[np.repeat(lengths > LONG_WORD, lengths)[begin]] = LONG_WORD
    order = np.argsort(step, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(step, minlength=LONG_WORD + 1))]).tolist()
    begin, end, piece, score = begin[order], end[order], piece[order], score[order]
    for k, (a, b) in enumerate(zip(bounds[:LONG_WORD], bounds[1:], strict=False)):
        # a word starts where another ends, so the first step doesn't read what was written there
        total = score[a:b] + best[begin[a:b]] if k else score[a:b]
        to = end[a:b]
        better = np.flatnonzero(total > best[to])
        to = to[better]
        best[to] = total[better]
        last[to] = better + a
    edges = bounds[LONG_WORD] + np.argsort(begin[bounds[LONG_WORD]:], kind="stable")
    if len(edges):
        reached: dict[int, float] = {}
        for e, s, t, worth, head in zip(edges.tolist(), begin[edges].tolist(), end[edges].tolist(), score[edges].tolist(),
                                        value_at_start[begin[edges]].tolist(), strict=True):
            total = worth + (0.0 if head else reached[s])
            if total > reached.get(t, -np.inf) or t not in reached:
                reached[t], last[t] = total, e

    # walk back from the words' ends
    word, place, chain = np.arange(len(lengths)), ends, []
    while len(word):
        edge = last[place]
        chain.append((word, edge))
        more = begin[edge] > starts[word]
        word, place = word[more], begin[edge][more]
    counts = np.bincount(np.concatenate([w for w, _ in chain]), minlength=len(lengths)) if chain else np.zeros(0, np.int64)
    bounds = np.cumsum(counts)
    path = np.zeros(bounds[-1] if len(bounds) else 0, np.int64)
    for back, (w, edge) in enumerate(chain):
        path[bounds[w] - 1 - back] = edge

    # characters without a piece turn into their bytes
    width_of = np.where(piece[path] >= 0, 1, end[path] - begin[path])
    tokens = np.repeat(piece[path], width_of)
    raw = np.repeat(piece[path] < 0, width_of)
    tokens[raw] = model.byte_ids[data[spans(begin[path], width_of)[raw]]]
    return tokens, np.concatenate([[0], np.cumsum(width_of)])[np.concatenate([[0], bounds])]


def decode(model: PieceModel, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
    """The texts that the tokens stand for; bytes that aren't UTF-8 become replacement characters."""
    lengths = np.diff(model.starts)[tokens]
    data = model.data[spans(model.starts[tokens], lengths)].tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield data[a + (data[a:a + 1] == b" "):b].decode("utf-8", "replace")


def encoded(model: PieceModel, text: Column, spark) -> Column:
    """A text's piece ids."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        tokens, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, block in blocks(texts.to_pylist()):
            ids, offsets = encode(shared.value, block)
            tokens.append(ids)
            counts.append(np.diff(offsets))
        ends = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens), pa.int32()), mask=texts.is_null())

    return run(text)


def decoded(model: PieceModel, tokens: Column, spark) -> Column:
    """The text that piece ids stand for."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(lists), 256):
            part = lists.slice(start, 256)
            ends = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
            out += decode(shared.value, part.flatten().to_numpy(), ends)
        return pa.array([None if gone else t for t, gone in zip(out, lists.is_null().to_pylist(), strict=True)], pa.string())

    return run(tokens)
