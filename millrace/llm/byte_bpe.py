"""Byte-level byte-pair encoding of whole texts with a ready-made table of ranks.

A text is cut into pieces by a split pattern, and each piece is merged by
itself: again and again the leftmost of the neighbouring parts whose union has
the lowest rank become one.  A segment tree over the byte positions of the
piece keeps the lowest rank and its place at the root, so a merge costs a few
updates of logarithmic length, also in a piece of a million bytes.

Most of a text is repeated words.  Texts are therefore first cut into runs,
before each single space that something visible follows, where a piece always
begins, and each distinct run is cut and merged once.  The new pieces of many
texts are merged side by side: their trees are rows of one array.

Defined results: null and empty texts have no tokens, repeated rows are
encoded alike, and other columns play no part.  Characters so new that only one
of two Unicode versions knows them as letters may fall into another piece than
with another regular expression library.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import read

#: File name of the default ranks in the tokenizer folder: base64 of a token's bytes, and its rank, on each line.
RANKS = "byte_bpe_50k.tiktoken"
#: How texts are cut for these ranks: contractions, letters, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct runs whose tokens a Python worker remembers before it forgets those not met since it last forgot.
REMEMBERED_RUNS = 250_000
#: Longer runs are seldom met again and not remembered.
LONGEST_REMEMBERED = 64
#: Pieces of more bytes are merged one at a time.
LONGEST_TOGETHER = 128
#: Bytes of text encoded at a time.
SLICE_BYTES = 4 << 20

#: Signs that often end a word and are a piece of their own there.
END_SIGNS = tuple(".,;:!?")

# A piece begins before a space with something visible behind it, whatever stands before.
_RUN_START = re.compile(r" (?=\S)")
_BLANK_AFTER_SPACE = re.compile(r" (?:\s|\Z)")


def runs_of(text: str) -> list[str]:
    """``text`` cut where pieces surely begin, without the space that each run but the first starts with.

    The first run is marked by a leading line feed.
    """
    runs = text.split(" ") if _BLANK_AFTER_SPACE.search(text) is None else _RUN_START.split(text)
    runs[0] = "\n" + runs[0]
    return runs


class PieceEncoder:
    """Encodes texts with one table of ranks; one per table and Python worker."""

    def __init__(self, ranks: bytes, pattern: str):
        import regex

        self.ranks = read_ranks(ranks)
        self.never = max(self.ranks.values()) + 1
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        made = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    made[left * (self.never + 1) + right] = rank
        #: Pairs of tokens that together are a token, in ascending order, and its rank.
        self.pairs = np.array([*sorted(made), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*map(made.get, sorted(made)), self.never], np.int32)
        #: Rank of each byte joined with each other.
        self.byte_pairs = self._joined(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).reshape(256, 256)
        self.cut = regex.compile(pattern).findall
        #: Place of each known run in the array of token ids, and which were met since the last time some were forgotten.
        self.places: dict[str, int] = {}
        self.codes, self.used = pa.array([], pa.binary()), np.zeros(0, bool)
        #: Tokens that merging does not give, though they are a piece of their own.
        self.whole: dict[str, int] = {}
        tokens = {t.decode(): i for t, i in self.ranks.items() if _is_text(t)}
        for (token, rank), code in zip(tokens.items(), self.merge(list(tokens)).to_pylist()):
            if code != rank.to_bytes(4, sys.byteorder):
                self.whole[token] = rank

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each token of ``left`` joined with that of ``right``; ``never`` where that is no token."""
        pair = left.astype(np.int64) * (self.never + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.never)

    def merge_together(self, letters: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Tokens that start at each position of some pieces, and -1 where none does.

        ``letters`` has a row for each piece: the tokens of its bytes, filled
        up with ``never``, which joins with nothing, to one more than a power
        of two.  ``joined`` has the ranks of all but the last with the next.
        """
        leaves = joined.shape[1]
        count, none = len(letters), self.never * leaves
        places = np.arange(leaves, dtype=np.int32)
        tree = np.empty((count, 2 * leaves), np.int32)
        tree[:, leaves:] = joined * leaves + places
        width = leaves
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        tree[:, 0] = none
        following = np.tile(np.arange(1, leaves + 2, dtype=np.int32), (count, 1)).ravel()
        before = np.tile(np.arange(-1, leaves, dtype=np.int32), (count, 1))
        before[:, 0] = leaves
        before, part, tree = before.ravel(), letters.ravel(), tree.ravel()
        row, root = np.arange(count), tree[1 :: 2 * leaves]
        while True:
            live = root < none
            row, root = row[live], root[live]
            if not len(row):
                break
            rank, i = root >> (leaves.bit_length() - 1), root & (leaves - 1)
            parts, nodes = row * (leaves + 1), row * (2 * leaves)
            here = parts + i
            gone = following[here]
            after, left = following[parts + gone], before[here]
            part[here], part[parts + gone] = rank, -1
            following[here], before[parts + after] = after, i
            joined = self._joined(np.concatenate([rank, part[parts + left]]), np.concatenate([part[parts + after], rank]))
            # Nothing stands before the first part: its neighbour is the place behind the piece, with no leaf.
            at = np.concatenate([leaves + gone, leaves + i, np.where(i > 0, leaves + left, leaves + gone)])
            value = np.concatenate([np.full(len(row), none, np.int32), joined * leaves + np.concatenate([i, left])])
            value[2 * len(row) :][i == 0] = none
            nodes = np.concatenate([nodes, nodes, nodes])
            tree[nodes + at] = value
            for _ in range(leaves.bit_length() - 1):
                below = nodes + (at & -2)
                at >>= 1
                tree[nodes + at] = np.minimum(tree[below], tree[below + 1])
            root = tree[row * (2 * leaves) + 1]
        return np.where(part == self.never, -1, part).reshape(count, leaves + 1)

    def merge_long(self, piece: bytes) -> bytes:
        """Token ids, four bytes each, of one piece: the same steps on a tree of its own."""
        rank_of, never, n = self.ranks.get, self.never, len(piece)
        leaves = 1 << (n - 1).bit_length()
        none = never * leaves
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            tree[leaves + i] = rank_of(piece[i : i + 2], never) * leaves + i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        following, before = list(range(1, n + 2)), list(range(-1, n + 1))
        while tree[1] < none:
            i = tree[1] & (leaves - 1)
            gone = following[i]
            after = following[i] = following[gone]
            before[after] = i
            changed = [(gone, none), (i, rank_of(piece[i : following[after]], never) * leaves + i if after < n else none)]
            if i:
                left = before[i]
                changed.append((left, rank_of(piece[left:after], never) * leaves + left))
            for leaf, value in changed:
                node = leaves + leaf
                tree[node] = value
                while node > 1:
                    value = min(value, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        ids, i = array("i"), 0
        while i < n:
            ids.append(self.ranks[piece[i : following[i]]])
            i = following[i]
        return ids.tobytes()

    def merge(self, pieces: list[str]) -> pa.Array:
        """Token ids, four bytes each, of every piece."""
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of characters
        ends = starts[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        sizes = np.diff(ends, prepend=0)
        tokens = np.append(self.bytes[data], np.int32(self.never))
        joined = np.append(self.byte_pairs[data[:-1], data[1:]], [np.int32(self.never)] * 2)
        if self.whole:
            sizes[[p in self.whole for p in pieces]] = 0
        alone = np.flatnonzero((sizes == 0) | (sizes > LONGEST_TOGETHER)).tolist()
        ids = [self.whole[p].to_bytes(4, sys.byteorder) if p in self.whole else self.merge_long(p.encode()) for p in map(pieces.__getitem__, alone)]
        order, codes, leaves = [np.array(alone, np.int64)], [pa.array(ids, pa.binary())], 1
        while leaves <= LONGEST_TOGETHER:
            chosen = np.flatnonzero((sizes > leaves // 2) & (sizes <= leaves))
            if len(chosen):
                places = np.arange(leaves + 1)
                inside = places < sizes[chosen, None]
                at = np.where(inside, (ends - sizes)[chosen, None] + places, len(data))
                made = self.merge_together(tokens[at], joined[np.where(inside[:, 1:], at[:, :-1], len(data))])
                stands = made >= 0
                order.append(chosen)
                codes.append(cut_at(made[stands], np.cumsum(4 * stands.sum(1))))
            leaves *= 2
        return pa.concat_arrays(codes).take(pa.array(np.argsort(np.concatenate(order))))

    def pieces_of(self, run: str) -> list[str]:
        """The pieces of a run as :func:`runs_of` gives it."""
        if run[-1:] in END_SIGNS and run[:-1].isalpha():
            return [" " + run[:-1], run[-1]]
        return self.cut(run[1:] if run[:1] == "\n" else " " + run)

    def learn(self, runs: set[str]) -> None:
        """Remember the tokens of all ``runs``."""
        if len(self.places) > REMEMBERED_RUNS:
            kept = {run: i for run, i in self.places.items() if self.used[i] and len(run) <= LONGEST_REMEMBERED}
            self.codes = self.codes.take(pa.array(kept.values(), pa.int64()))
            self.places, self.used = dict(zip(kept, range(len(kept)))), np.zeros(len(kept), bool)
        new = runs.difference(self.places)
        words = [run for run in new if run.isalpha()]
        others = list(new.difference(words))
        cut = list(map(self.pieces_of, others))
        pieces = [" " + word for word in words]
        pieces.extend(chain.from_iterable(cut))
        distinct = dict(zip(dict.fromkeys(pieces), count()))
        if not distinct:
            return
        found = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        _, ends, data = self.merge(list(distinct)).take(pa.array(found)).buffers()
        last = len(words) + np.cumsum([0, *map(len, cut)])
        run_ends = np.frombuffer(ends, np.int32)[np.append(np.arange(1, len(words) + 1), last[1:])]
        self.places.update(zip(chain(words, others), count(len(self.places))))
        self.codes = pa.concat_arrays([self.codes, cut_at(data, run_ends)])
        self.used = np.append(self.used, np.zeros(len(new), bool))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text."""
        runs = [runs_of(t) if t else [] for t in texts]
        self.learn(set().union(*runs))
        row_ends = np.cumsum([0, *map(len, runs)])
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(runs)), np.int64, row_ends[-1])
        self.used[places] = True
        _, ends, data = self.codes.take(pa.array(places)).buffers()
        if not len(places):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        ends = np.frombuffer(ends, np.int32)[row_ends] // 4
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(data, np.int32, ends[-1])))


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:  # part of a character
        return False


def cut_at(data, ends: np.ndarray) -> pa.Array:
    """Binary values that end at the bytes ``ends`` of ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> PieceEncoder:
    return PieceEncoder(ranks, pattern)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    by_rank = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([by_rank.get(i, b"") for i in range(max(by_rank) + 1)], pa.binary())


def slices(values: pa.Array, most: int = SLICE_BYTES):
    """``values`` in parts of about ``most`` bytes; one empty part if there are none."""
    sizes = np.cumsum(values.nbytes // max(len(values), 1) * np.ones(len(values), np.int64))
    starts = np.flatnonzero(np.diff(sizes // most, prepend=-1)).tolist() or [0]
    return [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]


def encode(text: Column, ranks: bytes, pattern: str = PIECES) -> Column:
    """Token ids of ``text`` as ``array<int>``; ``ranks`` is the content of the rank file."""

    def ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_encoder(ranks, pattern).encode(part.to_pylist()) for part in slices(texts)])

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ``ids`` stand for; empty for a null or empty array."""

    def contents(lists: pa.Array) -> pa.Array:
        parts = []
        for part in slices(lists):
            letters = _token_bytes(ranks).take(part.flatten())
            token_ends = np.frombuffer(letters.buffers()[1], np.int32)
            row_ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            ends = pa.py_buffer(token_ends[np.append(0, row_ends)].tobytes())
            parts.append(pa.Array.from_buffers(pa.binary(), len(part), [None, ends, letters.buffers()[2]]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(contents, "binary")(ids)


def rank_file(path: str | None = None) -> bytes:
    """Content of the rank file at ``path``, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def document_byte_tokens(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    ranks = rank_file(ranks_path)
    coded = read(spark, base_dir, "documents").select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
