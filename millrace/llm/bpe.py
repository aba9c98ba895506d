"""Byte-pair encoding of whole texts with a ready-made word-level vocabulary.

Encoding works on distinct words.  The words of a batch that were not seen
before form a trie, which is walked from its root, all nodes of one depth at a
time.  Every node gets the last token of the encoding of its prefix.  That
token follows from the ancestors alone: it is the suffix of the prefix that is
a token and may stand after the last token of what precedes it.  Shared
prefixes are thus encoded once, and a word's tokens are read off by stepping
back from its end.

Words and tokens are rows of letters here: a byte, or a byte plus 256 where a
word ends with it.

The vocabulary file is the JSON format of the ``tokenizers`` library, with a
suffix that marks the end of words.  Decoding follows that library for
vocabularies without a decoder: token strings joined by spaces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import in_slices, read

#: File name of the default vocabulary in the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose encodings a Python worker remembers; those not met for long are forgotten.
REMEMBERED_WORDS = 200_000
#: Letters up to which all words of a trie are walked together; few words are longer, and each goes on alone.
LEVELS = 256
#: Text whose letters need no composition and have one lower-case form each, and whose white space Python knows as such.
_SIMPLE = re.compile("[\\x01-\\x1b\\x20-\\u024f]*")
#: Pieces of lower-case text below U+0250: contractions, letters, single digits, other symbols.
_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\t-\r \x85\xa0]|_)+"
)

#: Marks special tokens among words; a capital letter, so no lower-cased word begins with it.
_SPECIAL = "S"

#: The byte that each letter from U+0100 on stands for: those without a visible letter of their own, in order.
_LETTER_BYTES = {256 + i: b for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Pairs of tokens for which it is remembered whether they may follow each other; a power of two.
_PAIRS = 1 << 20


class WordEncoder:
    """Encodes words by trie traversal; one per vocabulary and Python worker."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        content = json.loads(vocabulary)
        model = content["model"]
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        #: Cuts a text at its special tokens, which are found before it is normalized.
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.added = added
        #: Codes of the words that stand for special tokens, and of the empty word at either end of a text.
        self.special_codes = {_SPECIAL + str(i): array("i", [i]).tobytes() for i in added.values()} | {"": b""}
        end, ids = model["end_of_word_suffix"], model["vocab"]
        self.nothing = len(ids)  # stands before the first token
        self._read_merges([tuple(pair) for pair in model["merges"]], ids)
        self._read_tokens(ids, end)
        # The library only normalizes and cuts text here, so it gets no copy of the vocabulary.
        bare = {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        self.library = Tokenizer.from_str(json.dumps(content | bare))
        #: By a hash of a pair of tokens: twice the pair's number, plus one if they may follow each other.
        self.pairs = np.full(_PAIRS, -1)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def spaced(self, text: str) -> str:
        """``text`` normalized, with white space where it is cut at special tokens and white space, or finer."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return " ".join([_SPECIAL + str(self.added[part]) if i % 2 else self.spaced(part) for i, part in enumerate(parts)])
        if _SIMPLE.fullmatch(text):
            return text.lower()
        cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return " ".join(["\0" + piece for piece, _ in cut])  # already in byte letters

    def _read_merges(self, merges: list[tuple[str, str]], ids: dict[str, int]) -> None:
        pairs = np.array([(ids[left], ids[right]) for left, right in merges] or np.empty((0, 2)), np.int64)
        made = np.array([ids[left + right] for left, right in merges], np.int64)
        #: Rank and parts of the first merge that makes a token; single letters have rank -1.
        self.made = np.full(self.nothing + 1, -1)
        self.left, self.right = np.zeros((2, self.nothing + 1), np.int64)
        tokens, first = np.unique(made, return_index=True)
        self.made[tokens], self.left[tokens], self.right[tokens] = first, pairs[first, 0], pairs[first, 1]
        numbers = self._pair(pairs[:, 0], pairs[:, 1])
        # Ranks by number of the pair, and a last one that no pair has.
        order = np.argsort(numbers)
        self.merges, self.ranks = np.append(numbers[order], np.iinfo(np.int64).max), np.append(order, len(merges))
        #: Whether the text of a token is encoded as this one token: its parts are, and only merge with each other.
        self.whole = np.ones(self.nothing + 1, bool)
        self.whole[tokens] = self._hold(self.left[tokens], self.right[tokens], met=True)
        before = -1
        while before != (before := self.whole.sum()):
            self.whole[tokens] &= self.whole[self.left[tokens]] & self.whole[self.right[tokens]]

    def _read_tokens(self, ids: dict[str, int], end: str) -> None:
        """Number the beginnings of tokens and link each with its longest end that begins a token too."""
        self.lengths = np.zeros(self.nothing + 1, np.int64)
        ends_in = [-1]  # the token that a beginning is
        steps: dict[int, int] = {}  # 512 * beginning + letter: the beginning with this letter added
        for token, i in ids.items():
            body = token.removesuffix(end)
            letters = body.translate(_LETTER_BYTES).encode("latin-1")
            self.lengths[i], at = len(letters), 0
            for depth, letter in enumerate(letters, 1):
                step = 512 * at + letter + 256 * (depth == len(letters) and body != token)
                at = steps.setdefault(step, len(ends_in))
                if at == len(ends_in):
                    ends_in.append(-1)
            ends_in[at] = i
        shorter, longest, following = [0] * len(ends_in), ends_in[:], [0]
        self.next_token = np.full(self.nothing + 1, -1)
        children: list[list[tuple[int, int]]] = [[] for _ in ends_in]
        for step, to in steps.items():
            children[step >> 9].append((step & 511, to))
        for at in following:  # grows meanwhile, by depth
            for letter, to in children[at]:
                following.append(to)
                end_at = shorter[at]
                while end_at and 512 * end_at + letter not in steps:
                    end_at = shorter[end_at]
                shorter[to] = steps.get(512 * end_at + letter, 0) if at else 0
                if ends_in[to] < 0:
                    longest[to] = longest[shorter[to]]
                else:
                    self.next_token[ends_in[to]] = longest[shorter[to]]
        self.shorter, self.longest = np.array(shorter), np.array(longest)
        order = sorted(steps)
        self.steps, self.reached = np.array([*order, np.iinfo(np.int64).max]), np.array([*map(steps.get, order), 0])

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self.nothing + 1) + right

    def _hold(self, left: np.ndarray, right: np.ndarray, met: bool = False) -> np.ndarray:
        """Whether two tokens next to each other stay apart, for each pair; if ``met``, until both are complete.

        Merges are undone on both sides of the border, latest first.  The two
        tokens hold if the parts that met there never had an earlier merge than
        those that took them away from each other.
        """
        holds = np.ones(len(left), bool)
        at = np.flatnonzero(left != self.nothing)
        left, right = left[at], right[at]
        left_until = right_until = np.full(len(at), len(self.ranks))
        while len(at):
            number = self._pair(left, right)
            found = np.searchsorted(self.merges, number)
            rank = np.where(self.merges[found] == number, self.ranks[found], len(self.ranks))
            merged = (rank < left_until) & (rank <= right_until) & (not met)
            met = False
            holds[at[merged]] = False
            left_made, right_made = self.made[left], self.made[right]
            undo_left = left_made > right_made
            left_until, right_until = np.where(undo_left, left_made, left_until), np.where(undo_left, right_until, right_made)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            more = ~merged & ((left_made >= 0) | (right_made >= 0))
            at, left, right, left_until, right_until = (x[more] for x in (at, left, right, left_until, right_until))
        return holds

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the text of both tokens together is encoded as just these two, for each pair."""
        number = self._pair(left, right)
        slot = (number * 0x9E3779B97F4A7C1 >> 20) & (_PAIRS - 1)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != number)
        if len(new):
            known[new] = 2 * number[new] + (self.whole[right[new]] & self._hold(left[new], right[new]))
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _after(self, at: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The longest end that begins a token, after one more letter, for each of the ends ``at``."""
        reached = np.zeros(len(at), np.int64)
        todo = np.arange(len(at))
        while len(todo):
            step = 512 * at + letters[todo]
            found = np.searchsorted(self.steps, step)
            fits = self.steps[found] == step
            reached[todo[fits]] = self.reached[found[fits]]
            left = ~fits & (at > 0)
            todo, at = todo[left], self.shorter[at[left]]
        return reached

    def _walk_alone(self, letters: list[int], last: list[int], end: int, after: dict, follows: dict) -> None:
        """Add the last token up to each of ``letters`` to ``last``; ``end`` is the longest end before them.

        ``after`` and ``follows`` remember what was found for single letters and pairs.
        """
        for letter in letters:
            step = end, letter
            if step not in after:
                after[step] = int(self._after(np.array([end]), np.array([letter]))[0])
            end = after[step]
            token = int(self.longest[end])
            while True:
                pair = last[len(last) - int(self.lengths[token])], token
                if pair not in follows:
                    follows[pair] = bool(self._may_follow(*np.array(pair)[:, None])[0])
                if follows[pair]:
                    break
                token = int(self.next_token[token])
            last.append(token)

    def learn(self, pieces: set[str]) -> None:
        """Encode ``pieces`` and remember them.

        The trie is held as its words in sorted order, in which those that
        share a node are neighbours.
        """
        if not pieces:
            return
        words = sorted((p[1:].translate(_LETTER_BYTES).encode("latin-1") if p[0] == "\0" else p.encode(), p) for p in pieces)
        sizes = np.array([len(letters) for letters, _ in words])
        # One place before each word and one for each of its letters.
        starts = np.cumsum(sizes + 1) - sizes - 1
        letters = np.frombuffer(b"\0" + b"\0".join([w for w, _ in words]), np.uint8).astype(np.int64)
        letters[starts + sizes] += 256
        last = np.full(len(letters), self.nothing)  # last token of the word up to each letter
        here, sizes_here = starts, sizes  # words that reach the current depth
        node, ends = np.zeros(len(words), np.int64), np.zeros(1, np.int64)
        for depth in range(1, min(sizes.max(), LEVELS) + 1):
            if depth > 1:
                longer = sizes_here >= depth
                here, sizes_here, node = here[longer], sizes_here[longer], node[longer]
            letter = letters[here + depth]
            new = np.ones(len(here), bool)
            new[1:] = (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])
            place = here[new] + depth
            ends = self._after(ends[node[new]], letter[new])
            node = np.cumsum(new) - 1
            tokens = self.longest[ends]
            todo = np.arange(len(tokens))
            while len(todo):
                token = tokens[todo]
                if token.min() < 0:
                    raise ValueError("the vocabulary has no token for a letter")
                todo = todo[~self._may_follow(last[place[todo] - self.lengths[token]], token)]
                tokens[todo] = self.next_token[tokens[todo]]
            last[here + depth] = tokens[node]
        after, follows = {}, {}
        for start, size, end in zip(here, sizes_here, ends[node]):
            if size > LEVELS:
                found = last[start : start + LEVELS + 1].tolist()
                self._walk_alone(letters[start + LEVELS + 1 : start + size + 1].tolist(), found, int(end), after, follows)
                last[start : start + size + 1] = found
        kept = np.zeros(len(last), bool)
        at, starts_left = starts + sizes, starts
        while len(at):
            kept[at] = True
            at = at - self.lengths[last[at]]
            more = at > starts_left
            at, starts_left = at[more], starts_left[more]
        codes = last[kept].astype(np.int32).tobytes()
        bounds = (4 * np.append(0, np.cumsum(kept)[starts + sizes])).tolist()
        self.known.update((piece, codes[a:b]) for (_, piece), a, b in zip(words, bounds, bounds[1:]))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text; null texts have none."""
        cut = pc.utf8_split_whitespace(pa.array([self.spaced(t) if t else "" for t in texts], pa.string()))
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {}, self.known
        self.known.update(self.special_codes)
        new, known = self._unknown(set(distinct)), self.known
        # Words of letters only are one piece, as are those that the library cut.
        parted = {word: _PIECES.findall(word) for word in new if not (word.isalpha() or word[0] == "\0")}
        self.learn(new.difference(parted) | self._unknown(set().union(*parted.values())))
        known.update((word, b"".join([known[p] for p in pieces])) for word, pieces in parted.items())
        codes = [known[word] for word in distinct]
        ends = np.cumsum([0, *(len(c) // 4 for c in codes)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), np.int32))).take(words.indices)
        # Each text's tokens end where those of its last word do.
        return pa.ListArray.from_arrays(ids.offsets.take(cut.offsets), ids.values)

    def _unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` that are not remembered; what is about to be forgotten is kept if it is among them."""
        new = words.difference(self.known)
        again = {w for w in new if w in self.older}
        self.known.update((w, self.older[w]) for w in again)
        return new - again


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


@lru_cache(maxsize=2)
def _token_strings(vocabulary: str) -> np.ndarray:
    model = json.loads(vocabulary)
    ids = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    strings = np.full(max(ids.values()) + 1, "", object)
    for token, i in ids.items():
        strings[i] = token
    return strings


def vocabulary_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _ids(texts: pa.Array, vocabulary: str) -> pa.Array:
    return _encoder(vocabulary).encode(texts.to_pylist())


def _decoded(lists: pa.Array, vocabulary: str) -> pa.Array:
    strings = _token_strings(vocabulary)[lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)]
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    starts = np.concatenate([[0], ends[:-1]])
    return pa.array([" ".join(strings[a:b].tolist()) for a, b in zip(starts, ends)], pa.string())


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of ``text`` as ``array<int>``; null and empty texts give an empty array.

    ``vocabulary`` is the content of the vocabulary file, which travels to the
    executors with the function.
    """
    return F.arrow_udf(in_slices(lambda texts: _ids(texts, vocabulary)), "array<int>")(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of token ``ids``, special tokens included; empty for an empty or null array."""
    return F.arrow_udf(in_slices(lambda lists: _decoded(lists, vocabulary)), "string")(ids)


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """Struct of the token ``ids`` of ``text``, as by :func:`encode`, and the text ``decoded`` from them.

    Both in one step: :func:`decode` on the column of :func:`encode` may make
    Spark encode every text twice.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary)], ["ids", "decoded"])

    return F.arrow_udf(in_slices(both), "ids array<int>, decoded string")(text)


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, output: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of its ``text`` in column ``output`` (replaced if it exists).

    If ``decoded`` is given, the column of that name gets the text decoded from the ids.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if decoded is None:
        return docs.withColumn(output, encode(F.col("text"), vocabulary_text(path)))
    coded = encode_and_decode(F.col("text"), vocabulary_text(path))
    return docs.withColumns({output: coded["ids"], decoded: coded["decoded"]})


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary_path, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
