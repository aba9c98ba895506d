"""Aligning the tokens of two tokenizers over whole texts.

Byte offsets where a token of both tokenizers ends cut them into groups, and
all tokens of one group are linked.  How many documents hold a link tells which
token of the second vocabulary stands best for one of the first.

Fragments
    A stretch of text that was cut anywhere is a fragment: an open beginning,
    closed groups, and an open end.  The open parts reach to the first and from
    the last place where both tokenizers surely begin a token, a single space that
    something visible follows.  Two neighbouring fragments join into one, by encoding
    only what was open between them, and it does not matter which are joined first.
    Very long texts are cut into chunks that tasks encode side by side, and
    their fragments are joined level by level.  Other texts are a single fragment.

Counting
    Links are counted by document.  The counts of the most frequent links, a
    table of bounded size, travel to all tasks; rarer links look theirs up in a
    join, so no link that many documents hold is a key of a shuffle.

Defined results: null and empty texts have no tokens, nor has a text that the
second tokenizer can't give back; repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.byte_bpe import PIECES, cut_at, slices
from millrace.llm.common import read
from millrace.sources.storage import Materializer

#: File names of the two default vocabularies in the tokenizer folder: byte-level, and pieces with a byte fallback.
FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters from which a text is cut into chunks of that length.
CHUNK = 1 << 16
#: Neighbouring fragments joined at a time.
JOINED = 16
#: Links whose counts travel to all tasks.
FREQUENT_LINKS = 1 << 19
#: Distinct runs of text, and bytes of their groups, from which a Python worker forgets those not met since it last forgot.
REMEMBERED_RUNS, REMEMBERED_BYTES = 250_000, 64 << 20
#: Longer runs are seldom met again and forgotten each time.
LONGEST_REMEMBERED = 64
#: Runs encoded at a time.
RUNS_TOGETHER = 20_000

# Both tokenizers begin a token at a single space that something visible follows.
_BREAK = re.compile(r"(?<=[^ ]) (?=\S)")
_BLANK_AFTER_SPACE = re.compile(r" (?:\s|\Z)")
#: Stands for the groups of a run that the second tokenizer can't give back.
_LOST = b"!"


def runs_of(text: str) -> list[str]:
    """``text`` cut where both tokenizers begin a token, without the space that each part but the first starts with."""
    return text.split(" ") if text[:1] != " " and _BLANK_AFTER_SPACE.search(text) is None else _BREAK.split(text)


class Groups(NamedTuple):
    """Groups in order, each closed by ``;``, and the links in them.

    A group lists the ids of the first tokenizer, separated by commas, then
    after ``|`` those of the second, separated by points.
    """

    text: bytes
    links: bytes


class Fragment(NamedTuple):
    """Open beginning, closed groups and open end of some text; without ``closed``, all of it is in ``head``."""

    head: str
    closed: Groups | None
    tail: str


class Aligner:
    """Encodes texts with both tokenizers, one leading space added, and groups their tokens."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = json.loads(first)
        added = {t["id"] for t in vocabulary["added_tokens"]}
        letters = {c: b for b, c in enumerate(_byte_letters())}
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocabulary["model"]["vocab"].items() if i not in added}
        ranks = {token: i for i, token in tokens.items()}
        self.first = tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.size = len(pieces)
        self.first_bytes = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        self.second_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            pa.binary(),
        )
        # Ids with the sign that follows them: inside their half of a group, and at its end.
        self.names = pa.array([f"{i}{end}" for end in ",|.;" for i in range(max(len(pieces), max(tokens) + 1))], pa.binary())
        #: Place of each known run in the arrays of groups and links.
        self.places: dict[str, int] = {}
        self.texts = self.links = pa.array([], pa.binary())
        self.used = np.zeros(0, bool)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers; nothing where either's bytes differ from the text's."""
        found, whole = [], (" " + text).encode()
        for ids, of in ((self.first.encode_ordinary(" " + text), self.first_bytes), (self.second.encode(text), self.second_bytes)):
            ids = np.array(ids, np.int64)
            _, ends, letters = of.take(pa.array(ids)).buffers()
            ends = np.frombuffer(ends, np.int32)[1 : len(ids) + 1]
            if letters.to_pybytes()[: ends[-1]] != whole:
                return None
            found += [ids, ends]
        return tuple(found)

    def _align(self, runs: list[str]) -> tuple[pa.Array, pa.Array]:
        """Groups and links of each run; joined by spaces, ``runs`` must be cut by :func:`runs_of` in the same places."""
        found = self._tokens(" ".join(runs))
        if found is None:
            if len(runs) == 1:
                return pa.array([_LOST], pa.binary()), pa.array([b""], pa.binary())
            half = len(runs) // 2
            return tuple(map(pa.concat_arrays, zip(self._align(runs[:half]), self._align(runs[half:]))))
        a, a_end, b, b_end = found
        shared = np.intersect1d(a_end, b_end)
        # Group of each token, and how many of each tokenizer a group has.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        n_a, n_b = np.bincount(a_group, minlength=len(shared)), np.bincount(b_group, minlength=len(shared))
        a_last = np.append(a_group[1:] != a_group[:-1], True)
        b_last = np.append(b_group[1:] != b_group[:-1], True)
        width = len(self.names) // 4
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        _, name_ends, text = self.names.take(pa.array(np.concatenate([a + width * a_last, b + width * (2 + b_last)])[order])).buffers()
        # Each token of the first with all of the second in its group.
        times = n_b[a_group]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        partner = b[np.repeat((np.cumsum(n_b) - n_b)[a_group], times) + nth]
        links = np.repeat(a, times) * self.size + partner
        # Runs end where groups do.
        lengths = np.fromiter((len(r) if r.isascii() else len(r.encode()) for r in runs), np.int64, len(runs))
        closed = np.searchsorted(shared, np.cumsum(lengths + 1))
        text_ends = np.frombuffer(name_ends, np.int32)[np.cumsum(n_a + n_b)[closed]]
        return cut_at(text, text_ends), cut_at(links, 8 * np.cumsum(n_a * n_b)[closed])

    def _forget(self) -> None:
        kept = {run: i for run, i in self.places.items() if self.used[i] and len(run) <= LONGEST_REMEMBERED}
        places = pa.array(kept.values(), pa.int64())
        self.texts, self.links = self.texts.take(places), self.links.take(places)
        self.places, self.used = dict(zip(kept, range(len(kept)))), np.zeros(len(kept), bool)

    def learn(self, runs: set[str]) -> None:
        """Remember the groups of all ``runs``."""
        if len(self.places) > REMEMBERED_RUNS or self.texts.nbytes + self.links.nbytes > REMEMBERED_BYTES:
            self._forget()
        plain, odd = [], []
        for run in runs.difference(self.places):
            (plain if run and run[-1] != " " and not run[0].isspace() else odd).append(run)
        parts = [plain[i : i + RUNS_TOGETHER] for i in range(0, len(plain), RUNS_TOGETHER)] + [[run] for run in odd]
        if parts:
            texts, links = zip(*map(self._align, parts))
            self.texts, self.links = pa.concat_arrays([self.texts, *texts]), pa.concat_arrays([self.links, *links])
            self.places.update(zip(chain(plain, odd), range(len(self.places), len(self.texts))))
            self.used = np.append(self.used, np.zeros(len(plain) + len(odd), bool))

    def groups(self, texts: list[list[str]]) -> list[Groups]:
        """The groups of each text, given as its runs."""
        self.learn(set().union(*texts))
        sizes = [len(runs) for runs in texts]
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
        self.used[places] = True
        row_ends = np.cumsum([0, *sizes])
        found = []
        for known in (self.texts, self.links):
            _, ends, data = known.take(pa.array(places)).buffers()
            ends = np.frombuffer(ends, np.int32)[row_ends].tolist() if len(places) else [0] * len(row_ends)
            data = data.to_pybytes() if data else b""
            found.append([data[i:j] for i, j in zip(ends, ends[1:])])
        return [Groups(*x) for x in zip(*found)]

    def join(self, fragments: list[Fragment]) -> Fragment:
        """Neighbouring fragments as one."""
        head, closed, between = None, [], ""
        for part in fragments:
            between += part.head
            if part.closed is not None:
                runs = runs_of(between)
                if head is None:
                    head = runs.pop(0)
                closed += [*self.groups([runs]), part.closed]
                between = part.tail
        runs = runs_of(between)
        if head is None:
            head = runs.pop(0)
            if not runs:
                return Fragment(head, None, "")
        *runs, tail = runs
        return Fragment(head, _joined([*closed, *self.groups([runs])]), tail)

    def close(self, fragment: Fragment) -> Groups:
        """All groups of a whole text."""
        if fragment.closed is None:
            return self.groups([[fragment.head]])[0]
        first, last = self.groups([[fragment.head], [fragment.tail]])
        return _joined([first, fragment.closed, last])


def _joined(parts: list[Groups]) -> Groups:
    return Groups(*map(b"".join, zip(*parts)))


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else U+0100 and on."""
    hidden = [*range(33), *range(127, 161), 173]
    return "".join(chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256))


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


#: What is known of a whole text: tokens of both tokenizers, groups, links, a digest of the groups, and the distinct links.
ALIGNED = {
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "n_links": pa.int64(),
    "groups_sha256": pa.string(),
    "links": pa.list_(pa.int64()),
    "times": pa.list_(pa.int32()),
}
_ALIGNED_TYPE = from_arrow_type(pa.struct([*ALIGNED.items()]))


def _facts(whole: list[Groups]) -> pa.Array:
    """What is kept of the groups of whole texts: counts, a digest, and the distinct links with how often they occur."""
    rows = []
    for text, links in whole:
        if _LOST in text or not text:
            rows.append((0, 0, 0, 0, "", [], []))
            continue
        distinct, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
        n = text.count(b";")
        digest = hashlib.sha256(text[:-1].replace(b".", b",")).hexdigest()
        rows.append((n + text.count(b","), n + text.count(b"."), n, len(links) // 8, digest, distinct, times.astype(np.int32)))
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(ALIGNED.values())]
    return pa.StructArray.from_arrays(columns, [*ALIGNED])


class Vocabularies(NamedTuple):
    """Contents of the two vocabulary files, which travel to the executors with the functions."""

    first: str
    second: bytes

    def second_size(self) -> int:
        """Number of ids of the second vocabulary."""
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.second).get_piece_size()

    def align(self, text: Column) -> Column:
        """Tokens, groups and links of whole texts, as a struct of :data:`ALIGNED`."""

        def aligned(texts: pa.Array) -> pa.Array:
            aligner, parts = _aligner(*self), []
            for part in slices(texts):
                parts.append(_facts(aligner.groups([runs_of(t) if t else [] for t in part.to_pylist()])))
            return pa.concat_arrays(parts)

        return F.arrow_udf(aligned, _ALIGNED_TYPE)(text)

    def joined(self, fragments: Column) -> Column:
        """One fragment from an array of neighbouring ones."""

        def join(lists: pa.Array) -> pa.Array:
            parts = [_aligner(*self).join([_fragment(f) for f in row]) for row in lists.to_pylist()]
            return pa.array([(p.head, p.closed and p.closed.text, p.closed and p.closed.links, p.tail) for p in parts], _FRAGMENT)

        return F.arrow_udf(join, "struct<head:string,groups:binary,links:binary,tail:string>")(fragments)

    def closed(self, fragment: Column) -> Column:
        """What :meth:`align` gives, from the fragment of a whole text."""

        def close(parts: pa.Array) -> pa.Array:
            return _facts([_aligner(*self).close(_fragment(f)) for f in parts.to_pylist()])

        return F.arrow_udf(close, _ALIGNED_TYPE)(fragment)


_FRAGMENT = pa.struct([("head", pa.string()), ("groups", pa.binary()), ("links", pa.binary()), ("tail", pa.string())])


def _fragment(row: dict) -> Fragment:
    return Fragment(row["head"], None if row["groups"] is None else Groups(row["groups"], row["links"]), row["tail"])


def vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST), encoding="utf-8") as first, open(os.path.join(folder, SECOND), "rb") as second:
        return Vocabularies(first.read(), second.read())


def align_long(docs: DataFrame, tokens: Vocabularies, tables: Materializer, chunk: int) -> DataFrame:
    """``doc_id, aligned`` of long texts: chunks are encoded by many tasks and their fragments joined level by level."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cut = numbered.select("*", F.posexplode(starts).alias("place", "start"))
    chunks = tables(cut.select("row", "doc_id", "place", F.substring("text", F.col("start") + 1, F.lit(chunk)).alias("text")))
    most = chunks.agg(F.max("place")).first()[0]
    single = F.struct(F.col("text").alias("head"), F.lit(None).cast("binary").alias("groups"), F.lit(None).cast("binary").alias("links"), F.lit("").alias("tail"))
    parts = chunks.repartition("row", "place").select("row", "doc_id", "place", tokens.joined(F.array(single)).alias("part"))
    while most:
        most //= JOINED
        near = parts.groupBy("row", "doc_id", F.floor(F.col("place") / JOINED).alias("place"))
        ordered = near.agg(F.sort_array(F.collect_list(F.struct("place", "part"))).alias("parts"))
        parts = ordered.select("row", "doc_id", "place", tokens.joined(F.col("parts.part")).alias("part"))
    return parts.select("doc_id", tokens.closed(F.col("part")).alias("aligned"))


def align_documents(docs: DataFrame, tokens: Vocabularies, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and :data:`ALIGNED` for every row of ``docs``, with a number ``row`` for each; written as a table."""
    tables = Materializer(docs.sparkSession, "alignment")
    docs = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > chunk
    short = docs.filter(~long).select("doc_id", tokens.align(F.col("text")).alias("aligned"))
    both = short.unionByName(align_long(docs.filter(long), tokens, tables, chunk))
    return tables(both.select(F.monotonically_increasing_id().alias("row"), "doc_id", "aligned.*"))


def link_counts(aligned: DataFrame, size: int) -> DataFrame:
    """``link, n, best``: in how many documents each link occurs, and whether no link of its first id is in more.

    ``size`` is the number of ids of the second vocabulary.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    counts = Materializer(aligned.sparkSession, "links")(counts.withColumn("id", F.expr(f"link div {size}")))
    # At most one row for each id of the first vocabulary.
    highest = counts.groupBy("id").agg(F.max("n").alias("highest"))
    return counts.join(F.broadcast(highest), "id").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def frequent_links(counts: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The links of the highest counts, ``most`` at most, and the count above which a link is among them."""
    steps = counts.groupBy(F.ceil(8 * F.log2("n")).alias("step")).agg(F.count(F.lit(1)).alias("links"), F.max("n").alias("n"))
    taken, above = 0, None
    for step in steps.orderBy(F.desc("step")).collect():  # a few hundred steps
        taken += step.links
        if taken > most:
            above = step.n
            break
    return counts.filter(F.col("n") > F.lit(above or 0)), above or 0


def score_links(aligned: DataFrame, size: int, most: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` without its links but with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is
    how many of them have the highest count of their first id.
    """
    counts = Materializer(aligned.sparkSession, "counts")(link_counts(aligned, size))
    frequent, above = frequent_links(counts, most)
    table = frequent.orderBy("link").toArrow()
    links, n, best = (np.append(table[c].to_numpy(), 0) for c in ("link", "n", "best"))

    def look_up(lists: pa.Array, times: pa.Array) -> pa.Array:
        """Sums over the frequent links of each row, and the others with how often they occur."""
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lists)), sizes)
        link, often = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        at = np.searchsorted(links[:-1], link)
        found = (links[at] == link) & (at < len(links) - 1)
        sums = [np.bincount(row, often * found * v[at], len(lists)).astype(np.int64) for v in (best, n)]
        ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~found], minlength=len(lists)))).astype(np.int32))
        rest = [pa.ListArray.from_arrays(ends, pa.array(v[~found])) for v in (link, often)]
        return pa.StructArray.from_arrays([*map(pa.array, sums), *rest], ["n_best", "count_sum", "links", "times"])

    kind = "struct<n_best:bigint,count_sum:bigint,links:array<bigint>,times:array<bigint>>"
    scored = aligned.withColumn("_found", F.arrow_udf(look_up, kind)("links", "times")).drop("links", "times")
    scored = Materializer(aligned.sparkSession, "scored")(scored)
    rare = scored.select("row", F.explode(F.arrays_zip("_found.links", "_found.times")).alias("x"))
    rare = rare.select("row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    rare = rare.join(counts.filter(F.col("n") <= above), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    total = lambda known, more: (F.col(f"_found.{known}") + F.coalesce(more, F.lit(0))).alias(known)
    kept = [c for c in scored.columns if c not in ("row", "_found")]
    return scored.join(rare, "row", "left").select(*kept, total("n_best", "_best"), total("count_sum", "_sum"))


def document_alignments(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are in all documents."""
    tokens = vocabularies(folder)
    aligned = align_documents(read(spark, base_dir, "documents"), tokens)
    scored = score_links(aligned, tokens.second_size())
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
