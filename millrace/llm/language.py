"""Language of a text by spans of words.

Every word is scored for every language by the log-probabilities of its letter
trigrams.  Its script rules languages out that aren't written in it.  Viterbi's
algorithm then labels the words with the best sequence of languages, where
each change costs a penalty, so a text that mixes languages falls into spans.
The language that covers the most letters is the text's.

The trigram model is fitted on a bounded number of labelled texts a language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import read

#: Texts that the model of each language is fitted on: the smallest ids by hash.
TEXTS_PER_LANGUAGE = 2_000
#: Hash buckets for letter trigrams.
BUCKETS = 1 << 15
#: Log-probability that a change of language within a text costs.
SWITCH_PENALTY = 12.0
#: A language uses a script if at least this share of its letters belong to it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: First code points of script ranges; letters up to the next entry share a script.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao",
    0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer",
    0x1E00: "Latin", 0x1F00: "Greek", 0x3040: "Kana", 0x3130: "Hangul", 0x3400: "Han", 0xAC00: "Hangul", 0x20000: "Han",
}
_STARTS = np.array(list(SCRIPTS))
_NAMES = sorted(set(SCRIPTS.values()))
_SCRIPT = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
#: Letters scored, and cells of the path table held, at a time.
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of all letters: trigram bucket and script; of all words: first letter, text and place in it."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    kept = np.where(letter, points, 0).astype(np.uint64)
    before, after = np.append(np.uint64(0), kept[:-1]), np.append(kept[1:], np.uint64(0))
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (kept * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (after * np.uint64(0x165667B19E3779F9))
    at = np.flatnonzero(letter)
    buckets = ((mixed[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64) % BUCKETS
    first = np.flatnonzero(before[at] == 0)
    scripts = _SCRIPT[np.searchsorted(_STARTS, points[at], side="right") - 1]
    return buckets, scripts, first, np.searchsorted(ends, at[first], side="right"), at[first] - np.append(0, ends)[np.searchsorted(ends, at[first], side="right")]


class SpanLabeller:
    """The fitted model: log-probabilities by bucket and language, and the scripts of each language."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        self.scores = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
        used = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
        self.excluded = np.where(used | ~used.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

    def _path(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best language of each word; ``scores`` holds texts, longest first, one after another."""
        starts = np.append(0, np.cumsum(lengths)[:-1])
        longest, k = lengths[0], len(self.languages)
        back = np.zeros((longest, len(lengths), k), np.int16)
        best, own = np.zeros((len(lengths), k), np.float32), np.arange(k)
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        for i, n in enumerate(active):
            top = best[:n].argmax(axis=1)[:, None]
            switched = np.take_along_axis(best[:n], top, 1) - SWITCH_PENALTY
            stays = best[:n] >= switched
            back[i, :n] = np.where(stays, own, top)
            best[:n] = np.maximum(best[:n], switched) + scores[starts[:n] + i]
        path = np.zeros(len(scores), np.int16)
        now = best.argmax(axis=1)
        for i in range(longest - 1, -1, -1):
            n = active[i]
            path[starts[:n] + i] = now[:n]
            now[:n] = back[i, np.arange(n), now[:n]]
        return path

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """Language, its share of the letters, and spans of each text."""
        out = [(UNKNOWN, 0.0, [])] * len(texts)
        buckets, scripts, first, text, place = _words([t.lower() if len(t.lower()) == len(t) else t for t in texts])
        if not len(first) or not self.languages:
            return out
        scores = np.add.reduceat(self.scores[buckets], first) + self.excluded[scripts[first]]
        letters = np.diff(np.append(first, len(buckets)))
        found, begins, lengths = np.unique(text, return_index=True, return_counts=True)
        order = np.argsort(-lengths, kind="stable")
        while len(order):
            fit = max(1, _CHUNK * 8 // (lengths[order[0]] * len(self.languages)))
            part, order = order[:fit], order[fit:]
            words = np.concatenate([np.arange(begins[i], begins[i] + lengths[i]) for i in part])
            path, end = self._path(scores[words], lengths[part]), 0
            for i in part:
                own, w = path[end : end + lengths[i]], slice(begins[i], begins[i] + lengths[i])
                end += lengths[i]
                share = np.bincount(own, letters[w], len(self.languages)) / letters[w].sum()
                cuts = np.append(0, np.flatnonzero(np.diff(own)) + 1)
                spans = [{"start": int(place[w][c]), "lang": self.languages[own[c]]} for c in cuts]
                out[found[i]] = (self.languages[share.argmax()], float(share.max()), spans)
        return out


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> SpanLabeller:
    """Fit a labeller on ``labelled`` (``doc_id, text, lang``); rows without a language are left out.

    Only counts by language and bucket, of bounded number, reach the driver.
    """
    named = labelled.filter("lang is not null and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = named.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= texts_per_language)
    chosen = named.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")

    def count(batches):
        for batch in batches:
            for lang, texts in batch.dropna().groupby("lang")["text"]:
                sums = np.zeros(BUCKETS + len(_NAMES), np.int64)
                for text in texts:
                    buckets, scripts, *_ = _words([text.lower()])
                    sums += np.bincount(np.append(buckets, scripts + BUCKETS), minlength=len(sums))
                cells = np.flatnonzero(sums)
                yield pd.DataFrame({"lang": lang, "cell": cells, "n": sums[cells]})

    counted = chosen.mapInPandas(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counted["cell"], counted["lang"].map(languages.index)] = counted["n"]
    return SpanLabeller(languages, table[:BUCKETS], table[BUCKETS:])


def language_spans(text: Column, labeller: SpanLabeller) -> Column:
    """``lang, score, spans`` of ``text``.

    ``score`` is the share of letters in spans of ``lang``; spans have the
    place of their first character and a language.  Null texts and texts
    without letters get ``und``, zero and no spans.
    """

    def label(texts: pa.Array) -> pa.Array:
        plain, out, held, size = texts.to_pylist(), [], [], 0
        for t in plain:
            held.append(t or "")
            size += len(held[-1])
            if size > _CHUNK:
                out += labeller.label(held)
                held, size = [], 0
        out += labeller.label(held) if held else []
        rows = [{"lang": a, "score": b, "spans": c} for a, b, c in out]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("lang", pa.string())]))
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", spans)]))

    return F.arrow_udf(label, "lang string, score double, spans array<struct<start: int, lang: string>>")(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash, is held out from fitting."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labeller = fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_spans(F.col("text"), labeller).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
