"""Token alignment against a plain version that encodes whole texts with the tokenizer libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from millrace.llm import alignment

# Made up for the tests: bits of text around which tokens end differently.
BITS = [*"ab.,!1é日²\n\t\0\x1c\x85 ​　", " ", " ", " ", "  ", "'s", "the", " token", "izer", "\r\n", "😀", "ing ", " .", "<s>"]


@pytest.fixture(scope="module")
def tokens():
    return alignment.vocabularies()


@pytest.fixture(scope="module")
def plain(tokens):
    """Groups of a text, each the ids of both tokenizers."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokens.first)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokens.second)
    letter = {c: b for b, c in enumerate(alignment._byte_letters())}

    def groups(text):
        if not text:
            return []
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_bytes = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return []
        ends = [np.cumsum([*map(len, x)]).tolist() for x in (a_bytes, b_bytes)]
        out, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            out.append(tuple([i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip((a, b), ends)))
            start = end
        return out

    return groups


def made_up_texts(seed, n, longest):
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(BITS, draw.integers(0, longest))) for _ in range(n)]


def as_text(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


def test_fragments_join_in_any_order(tokens, plain):
    aligner, draw = alignment.Aligner(*tokens), np.random.default_rng(4)
    for text in made_up_texts(5, 200, 40):
        if not text:
            continue
        cuts = sorted({0, len(text), *draw.integers(0, len(text) + 1, 5).tolist()})
        parts = [alignment.Fragment(text[i:j], None, "") for i, j in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            i = int(draw.integers(0, len(parts) - 1))
            parts[i : i + 2] = [aligner.join(parts[i : i + 2])]
        got = aligner.close(parts[0]).text
        assert got[:-1].replace(b".", b",").decode() == as_text(plain(text)), text


def test_documents_equal_the_plain_version(spark, tokens, plain, sf0001, monkeypatch):
    monkeypatch.setattr(alignment, "JOINED", 3)
    own = [None, "", " ", "▁", "a ▁ b", "x" * 3000, "word " * 900, "word " * 900, *made_up_texts(6, 60, 60)]
    own += [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(60).collect()]
    rows = [(None if i == 5 else i, t, "x") for i, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_best string").repartition(5)
    aligned = alignment.align_documents(docs, tokens, chunk=500)
    groups = [plain(t) for t in own]
    links = [Counter((a, b) for g in gs for a in g[0] for b in g[1]) for gs in groups]
    n = Counter(link for found in links for link in found)
    highest = Counter()
    for (a, _), count in n.items():
        highest[a] = max(highest[a], count)
    want = Counter()
    for (doc_id, _, _), gs, found in zip(rows, groups, links):
        best = sum(t for (a, b), t in found.items() if n[a, b] == highest[a])
        digest = hashlib.sha256(as_text(gs).encode()).hexdigest() if gs else ""
        sizes = [sum(len(g[side]) for g in gs) for side in (0, 1)]
        want[doc_id, *sizes, len(gs), found.total(), digest, best, sum(t * n[x] for x, t in found.items())] += 1
    for most in (0, 50, 10**6):  # all links rare, some, none
        got = alignment.score_links(aligned, tokens.second_size(), most)
        assert Counter(tuple(r) for r in got.collect()) == want


def test_empty_table(spark, tokens):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.score_links(alignment.align_documents(docs, tokens), tokens.second_size()).collect() == []
