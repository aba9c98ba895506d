"""Conversation repair against a plain search over all edits, on made-up conversations."""

import hashlib
import heapq
import re

import numpy as np

from millrace.llm import repair

TEXTS = ["Fine.", "Yes!", "Cut off", "", " \n", "Why?  ", "Fine."]
ROLES = ["user", "assistant", "system", "user", "assistant", None, "tool"]


def conversation(seed, n):
    draw = np.random.default_rng(seed)
    return [(int(i), str(draw.choice(TEXTS)) + (f" {i}." if draw.random() < 0.7 else ""), ROLES[draw.integers(0, 7)]) for i in range(n)]


def faults_of(rows):
    seen, out = set(), []
    for _, text, role in rows:
        text, role = text or "", role or ""
        bare = text.rstrip(" \t\n\r\v\f")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(rows, faults):
    """Lowest cost, then first edits, by Dijkstra's search; states are turns used up and roles so far."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, kept = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, "\n".join(kept)
        if (i, last) in done:
            continue
        done.add((i, last))
        nexts = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = nexts[-1]
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(heap, (cost + 2, edits + "I", i, new, (*kept, name + ":")))
        if i < len(rows):
            _, text, role = rows[i]
            text, role = text or "", role or ""
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, kept))
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", i + 1, new, (*kept, f"{name}:{text}")))
                if role[:1] and role[:1] in nexts:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role[0], (*kept, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark):
    talks = {i: conversation(i, n) for i, n in enumerate([1, 2, 3, 5, 8, 13] * 12)}
    talks[500] = conversation(500, 400)
    talks[501] = [(i, f"Same turn {i}.", "user") for i in range(150)]
    talks[502] = [(i, "Again.", "user") for i in range(90)]
    talks[503] = [(None, "Two.", "assistant"), (None, "One.", "user")]  # in order of role
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, text, role in talk]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string").repartition(4)
    faults = repair.find_faults(turns)
    for block in (7, 4096):
        plans = repair.plan_repairs(faults, block)
        digests = {r.conv_id: r.repaired_sha256 for r in repair.text_digests(repair.repaired_turns(faults, plans)).collect()}
        got = {r.conv_id: r for r in repair.conversation_reports(faults, plans).collect()}
        assert set(got) == set(talks)
        for c, talk in talks.items():
            found, r = faults_of(talk), got[c]
            cost, edits, text = cheapest(talk, found)
            assert (r.cost, r.audit, digests[c]) == (cost, edits, hashlib.sha256(text.encode()).hexdigest()), c
            assert [r.blank, r.duplicate, r.truncated] == [found.count(k) for k in ("blank", "duplicate", "truncated")]
            initials = [(role or "-")[0] for _, _, role in talk]
            assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), c
            assert r.gaps == 0
            roles = "".join(t[0] for t in re.findall("^(user|assistant|system)(?=:)", text, re.M))
            assert re.fullmatch("(s?(ua)+)?", roles)


def test_gaps_and_empty_table(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(1, 3, "user", "Hi."), (1, 9, "assistant", "Hi!"), (1, 9, "assistant", "Ho!"), (None, 1, "user", "a.")], schema)
    for part, want in ((turns, {(1, 5), (None, 0)}), (turns.limit(0), set())):
        faults = repair.find_faults(part)
        plans = repair.plan_repairs(faults)
        assert {(r.conv_id, r.gaps) for r in repair.conversation_reports(faults, plans).collect()} == want
        assert repair.text_digests(repair.repaired_turns(faults, plans)).count() == len(want)
