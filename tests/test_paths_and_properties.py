"""Click paths, strong components and event properties against plain Python."""

import json
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np

from millrace.operators import graph, properties, visits
from millrace.plans import events as event_plans
from millrace.sources.tables import SCHEMAS, event_properties


def test_click_paths_equal_all_subsequences(spark):
    draw, lines, walks = np.random.default_rng(2), [], []
    for client in range(40):  # made-up visits of up to seven requests, a minute apart
        walk = draw.choice(["/a", "/b", "/c", f"/{client}"], draw.integers(1, 8)).tolist()
        walks.append(walk)
        for minute, url in enumerate(walk):
            lines.append(f'c{client} - - [02/Mar/2026:10:{minute:02}:00 +0000] "GET {url}?x={minute} HTTP/1.1" 200 1 "-" "-"')
    rows = [(i, "s", datetime(2026, 3, 2), text) for i, text in enumerate(lines)]
    log = spark.createDataFrame(rows + rows[:20], SCHEMAS["access_log"])
    want = Counter()
    for walk in walks:
        want.update({tuple(s) for n in range(2, 8) for s in combinations(walk, n)})
    for share in (0.05, 0.1, 0.9):
        got = {tuple(r.urls): (r.visits, r.share) for r in visits.frequent_click_paths(log, share).collect()}
        assert got == {s: (n, n / 40) for s, n in want.items() if n >= 2 and n / 40 >= share}
    assert visits.frequent_click_paths(log.limit(0)).collect() == []


def test_strong_components_equal_mutual_reach(spark):
    draw = np.random.default_rng(8)
    names = [f"n{i:02}" for i in range(40)]
    edges = {(names[a], names[b]) for a, b in draw.integers(0, 30, (42, 2))} | {(names[i], names[i + 1]) for i in range(32, 36)}
    reach = {n: {n} for n in names}
    while any(not reach[b] <= reach[a] for a, b in edges):
        for a, b in edges:
            reach[a] |= reach[b]
    groups = {n: [m for m in names if m in reach[n] and n in reach[m]] for n in names}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = graph.strongly_connected(nodes, spark.createDataFrame(sorted(edges), "src string, dst string")).collect()
    assert sorted(tuple(r) for r in got) == [(n, groups[n][0], len(groups[n])) for n in names]
    assert max(r.component_size for r in got) > 1


def strict(text):
    """The object that ``text`` holds, or None."""

    def pairs(found):
        if len(dict(found)) < len(found):
            raise ValueError("property named twice")
        return dict(found)

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=lambda c: 1 / 0)
    except (ValueError, TypeError, ZeroDivisionError):
        return None
    return value if isinstance(value, dict) else None


def expected_report(rows):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    found = {}
    for event_type, props in rows:
        for key, value in (strict(props) or {}).items():
            found.setdefault((event_type, key, kinds.get(type(value), "number")), []).append(value)
    number = lambda k, v, f: float(f(v)) if k[2] == "number" else None
    return {(*k, len(v), number(k, v, min), number(k, v, max)) for k, v in found.items()}


def test_property_report(spark, sf001):
    # Made-up properties, many of them broken on purpose.
    odd = [
        None, "", "{}", "[]", "3", '"x"', "null", '{"a":1}', '{"a":-2.5e3}', '{"a":"1"}', '{"a":null,"b":[1],"c":{"d":1}}', ' {"a":true} ',
        '{"a":1} x', '{"a":1},{"b":2}', '{"a":1}] [', '{"a":1}} {', '{"a":1,"a":2}', '{"b":{"x":1,"x":1}}', "{'a':1}", '{"a":NaN}', '{"a":01}', '{"é \\u00e9":1}', '{"":0}', '{"a":1,}',
    ]
    rows = [(i, "click" if i % 3 else None, text) for i, text in enumerate(odd * 2)]
    events = spark.createDataFrame(rows, "event_id bigint, event_type string, props string")
    assert {tuple(r) for r in properties.property_report(events).collect()} == expected_report([r[1:] for r in rows])
    aside = {r.event_id for r in properties.broken_properties(events).collect()}
    assert aside == {i for i, _, text in rows if strict(text) is None}
    stored = [(r.event_type, r.props) for r in event_properties(spark, sf001).collect()]
    assert {tuple(r) for r in event_plans.event_property_report(spark, sf001).collect()} == expected_report(stored)
