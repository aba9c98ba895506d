"""Shared and rebuilt logs, spelling suggestions and recommendations against plain Python."""

import glob
import hashlib
import hmac
import os
import random
import tempfile
from collections import Counter, defaultdict
from urllib.parse import unquote

import pytest

from millrace.operators.recommendations import recommend_products
from millrace.operators.spelling import spelling_suggestions
from millrace.plans import logs


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("secret", ["open", "ключ" * 30])
def test_shared_log_holds_tokens_only(spark, base, secret):
    parsed = {r.log_id: r for r in logs.access_log_parse(spark, base).collect()}
    shared = logs.access_log_anonymize(spark, base, secret).collect()
    assert sorted(r.log_id for r in shared) == sorted(parsed)
    mac = lambda field, value: value and hmac.new(secret.encode(), f"{field}={value}".encode(), hashlib.sha256).hexdigest()
    for r in shared:
        p = parsed[r.log_id]
        assert (r.client, r.user_name) == (mac("client", p.client), mac("user_name", p.user_name))
        assert r.referer == (p.referer and p.referer.split("?")[0].split("#")[0])
        assert all(r[c] == p[c] for c in ("server", "request_time", "method", "path", "status", "bytes", "agent"))


def test_rebuilt_files_hold_their_lines_in_order(spark, base):
    root = os.path.join(tempfile.mkdtemp(prefix="server-logs-"), "out")
    want = defaultdict(list)
    for r in sorted(logs.server_log_rebuild(spark, base, root).collect(), key=lambda r: r.line_no):
        want[r.server, str(r.day)].append(r.line)
    found = {}
    for path in glob.glob(f"{root}/server=*/day=*/part-*"):
        server, day = (unquote(part.split("=", 1)[1]) for part in path.split("/")[-3:-1])
        assert (server, day) not in found, "one file each"
        with open(path, encoding="utf-8", newline="") as f:
            found[server, day] = f.read()
    assert found == {key: "".join(line + "\n" for line in lines) for key, lines in want.items()}


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé𝒳", k=rng.randint(1, 5))): rng.randint(1, 9) for _ in range(400)}
    counts |= {"x" * 3000: 1, "x" * 2999: 2, "x" * 1500 + "y" + "x" * 1499: 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(b) - len(a) > 1 or a == b:
            return False
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[at + (len(a) == len(b)) :] == b[at + 1 :]

    want = []
    for word, n in counts.items():
        better = [(-m, other) for other, m in counts.items() if m > n and near(word, other)]
        if better:
            m, other = min(better, key=lambda b: (b[0], b[1].encode()))
            want.append((word, n, other, -m))
    got = spelling_suggestions(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert spelling_suggestions(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_recommendations_follow_tastes(spark):
    # Made-up customers of four tastes: most of what each buys comes from a quarter of the products.
    rng = random.Random(7)
    purchases = []
    for customer in range(200):
        own = [f"p{customer % 4}-{i}" for i in range(20)]
        purchases += [(customer, rng.choice(own)) for _ in range(14)]
        purchases += [(customer, f"p{rng.randrange(4)}-{rng.randrange(20)}") for _ in range(4)]
    rng.shuffle(purchases)
    held, train = purchases[:700], purchases[700:]
    bought = defaultdict(set)
    for customer, product in train:
        bought[customer].add(product)
    everything = {p for ps in bought.values() for p in ps}
    glutton = [(500, p) for p in everything if p != "p0-1"]
    rows = train + glutton + [(None, "p0-0"), (3, None)]
    customers = spark.createDataFrame([(c,) for c in [*range(200), 500, 999, 999]], "customer bigint")
    got = recommend_products(spark.createDataFrame(rows, "customer bigint, product string"), customers).collect()

    offers = defaultdict(list)
    for r in sorted(got, key=lambda r: r.place):
        offers[r.customer].append(r.product)
        assert r.place == len(offers[r.customer])
    assert offers.pop(500) == ["p0-1"]
    buyers = Counter(p for ps in bought.values() for p in ps) + Counter(p for _, p in glutton)
    assert [buyers[p] for p in offers.pop(999)] == sorted(buyers.values(), reverse=True)[:10]
    assert set(offers) == set(range(200))
    assert all(len(set(o)) == 10 and not bought[c] & set(o) for c, o in offers.items())
    popular = {c: [p for p, _ in buyers.most_common() if p not in bought[c]][:10] for c in offers}
    hits = lambda lists: sum(p in lists[c] for c, p in set(held) if p not in bought[c])
    assert hits(offers) > 1.5 * hits(popular)


def test_nothing_is_recommended_without_purchases(spark):
    none = spark.createDataFrame([], "customer bigint, product string")
    got = recommend_products(none, spark.createDataFrame([(1,)], "customer bigint"))
    assert got.columns == ["customer", "place", "product", "score"] and got.count() == 0
