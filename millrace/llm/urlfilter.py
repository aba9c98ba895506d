"""URL filtering by rules and, where no rule fits, by trust that flows over links.

Pages that a rule allows make their hosts trusted, pages that a rule blocks make
them distrusted.  Trust follows links between hosts; distrust goes against
them, to hosts that link to distrusted ones.  Both are personalised PageRanks
with the judged hosts as restart weights.  Each is divided by what the host
would get if all hosts were trusted, or distrusted, so a single bad link among
many counts for little.  A host is blocked if its part of distrust exceeds its
part of trust by a given margin.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import read
from millrace.sources.storage import Materializer

#: Verdict, host and path of each rule; the longest that fits decides.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Part of a host's weight that it passes on over its links.
DAMPING = 0.5
#: Propagation ends when all further steps together would move a smaller part of the weight.
TOLERANCE = 1e-3
#: Hosts whose distrust exceeds their trust by more are blocked.
MAX_DISTRUST = 0.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``verdict, rule`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        own = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(fits, own).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links between different hosts, counted before they are shuffled."""
    links = pages.select(host_of(F.col("url")).alias("src"), F.regexp_extract_all("html", F.lit(_LINK), 1).alias("links"))
    absolute = links.select("src", F.explode_outer("links").alias("link")).filter(F.col("link").rlike("^([a-zA-Z][^/?#]*:)?//"))
    to = host_of(F.regexp_replace("link", "^//", "http://"))
    return (
        absolute.select("src", to.alias("dst"))
        .filter("src != '' and dst != '' and src != dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind, host, score``: personalised PageRank of each kind of weight.

    ``edges`` has ``kind, src, dst, share`` with shares of at most one for each
    source; ``seeds`` has ``kind, host, score``.  The rank is the sum of what
    zero, one, two and more steps bring, and each step moves ``damping`` times
    the weight of the one before, so the number of steps is bounded.
    """
    tables = Materializer(edges.sparkSession, "trust")
    edges, step = tables(edges), tables(seeds.withColumn("score", F.col("score") * (1 - damping)))
    steps = [step]
    for _ in range(math.ceil(math.log(tolerance, damping))):
        step = tables(_moved(edges, step, damping))
        if step.isEmpty():
            break
        steps.append(step)
    return reduce(DataFrame.union, steps).groupBy("kind", "host").agg(F.sum("score").alias("score"))


def _moved(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """``kind, host, score``: what each host gets over its edges when ``scores`` take one step."""
    moved = edges.join(scores.withColumnRenamed("host", "src"), ["kind", "src"])
    return moved.groupBy("kind", F.col("dst").alias("host")).agg((F.sum(F.col("share") * F.col("score")) * damping).alias("score"))


def host_distrust(links: DataFrame, judged: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``host, distrust``, from -1 to 1: the host's part of distrust less its part of trust.

    ``links`` has ``src, dst, n``; ``judged`` has ``host, allow, block``, the
    shares of a host's judged pages.  These weigh in on their own host too;
    hosts without judged pages are rated by their links alone.
    """

    def shares(kind: str, src: str, dst: str) -> DataFrame:
        total = links.groupBy(src).agg(F.sum("n").alias("total"))
        kinds = F.explode(F.array(F.lit(kind), F.lit("all " + kind))).alias("kind")
        return links.join(total, src).select(kinds, F.col(src).alias("src"), F.col(dst).alias("dst"), (F.col("n") / F.col("total")).alias("share"))

    def weights(**score) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(k.replace("_", " ")).alias("kind"), v.alias("score")) for k, v in score.items()]))

    tables, one = Materializer(links.sparkSession, "host-trust"), F.lit(1.0)
    edges = tables(shares("allow", "src", "dst").union(shares("block", "dst", "src")))
    own = tables(judged.select("host", weights(allow=F.col("allow"), block=F.col("block"), all_allow=one, all_block=one)))
    linked = links.select(F.explode(F.array("src", "dst")).alias("host")).distinct().join(judged, "host", "left_anti")
    seeds = own.union(linked.select("host", weights(all_allow=one, all_block=one))).filter("score > 0")
    received = _moved(edges, propagate(edges, seeds.select("kind", "host", "score"), damping), damping)
    scores = received.union(own.select("kind", "host", F.col("score") * (1 - damping)))
    part = lambda kind: F.coalesce(
        F.try_divide(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.sum(F.when(F.col("kind") == "all " + kind, F.col("score")))), F.lit(0.0)
    )
    return scores.groupBy("host").agg((part("block") - part("allow")).alias("distrust"))


def judge_urls(pages: DataFrame, rules=RULES, damping: float = DAMPING, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` for every row of ``pages`` (``page_id, url, html``).

    A null url or one without ``://`` has an empty host, which is never linked.
    Null html has no links.  Repeated rows count and are returned as often as
    they occur.  ``distrust`` is that of :func:`host_distrust`, zero for a host
    without links and judged pages.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.avg((F.col("found.verdict") == "block").cast("double"))
    hosts = judged.filter("found is not null").groupBy("host").agg(blocked.alias("block")).withColumn("allow", 1 - F.col("block"))
    links = Materializer(pages.sparkSession, "host-links")(host_links(pages))
    by_method = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    return judged.join(host_distrust(links, hosts, damping), "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_method).alias("verdict"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page's url is allowed or blocked, and by which rule."""
    return judge_urls(read(spark, base_dir, "pages"))
