"""Judge web pages by rules for their address, and the rest by who links to whom.

Rules name hosts and paths to allow or block.  Hosts without a rule are judged by
two personalised PageRanks over the links between hosts: trust spreads from
allowed hosts along links, distrust from blocked ones against them, to the hosts
that link there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.lines import lower_ascii
from tarmac.session import stored

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
ADDRESS = r"(?s)://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\w+://([^/?#"'\s>]+)"""

# Domains under which anyone can register a name or open a site: no one owner runs all that is below.
# Second levels of countries, then well-known hosts of sites; a full list is at publicsuffix.org.
SHARED = r"^(?:(?:ac|co|com|ed|edu|go|gob|gouv|gov|gv|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch)\.[a-z]{2}|blogspot\.(?:[a-z]{2,3}|com?\.[a-z]{2})|" + "|".join(
    """
    github.io gitlab.io gitbook.io itch.io readthedocs.io pages.dev workers.dev web.app firebaseapp.com netlify.app vercel.app onrender.com fly.dev glitch.me
    wordpress.com tumblr.com livejournal.com typepad.com weebly.com wixsite.com squarespace.com webflow.io myshopify.com substack.com medium.com neocities.org
    over-blog.com jimdo.com jimdofree.com altervista.org herokuapp.com appspot.com azurewebsites.net cloudfront.net s3.amazonaws.com sites.google.com
    """.replace(".", r"\.").split()
) + ")$"


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; null if none does.

    A rule is a host and the start of a path.  It fits that host and all its subdomains.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        at, slash, start = rule.partition("/")
        fits.append(F.when(((host == at) | F.endswith(host, F.lit("." + at))) & F.startswith(path, F.lit(slash + start)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, damping: float = 0.85, tolerance: float = 1e-4, threshold: float = 2.0) -> DataFrame:
    """Allow or block every page.

    Returns per row ``page_id``; ``host`` and ``path`` of its ``url``, empty for a
    null url or one without ``://``; ``rule``, the longest rule that fits, or
    null; and ``verdict``, the rule's or else the host's.  A host is blocked if
    its distrust is above ``threshold`` times its trust; one that no trust or
    distrust reaches, over any number of links, is allowed.  Scores are added up
    until a step changes them by less than ``tolerance`` of their sum.  ``html`` may be null.  Repeated rows are
    judged alike.  Other columns are not read.
    """
    address = lambda group: F.coalesce(F.regexp_extract("url", ADDRESS, group), F.lit(""))
    judged = pages.select("page_id", lower_ascii(address(1)).alias("host"), address(2).alias("path"), "html")
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    seeds = judged.withColumn("verdict", ruled).where("verdict is not null and host <> ''").groupBy("host", "verdict").agg(F.count("*").alias("pages"))
    seeds = stored(seeds.select("host", F.col("verdict").alias("kind"), F.col("pages").cast("double").alias("score")), "seeds")
    scores = _spread(seeds, _links(judged), damping, tolerance)
    total = {r.kind: r.total for r in seeds.groupBy("kind").agg(F.sum("score").alias("total")).collect()}
    share = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)) / total.get(kind, 1.0)
    blocked = stored(scores.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).where(F.col("distrust") > F.col("trust") * threshold).select("host", F.lit("block").alias("by_links")), "blocked")
    return (
        judged.drop("html")
        .join(blocked, "host", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(ruled, "by_links", F.lit("allow")).alias("verdict"))
    )


def _links(pages: DataFrame) -> DataFrame:
    """Steps that trust and distrust take: ``kind``, ``host``, ``to`` and the share that goes there.

    Pages link hosts to each other.  A subdomain and its parent domain, where
    both have a dot, count as linked too, since one owner runs both; not so
    below the domains of ``SHARED``.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))
    found = pages.where("host <> ''").select("host", F.explode(F.concat(F.coalesce(targets, F.array()), F.filter(F.array(F.regexp_replace("host", r"^[^.]*\.", "")), lambda parent: ~parent.rlike(SHARED)))).alias("to"))
    links = stored(found.where("host <> to and contains(to, '.')").groupBy("host", "to").agg(F.count("*").alias("links")), "host_links")
    parents = links.where(F.endswith("host", F.concat(F.lit("."), "to")) & ~F.col("to").rlike(SHARED)).select(F.col("to").alias("host"), F.col("host").alias("to"), "links")
    forward = links.unionByName(parents)
    steps = forward.select(F.lit("allow").alias("kind"), "host", "to", "links").unionByName(forward.select(F.lit("block").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "links"))
    out = stored(steps.groupBy("kind", "host").agg(F.sum("links").alias("all")), "host_degrees")
    return stored(steps.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")), "host_steps")


def _spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of both kinds, until it has reached all hosts that it can and hardly changes."""
    part = F.col("score") * (1 - damping)
    scores, before = seeds.select("kind", "host", part.alias("score"), part.alias("moving")), None
    while True:
        step = (F.col("moving") * F.col("share") * damping).alias("moving")
        moved = scores.where("moving > 0").join(links, ["kind", "host"]).select("kind", F.col("to").alias("host"), step)
        both = scores.withColumn("moving", F.lit(0.0)).unionByName(moved.withColumn("score", F.col("moving")))
        scores = stored(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")), "ranks")
        kinds = scores.groupBy("kind").agg(F.count("*").alias("hosts"), (F.sum("moving") / F.sum("score")).alias("change")).collect()
        now = sum(r.hosts for r in kinds)
        if now == before and all(r.change < tolerance for r in kinds) or not kinds:
            return scores.drop("moving")
        before = now
