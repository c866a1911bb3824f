"""URL filtering by host rules and by a tree of path templates.

Rules settle the URLs they fit; the longest wins. Every other URL is judged by the
template of its path. Per host, a path segment becomes a wildcard where it looks like an
identifier or where its parent has many children, at any depth. Templates that differ in
one literal segment merge where what varies in their URLs is of like length and their
labels, if both have some, are alike; so pages without labels are judged by those of
like branches. A template is rejected when the smoothed share of blocked labels is high.
Where labels are few, it draws on the templates beside it and then on the whole host. The
rules' own verdicts are the labels.

A null URL or one without ``://`` has an empty host and path and is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverloom.llm.components import stored

#: Children from which on a parent's segments are taken as variable.
MANY_CHILDREN = 20
#: Weight of the prior, and smoothed share of blocked labels that rejects a template.
PRIOR_LABELS, PRIOR_SHARE, REJECTED = 10.0, 0.1, 0.7


def host(url: str = "url") -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: dict[str, str], host_column: str = "host", path_column: str = "path") -> Column:
    """The longest rule that fits, like ``example.net/en/``, or null."""
    fits = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        same = (F.col(host_column) == name) | F.col(host_column).endswith("." + name)
        test = same & F.when(F.col(path_column) == "", F.lit("/")).otherwise(F.col(path_column)).startswith("/" + start)
        fits = F.when(test, F.lit(rule)) if fits is None else fits.when(test, F.lit(rule))
    return F.lit(None).cast("string") if fits is None else fits


def _looks_variable(segment: Column) -> Column:
    return segment.rlike(r"[0-9]{2}|^[0-9a-fA-F-]{8,}$") | (F.length(segment) > 40)


def segments(path_column: str = "path") -> Column:
    """A path's segments, with ``*`` for each that looks like an identifier."""
    parts = F.filter(F.split(path_column, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(_looks_variable(s), F.lit("*")).otherwise(s))


def with_templates(branches: DataFrame) -> DataFrame:
    """Adds ``template``, an array of segments or ``*``, to different (host, parts). Each
    level counts the children under a host's template so far. Levels end where no
    template has enough paths below it for a parent with many children."""
    rows = branches.select("host", "parts", F.col("parts").alias("rest"), F.array().cast("array<string>").alias("template"))
    own = F.get("rest", F.lit(0))
    while rows.where("size(rest) > 0").groupBy("host", "template").count().where(F.col("count") > MANY_CHILDREN).limit(1).count():
        children = rows.where(own != "*").select("host", "template", own.alias("child")).distinct()
        wide = children.groupBy("host", "template").count().where(F.col("count") > MANY_CHILDREN)
        marked = rows.join(wide.select("host", "template", F.lit("*").alias("any")), ["host", "template"], "left")
        step = F.when(F.size("rest") > 0, F.array(F.coalesce("any", own))).otherwise(F.array().cast("array<string>"))
        rows = stored(
            marked.select("host", "parts", F.slice("rest", 2, F.size("rest")).alias("rest"), F.concat("template", step).alias("template")), "url-levels"
        )
    return branches.join(rows.select("host", "parts", F.concat("template", "rest").alias("template")), ["host", "parts"])


def template_verdicts(branches: DataFrame) -> DataFrame:
    """Each template's ``purity``, from (host, template) with the number of ``pages``,
    ``labels`` and ``bad`` labels, and the sums of their URLs' ``length`` and its ``squares``."""
    fixed = F.aggregate("template", F.lit(0).cast("double"), lambda n, s: n + F.when(s == "*", 0).otherwise(F.length(s)))
    free = branches.withColumn("fixed", fixed)
    stats = free.groupBy("host", "template").agg(
        *[F.sum(c).alias(c) for c in ("pages", "labels", "bad")],
        F.sum(F.col("length") - F.col("fixed") * F.col("pages")).alias("length"),
        F.sum(F.expr("squares - 2 * fixed * length + fixed * fixed * pages")).alias("squares"),
    )
    # Siblings share all but the last literal segment. They are few, as a parent with many has a wildcard.
    last = F.size("template") - F.coalesce(F.array_position(F.reverse(F.transform("template", lambda s: s != "*")), True), F.lit(0))
    family = F.transform("template", lambda s, k: F.when(k == last, F.lit("*")).otherwise(s))
    stats = stats.withColumn("family", F.when(F.size("template") > 0, family).otherwise(F.col("template")))
    siblings = Window.partitionBy("host", "family")
    for name in ("pages", "labels", "bad", "length", "squares"):
        stats = stats.withColumn("all_" + name, F.sum(name).over(siblings))
    mean = F.col("all_length") / F.col("all_pages")
    spread = F.sqrt(F.greatest(F.col("all_squares") / F.col("all_pages") - mean * mean, F.lit(0.0)) / F.col("pages"))
    like_length = F.abs(F.col("length") / F.col("pages") - mean) <= 2 * spread + 1e-6
    share = F.try_divide(F.col("all_bad"), F.col("all_labels"))
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("labels")))
    like_labels = (F.col("labels") == 0) | (F.abs(F.try_divide(F.col("bad"), F.col("labels")) - share) <= 2 * error + 1e-9)
    stats = stats.withColumn("alike", like_length & like_labels)
    merged = Window.partitionBy("host", "family", "alike")
    for name in ("labels", "bad"):
        stats = stats.withColumn("own_" + name, F.when(F.col("alike"), F.sum(name).over(merged)).otherwise(F.col(name)))
    hosts = stats.groupBy("host").agg(F.sum("labels").alias("host_labels"), F.sum("bad").alias("host_bad"))

    def smoothed(bad: Column, labels: Column, prior: Column) -> Column:
        return (bad + PRIOR_LABELS * prior) / (labels + PRIOR_LABELS)

    # Every label counts once: in the merged template, beside it or elsewhere on the host.
    elsewhere = smoothed(F.col("host_bad") - F.col("all_bad"), F.col("host_labels") - F.col("all_labels"), F.lit(PRIOR_SHARE))
    beside = smoothed(F.col("all_bad") - F.col("own_bad"), F.col("all_labels") - F.col("own_labels"), elsewhere)
    return stats.join(hosts, "host").select("host", "template", smoothed(F.col("own_bad"), F.col("own_labels"), beside).alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict, template and purity. ``rules`` gives block or
    allow for each host and path start."""
    found = pages.withColumn("host", host(url)).withColumn("path", path(url)).withColumn("rule", rule_of(rules))
    verdict = F.lit(None).cast("string")
    if rules:
        verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.coalesce("rule", F.lit(""))]
    found = found.withColumn("ruled", verdict).withColumn("parts", segments())
    blocked = F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)
    length = F.coalesce(F.length(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)), F.lit(0)).cast("double")
    branches = found.groupBy("host", "parts").agg(
        F.count(F.lit(1)).alias("pages"), F.count(blocked).alias("labels"), F.coalesce(F.sum(blocked), F.lit(0)).alias("bad"),
        F.sum(length).alias("length"), F.sum(length * length).alias("squares"),
    )
    branches = stored(with_templates(stored(branches, "url-branches")), "url-templates")
    purities = branches.select("host", "parts", "template").join(template_verdicts(branches), ["host", "template"])
    judged = found.join(purities, ["host", "parts"], "left")
    by_template = F.when(F.col("purity") >= REJECTED, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce("ruled", by_template)).drop("ruled", "parts")
