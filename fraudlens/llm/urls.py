"""URL filtering by rules, and by a tree of path templates for what no rule fits.

The pages that a rule fits are the labelled ones. Every host's paths form a tree: a segment that
makes up a fair share of its place in the tree stays literal, such as a language or a section. So does one
of any size with pages beneath it, if more or fewer of its pages are blocked than chance explains. All
others, such as page numbers, become the wildcard `*`. Sibling branches whose labelled pages do not differ by
more than chance are judged together. A template is rejected if most of its labelled pages are blocked, after
smoothing, and most of all its pages are, so that few labels never decide about many pages without one.

Only built-in DataFrame functions are used, and only counts per branch are shuffled by host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import broadcast_if_small
from fraudlens.warehouse import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """`where` is a host, whose subdomains count too, and the beginning of a path, as in `net/es/`."""

    where: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.where.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)


@dataclass(frozen=True)
class TemplateRules:
    """Segments in the tree, the share and number of pages that keep a segment literal, the
    smoothing in pages of either kind, the smoothed share of blocked pages that rejects a template,
    and the standard errors by which a branch must differ from its siblings to be judged alone, or
    a segment from all of its place to stay literal whatever its share."""

    depth: int = 4
    literal_share: float = 0.05
    literal_pages: int = 2
    smoothing: float = 2.0
    reject: float = 0.75
    differ: float = 1.96


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both '' for NULL or without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, of equally long ones the first by text, as a struct; else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (-len(r.where), r.where), reverse=True):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.where).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def within_chance(blocked: Column, n: Column, share: Column, rules: TemplateRules) -> Column:
    """Whether `blocked` of `n` pages is what chance explains where `share` of all pages are blocked."""
    return F.abs(blocked / n - share) <= rules.differ * F.sqrt(share * (1 - share) / n)


def path_templates(rows: DataFrame, rules: TemplateRules) -> DataFrame:
    """`rows` (host, path, verdict and others) with `template`, each path with its variable segments as `*`."""
    blocked = F.count_if(F.col("verdict") == "block")
    rows = rows.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    for level in range(1, rules.depth + 1):
        rows = rows.withColumn("segment", F.try_element_at("segments", F.lit(level)))
        here = rows.where("segment is not null")
        total = here.groupBy("host", "template").agg(F.count("*").alias("total"), blocked.alias("total_blocked"))
        # All pages of one path have the same verdict, so only a segment with pages beneath it can stand out.
        beneath = F.count_if(F.size("segments") > level)
        stands_out = (F.col("beneath") >= rules.literal_pages) & ~within_chance(
            F.col("blocked"), F.col("n"), F.col("total_blocked") / F.col("total"), rules
        )
        literal = (
            here.groupBy("host", "template", "segment").agg(F.count("*").alias("n"), blocked.alias("blocked"), beneath.alias("beneath"))
            .where(F.col("n") >= rules.literal_pages)
            .join(total, ["host", "template"]).where((F.col("n") >= rules.literal_share * F.col("total")) | stands_out)
            .select("host", "template", "segment", F.lit(True).alias("literal")).checkpoint()
        )
        kept = F.when(F.col("literal"), F.col("segment")).otherwise("*")
        rows = rows.join(broadcast_if_small(literal, 100_000), ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), kept))
        ).drop("literal")
    deeper = F.when(F.size("segments") > rules.depth, "/**").otherwise("")
    return rows.withColumn("template", F.concat("template", deeper)).drop("segments", "segment")


def template_purity(rows: DataFrame, rules: TemplateRules) -> DataFrame:
    """Per host and template with labelled pages: the smoothed share of blocked ones, `purity`, and `rejected`.

    Siblings differ in their last literal segment only. One whose share lies within chance of
    all siblings' together takes the pooled counts.
    """
    branches = (
        rows.groupBy("host", "template")
        .agg(F.count("*").alias("pages"), F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked"))
        .where("n > 0")
        .withColumn("family", F.regexp_replace("template", r"/[^/*]+((?:/\*)*)$", "/*$1"))
    )
    pooled = branches.groupBy("host", "family").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_n")
    alike = within_chance(F.col("blocked"), F.col("n"), share, rules)
    smoothed = lambda blocked, n: (F.col(blocked) + rules.smoothing) / (F.col(n) + 2 * rules.smoothing)
    purity = F.when(alike, smoothed("all_blocked", "all_n")).otherwise(smoothed("blocked", "n"))
    rejected = (F.col("purity") >= rules.reject) & (F.col("blocked") * 2 > F.col("pages"))
    return branches.join(pooled, ["host", "family"]).withColumn("purity", purity).select("host", "template", "purity", rejected.alias("rejected"))


def filter_urls(pages: DataFrame, rules: list[UrlRule], templates: TemplateRules = TemplateRules()) -> DataFrame:
    """Every row's page_id, host, path, rule, verdict (allow or block), and its template and purity.

    A page that a rule fits has the rule's verdict. Any other is blocked only if its template is
    rejected; one without host and path is allowed. Repeated rows come back as often.
    """
    shared_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "fit.*").checkpoint()
    rows = path_templates(rows, templates)
    purity = template_purity(rows, templates).checkpoint()
    judged = F.when(F.col("rejected"), "block").otherwise("allow")
    return rows.join(broadcast_if_small(purity, 100_000), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "template", "purity"
    )
