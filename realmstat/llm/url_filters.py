"""URL rules that follow aliases.

Host and path rules decide on the urls that they fit. Urls that are the same page, by a redirect, a canonical link or
a mere variant of the address, form connected components; a block of any of them holds for all that no allow rule
names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmstat.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """Decides on a host with its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct; null if none does. Of equally long ones the first given counts."""
    choice = F.lit(None).cast("struct<action:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.action).alias("action"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(choice)
    return choice


def address_key(url: Column) -> Column:
    """Hash of an address without what does not change the page: scheme, ``www.`` or ``m.``, fragment,
    a final slash or ``.html``. Null for what is no url."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.xxhash64(F.concat(host, F.regexp_replace(path_of(url), r"(\.html?|/)$", ""), query)))


def links(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links in the pages' markup: ``source, target``, as absolute urls.

    A target that is only a path is taken on the page's own host.
    """
    def target(pattern: str) -> Column:
        return F.when(F.lower(html).contains("canonical" if pattern is _CANONICAL else "http-equiv"), F.regexp_extract(html, pattern, 1))

    found = pages.select(F.col(url).alias("source"), F.explode(F.array(target(_CANONICAL), target(_REFRESH))).alias("target"))
    return (found.where("target != '' and source is not null")
            .withColumn("target", F.when(F.col("target").startswith("/"), F.concat(F.lit("http://"), host_of(F.col("source")), F.col("target")))
                        .otherwise(F.col("target"))))


def filtered(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, *, page_id: str = "page_id",
             url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rule`` is the longest fitting rule or null, and ``verdict`` its action. Without a rule, the verdict is block if
    any address of the same page is blocked, else allow. ``redirects`` (``source, target``) adds known links to those
    in the markup. Null urls and texts without ``://`` have an empty host and path and are allowed. Repeated rows are
    judged alike.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.select("page_id", "host", "path", address_key(F.col("url")).alias("address"),
                         fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    known = links(pages, url=url, html=html)
    if redirects is not None:
        known = known.unionByName(redirects.select("source", "target"))
    edges = known.select(address_key(F.col("source")).alias("a"), address_key(F.col("target")).alias("b"),
                         *(fitting_rule(host_of(F.col(c)), path_of(F.col(c)), rules)["action"].alias(f"{c}_action") for c in ("source", "target")))
    groups = connected_components(edges)
    # a link's ends may be blocked without being pages themselves
    blocked = (parts.where("fit.action = 'block'").select("address")
               .unionByName(edges.where("source_action = 'block'").select(F.col("a").alias("address")))
               .unionByName(edges.where("target_action = 'block'").select(F.col("b").alias("address"))).distinct())
    group = F.coalesce("component", "address")
    blocked = blocked.join(groups, F.col("address") == F.col("node"), "left").select(group.alias("blocked")).distinct()
    # rows that a rule decides need no group, and keep popular hosts out of the join
    undecided = parts.where("fit is null and address is not null").select("address").distinct()
    aliases = (undecided.join(groups, F.col("address") == F.col("node"), "left").select("address", group.alias("blocked"))
               .join(blocked, "blocked", "left_semi").select(F.col("address").alias("alias")))
    return (parts.join(aliases, (F.col("address") == F.col("alias")) & F.col("fit").isNull(), "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.action", F.when(F.col("alias").isNotNull(), "block").otherwise("allow")).alias("verdict")))
