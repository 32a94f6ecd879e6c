"""Reconciliation operators: catalog audits, translation fallback, three-way diffs, record linkage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def audit_catalog(packages: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """One row per catalog issue: (subject, subject_id, issue).

    ``packages`` has package_id, package_seq, is_bundle, price; ``products`` has
    product_id, package_id, price_seq, price, quantity, item_def_id,
    duration_seconds; ``items`` has item_def_id.  Issues: a package without
    products, a package number used twice, a price number used twice within
    a package, a negative price, a quantity below one, an item missing from
    the item table, and a time limit on a known item.  Bundles have a price of
    their own, other packages the price of the chosen product, so only that
    one can be wrong.
    """
    def issues(rows: DataFrame, subject: str, checks: dict[str, Column]) -> DataFrame:
        found = F.array_compact(F.array(*(F.when(failed, F.lit(issue)) for issue, failed in checks.items())))
        return rows.select(F.lit(subject).alias("subject"), F.col(f"{subject}_id").cast("string").alias("subject_id"),
                           F.explode(found).alias("issue"))

    filled = products.select("package_id").distinct().withColumn("_filled", F.lit(True))
    known = items.select("item_def_id").distinct().withColumn("_known", F.lit(True))
    package_issues = issues(
        packages.join(filled, "package_id", "left")
        .withColumn("_same_seq", F.count("package_seq").over(Window.partitionBy("package_seq"))), "package", {
            "no_products": F.col("_filled").isNull(),
            "duplicate_package": F.col("_same_seq") > 1,
            "negative_price": F.col("is_bundle") & (F.col("price") < 0)})
    bundles = packages.select("package_id", F.col("is_bundle").alias("_in_bundle"))
    product_issues = issues(
        products.join(known, "item_def_id", "left").join(bundles, "package_id", "left")
        .withColumn("_same_seq", F.count("price_seq").over(Window.partitionBy("package_id", "price_seq"))), "product", {
            "duplicate_price_sequence": F.col("_same_seq") > 1,
            "negative_price": ~F.coalesce("_in_bundle", F.lit(False)) & (F.col("price") < 0),
            "quantity_below_one": F.col("quantity") < 1,
            "missing_item": F.col("_known").isNull(),
            "time_limited": F.col("_known").isNotNull() & (F.col("duration_seconds") > 0)})
    return package_issues.unionByName(product_issues)


def culture_chain(culture: str, available: Sequence[str]) -> list[tuple[str, str]]:
    """Fallback chain (step, culture) for a requested culture.

    The culture itself, then its parent cultures (dropping one subtag at a
    time), then any sibling culture of the same language, in name order.
    """
    steps = [("exact", culture)]
    parts = culture.split("-")
    for i in range(len(parts) - 1, 0, -1):
        parent = "-".join(parts[:i])
        steps.append(("language" if i == 1 else "parent", parent))
    language = parts[0]
    for other in sorted(available):
        if other.split("-")[0] == language and other not in {c for _, c in steps}:
            steps.append(("sibling", other))
    return steps


def translation_coverage(captions: DataFrame, requested: Sequence[str],
                         available: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Resolve each caption per requested culture and report the share resolved at each step.

    ``captions`` has (caption_key, culture, text); the neutral text has a
    null culture.  Returns (resolved rows, coverage shares).  The chain per
    requested culture is a small list, expanded with a literal array, so the
    captions are joined once per (key, candidate culture).
    """
    chains = [(c, i, step, cand) for c in requested for i, (step, cand) in enumerate(culture_chain(c, available))]
    spark = captions.sparkSession
    chain_df = spark.createDataFrame(chains, "requested string, priority int, step string, candidate string")
    keys = captions.select("caption_key").distinct()
    grid = keys.join(F.broadcast(chain_df.select("requested").distinct()), how="inner")
    texts = captions.filter(F.col("culture").isNotNull() & F.col("text").isNotNull() & (F.trim("text") != ""))
    cand = (grid.join(F.broadcast(chain_df), "requested")
            .join(texts.withColumnRenamed("culture", "candidate"), ["caption_key", "candidate"], "inner"))
    best = cand.groupBy("caption_key", "requested").agg(
        F.min(F.struct("priority", "step", "candidate", "text")).alias("_b"))
    neutral = captions.filter(F.col("culture").isNull()).select("caption_key", F.col("text").alias("_neutral"))
    resolved = (grid.join(best, ["caption_key", "requested"], "left").join(neutral, "caption_key", "left")
                .select("caption_key", "requested",
                        F.coalesce(F.col("_b.step"), F.when(F.col("_neutral").isNotNull(), "neutral"),
                                   F.lit("missing")).alias("step"),
                        F.col("_b.candidate").alias("culture"),
                        F.coalesce(F.col("_b.text"), F.col("_neutral")).alias("text")))
    totals = resolved.groupBy("requested").agg(F.count(F.lit(1)).alias("_total"))
    coverage = (resolved.groupBy("requested", "step").agg(F.count(F.lit(1)).alias("captions"))
                .join(totals, "requested")
                .select("requested", "step", F.col("captions").cast("bigint"),
                        (F.col("captions") / F.col("_total")).alias("share")))
    return resolved, coverage


def three_way_diff(current: DataFrame, source: DataFrame, stamps: DataFrame) -> DataFrame:
    """Classify caption differences between the current texts and a new source.

    ``current``, ``source`` and ``stamps`` are (caption_key, text); stamps
    hold the source text the current text was last taken from.  Differing
    texts are missing (not in current), updated (current still equals its
    stamp, so it was never edited and takes the new text) or customized
    (edited since); untouched texts the source no longer has are removed.
    """
    c = current.select("caption_key", F.col("text").alias("cur"))
    s = source.select("caption_key", F.col("text").alias("src"))
    t = stamps.select("caption_key", F.col("text").alias("stamp"))
    j = c.join(s, "caption_key", "full_outer").join(t, "caption_key", "left")
    untouched = F.col("cur").eqNullSafe(F.col("stamp"))
    status = (F.when(F.col("src").isNotNull() & F.col("cur").isNull(), "missing")
              .when(F.col("src").isNull() & F.col("cur").isNotNull() & untouched, "removed")
              .when(F.col("src").isNotNull() & ~F.col("cur").eqNullSafe(F.col("src")),
                    F.when(untouched, "updated").otherwise("customized")))
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "caption_key", "status", F.col("cur").alias("current_text"), F.col("src").alias("source_text"))


def cascade_match(targets: DataFrame, refs: DataFrame) -> DataFrame:
    """Link refs to targets by id, else by number, else by name (record linkage).

    Both sides have (id, number, name, neutral_text).  A fallback key must be
    unique among all targets and among the refs left over; targets already
    matched are not offered to it.  Matches whose neutral text changed are counted as skipped.  Returns
    (ref_id, target_id, matched_by, skipped).
    """
    t = targets.select(F.col("id").alias("target_id"), F.col("number").alias("t_number"),
                       F.col("name").alias("t_name"), F.col("neutral_text").alias("t_text"))
    r = refs.select(F.col("id").alias("ref_id"), F.col("number").alias("r_number"),
                    F.col("name").alias("r_name"), F.col("neutral_text").alias("r_text"))
    by_id = r.join(t, r["ref_id"] == t["target_id"], "inner").withColumn("matched_by", F.lit("id"))
    rest_r = r.join(by_id.select("ref_id"), "ref_id", "left_anti")

    def unique(df, col):
        return df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(col))).filter(
            (F.col("_n") == 1) & F.col(col).isNotNull()).drop("_n")

    free = unique(t, "t_number").join(by_id.select("target_id"), "target_id", "left_anti")
    by_number = unique(rest_r, "r_number").join(free, F.col("r_number") == F.col("t_number")).withColumn(
        "matched_by", F.lit("number"))
    rest_r2 = rest_r.join(by_number.select("ref_id"), "ref_id", "left_anti")
    free = unique(t, "t_name").join(by_id.select("target_id").unionByName(by_number.select("target_id")),
                                    "target_id", "left_anti")
    by_name = unique(rest_r2, "r_name").join(free, F.col("r_name") == F.col("t_name")).withColumn(
        "matched_by", F.lit("name"))
    cols = ["ref_id", "target_id", "matched_by",
            (~F.col("r_text").eqNullSafe(F.col("t_text"))).alias("skipped")]
    return by_id.select(*cols).unionByName(by_number.select(*cols)).unionByName(by_name.select(*cols))
