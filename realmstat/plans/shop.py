"""The coin shop: settle purchases and gifts against the catalog and the accounts' coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.functions.folds import ordered_fold
from realmstat.plans.progression import BALANCE_MAX, classify_grants, coin_openings
from realmstat.session import scratch_path
from realmstat.sources.store import commit_tables, committed_table
from realmstat.sources.tables import read_table


def price_options(packages: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """What can be bought: one row per package and price option, with its price and products.

    ``choice`` is ``bundle`` for packages that sell all products together, ``only`` for the single product of another
    package, and ``number`` for a product named by its price number.
    """
    known = items.select("item_def_id", F.lit(True).alias("known")).distinct()
    listed = (packages.select("package_id", "is_bundle", F.col("price").alias("bundle_price")).join(products, "package_id").join(known, "item_def_id", "left")
              .withColumn("sound", F.coalesce("known", F.lit(False)) & (F.col("duration_seconds") == 0)))
    product = F.struct("product_id", "item_def_id", "item_level", "quantity", "price", "sound")
    sound = F.forall("sold", lambda p: p["sound"])
    bundles = listed.where("is_bundle").groupBy("package_id").agg(F.first("bundle_price").alias("price"), F.sort_array(F.collect_list(product)).alias("sold")).select(
        "package_id", F.lit("bundle").alias("choice"), F.lit(0).alias("price_seq"), "price", "sold", sound.alias("sound"))
    single = listed.where(~F.col("is_bundle"))
    only = single.groupBy("package_id").agg(F.min(product).alias("one"), F.count(F.lit(1)).alias("n")).where("n = 1").select(
        "package_id", F.lit("only").alias("choice"), F.lit(0).alias("price_seq"), "one")
    numbered = single.groupBy("package_id", "price_seq").agg(F.min(product).alias("one")).select("package_id", F.lit("number").alias("choice"), "price_seq", "one")
    return bundles.unionByName(only.unionByName(numbered).select(
        "package_id", "choice", "price_seq", F.col("one.price").alias("price"), F.array("one").alias("sold"), F.col("one.sound").alias("sound")))


def checked_purchases(purchases: DataFrame, packages: DataFrame, options: DataFrame, accounts: DataFrame, characters: DataFrame) -> DataFrame:
    """Add each purchase's price, products, receiver and the first fault that doesn't depend on the balance."""
    named = packages.groupBy("package_seq").agg(F.min_by(F.struct("package_id", F.col("coin_type").alias("sold_for"), "is_bundle", "is_for_sale", "is_giftable"), "package_id").alias("package")).select("package_seq", "package.*")
    buyers = accounts.select("account_id", F.lit(True).alias("known_account")).distinct()
    receivers = characters.groupBy(F.col("name").alias("recipient_name")).agg(F.min_by("account_id", "character_id").alias("recipient_account"), F.lit(True).alias("known_recipient"))
    choice = F.when(F.col("is_bundle"), "bundle").when(F.col("wanted") == 0, "only").otherwise("number")
    rows = (purchases.withColumnRenamed("price_seq", "wanted").join(named, "package_seq", "left").join(buyers, "account_id", "left").join(receivers, "recipient_name", "left")
            .withColumn("choice", choice).withColumn("price_seq", F.when(choice == "number", F.col("wanted")).otherwise(0))
            .join(options, ["package_id", "choice", "price_seq"], "left"))
    gift = F.col("recipient_name").isNotNull()
    fault = (F.when(F.col("known_account").isNull(), "unknown_account")
             .when(gift & F.col("known_recipient").isNull(), "recipient_not_found")
             .when(F.col("package_id").isNull(), "package_not_found")
             .when(F.col("coin_type") != F.col("sold_for"), "wrong_coin_type")
             .when(F.col("price").isNull() | (F.col("price") < 0), "invalid_price_option")
             .when(~F.col("is_for_sale") | ~F.col("sound"), "not_for_sale")
             .when(gift & ~F.col("is_giftable"), "not_giftable"))
    return rows.select("purchase_id", "purchased_at", "account_id", "coin_type", "price", "sold", fault.alias("fault"),
                       F.when(gift, F.col("recipient_account")).otherwise(F.col("account_id")).alias("receiver_account_id"))


def replay_balances(openings: DataFrame, grants: DataFrame, purchases: DataFrame) -> DataFrame:
    """Replay grants and purchases in the order of their times, grants first: one row per purchase that was paid
    (``purchase_id`` set), and one with the closing balance per account and coin type that anything happened to.

    Each account's rows pass by in order, so that only its present balance is held in memory.
    """
    events = (grants.select("account_id", "coin_type", F.unix_micros("created_at").alias("ts_us"), F.lit(0).alias("buys"), F.col("grant_id").alias("id"), F.col("amount").cast("bigint").alias("coins"))
              .unionByName(purchases.select("account_id", "coin_type", F.unix_micros("purchased_at").alias("ts_us"), F.lit(1).alias("buys"), F.col("purchase_id").alias("id"), F.col("price").cast("bigint").alias("coins"))))
    events = events.join(openings, ["account_id", "coin_type"], "left").na.fill(0, ["opening"])
    top = BALANCE_MAX

    def init(key):
        return None

    def step(state, row, out):
        balance = int(row.opening) if state is None else state[2]
        if not row.buys:
            balance = min(max(balance + int(row.coins), 0), top)
        elif balance >= row.coins:
            balance -= int(row.coins)
            out.append((row.account_id, row.coin_type, row.id, None))
        return row.account_id, row.coin_type, balance

    def finish(state, out):
        out.append((state[0], state[1], None, state[2]))

    return ordered_fold(events, ["account_id", "coin_type"], ["ts_us", "buys", "id"], init, step,
                        "account_id bigint, coin_type string, purchase_id bigint, closing bigint", finish=finish)


def settle_purchases(spark: SparkSession, root: str, state_path: str) -> None:
    """Settle all purchases and pending grants that the set of tables at ``state_path`` doesn't hold yet.

    ``purchases`` has one row per request, ``storage`` one per delivered product, ``balances`` one per account and coin
    type, ``grants`` the applied grants. All four change in one commit, so a job that breaks off charges and delivers
    nothing, and a rerun on the same input changes nothing.
    """
    accounts, packages = read_table(spark, root, "accounts"), read_table(spark, root, "shop_packages")
    options = price_options(packages, read_table(spark, root, "shop_products"), read_table(spark, root, "item_catalog"))
    grants = classify_grants(read_table(spark, root, "coin_grants"), accounts).where((F.col("status") == "created") & F.col("applied_at").isNull())
    requests, openings = read_table(spark, root, "shop_purchases").dropDuplicates(["purchase_id"]), coin_openings(accounts)
    before = committed_table(spark, state_path, "balances")
    if before is not None:
        requests = requests.join(committed_table(spark, state_path, "purchases").select("purchase_id"), "purchase_id", "left_anti")
        grants = grants.join(committed_table(spark, state_path, "grants"), "grant_id", "left_anti")
        openings = openings.join(before, ["account_id", "coin_type"], "left").select("account_id", "coin_type", F.coalesce("balance", "opening").alias("opening"))

    work = scratch_path(spark, "settlement")
    checked_purchases(requests, packages, options, accounts, read_table(spark, root, "characters")).write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    replay_balances(openings, grants, checked.where("fault is null")).write.parquet(f"{work}/replayed")
    replayed = spark.read.parquet(f"{work}/replayed")

    paid = replayed.where("purchase_id is not null").select("purchase_id", F.lit("success").alias("paid"))
    settled = checked.join(paid, "purchase_id", "left").withColumn("status", F.coalesce("fault", "paid", F.lit("not_enough_coins")))
    success = F.col("status") == "success"
    balances = openings.join(replayed.where("purchase_id is null").select("account_id", "coin_type", "closing"), ["account_id", "coin_type"], "left")
    commit_tables(spark, state_path, replace={"balances": balances.select("account_id", "coin_type", F.coalesce("closing", "opening").alias("balance"))}, append={
        "purchases": settled.select("purchase_id", "account_id", "status", F.when(success, F.col("price")).otherwise(0).cast("int").alias("paid"),
                                    F.when(success, F.size("sold")).otherwise(0).cast("int").alias("products"), F.when(success, F.col("receiver_account_id")).alias("receiver_account_id")),
        "storage": settled.where(success).select("purchase_id", F.col("receiver_account_id").alias("account_id"), F.explode("sold").alias("product")).select(
            "purchase_id", "account_id", "product.product_id", "product.item_def_id", "product.item_level", "product.quantity"),
        "grants": grants.select("grant_id").distinct()})


def cash_shop_settlement(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Outcome of each shop purchase: its status, the coins paid, the products delivered and who received them."""
    state_path = state_path or scratch_path(spark, "coin-shop")
    settle_purchases(spark, root, state_path)
    return committed_table(spark, state_path, "purchases")
