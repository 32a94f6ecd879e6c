"""Declared schemas and loaders for the game's table exports.

Every table is read with an explicit schema, so no job pays for inference and
a changed export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "accounts": (
        "account_id bigint, login_name string, email string, password_hash string, "
        "security_code string, state string, registered_at timestamp, last_login_at timestamp, "
        "vault_money bigint, credit_coins int, wcoin_c int, wcoin_p int, goblin_points int, "
        "utc_offset_minutes int"),
    "characters": (
        "character_id bigint, account_id bigint, name string, class_name string, level int, "
        "master_level int, experience bigint, reset_count int, map_id int, pos_x int, pos_y int, "
        "strength int, agility int, vitality int, energy int, leadership int, faction string, "
        "faction_contribution int, faction_joined_at timestamp, guild_id bigint, guild_role string, "
        "friends array<struct<friend_name:string,accepted:boolean,requested_at:timestamp>>, "
        "learned_skills array<struct<skill_number:int,level:int>>, created_at timestamp"),
    "guilds": (
        "guild_id bigint, name string, master_character_id bigint, alliance_master_guild_id bigint, "
        "hostile_guild_id bigint, score int, created_at timestamp"),
    "item_catalog": (
        "item_def_id int, item_group int, item_number int, name string, kind string, drop_level int, "
        "max_drop_level int, max_item_level int, durability int, width int, height int, value int, "
        "set_id int"),
    "drop_groups": (
        "group_id bigint, description string, owner_kind string, item_type string, chance double, "
        "min_monster_level int, max_monster_level int, monster_number int, map_id int, "
        "item_def_ids array<int>"),
    "inventory_items": (
        "item_id bigint, owner_character_id bigint, owner_account_id bigint, storage string, slot int, "
        "item_def_id int, item_level int, durability int, has_luck boolean, has_skill boolean, "
        "options array<struct<option:string,level:int>>, created_at timestamp"),
    "player_actions": (
        "action_id bigint, ts timestamp, ingested_at timestamp, server_id int, character_id bigint, "
        "kind string, map_id int, x int, y int, in_safezone boolean, target_id bigint, "
        "target_is_player boolean, party_id bigint, value bigint, step_delay_ms double, "
        "attack_speed int, skill_counter int, killer_level int, victim_level int, killer_rank int, "
        "victim_rank int, victim_points int"),
    "login_sessions": (
        "session_id string, account_id bigint, character_id bigint, server_id int, ip_address string, "
        "login_at timestamp, logout_at timestamp, client_version string, capture_file string"),
    "coin_grants": (
        "grant_id bigint, account_id bigint, coin_type string, amount int, reference string, "
        "created_at timestamp, applied_at timestamp"),
    "server_events": "received_at timestamp, server_id int, body string",
    "capture_lines": "capture_file string, line_no int, line string",
    "shop_packages": (
        "package_id bigint, package_seq int, name string, coin_type string, price int, is_bundle boolean, "
        "is_for_sale boolean, is_giftable boolean"),
    "shop_products": (
        "product_id bigint, package_id bigint, product_seq int, price_seq int, item_def_id int, "
        "item_level int, price int, quantity int, duration_seconds bigint"),
    "shop_purchases": (
        "purchase_id bigint, purchased_at timestamp, account_id bigint, package_seq int, price_seq int, "
        "coin_type string, recipient_name string"),
    "parties": "party_id bigint, master_character_id bigint, member_character_ids array<bigint>, formed_at timestamp",
    "map_terrain": "map_id int, file_name string, name string, data binary",
}

SECRET_COLUMNS = ("password_hash", "security_code", "email")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with the secret columns dropped at the scan."""
    return read_table(spark, root, "accounts").drop(*SECRET_COLUMNS)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read export ``name`` from folder ``root`` as a file stream.

    The table may be a single file or a folder of part files. New part files, and new files or folders named
    ``name*.parquet``, become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
