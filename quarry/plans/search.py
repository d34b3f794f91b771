"""Searches over the shop's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.search import (
    build_similarity_index, build_trigram_index, most_similar, prefix_search, store_trigram_index, substring_search,
)
from quarry.sources.sinks import snapshot_path, source_version
from quarry.sources.tables import read_table


def users_by_name_prefix(users: DataFrame, first: str = "Bri", last: str = "Ka") -> DataFrame:
    """Users whose first and last names start with the given prefixes."""
    return prefix_search(users, {"first_name": first, "last_name": last}).select("user_id", "first_name", "last_name")


USERS_BY_NAME_PREFIX_SQL = """
SELECT user_id, first_name, last_name FROM shop_users
WHERE starts_with(first_name, 'Bri') AND starts_with(last_name, 'Ka')
"""


def users_by_phone_piece(users: DataFrame, index: DataFrame, needle: str = "adb") -> DataFrame:
    """Users whose phone number contains ``needle`` (literal, case-sensitive), via the trigram index."""
    return substring_search(users.select("user_id", "phone_number"), index, "user_id", "phone_number", needle)


USERS_BY_PHONE_PIECE_SQL = "SELECT user_id, phone_number FROM shop_users WHERE contains(phone_number, 'adb')"


def phone_index(spark: SparkSession, users: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """The stored trigram index of users' phone numbers, built when ``path`` holds none yet."""
    return store_trigram_index(build_trigram_index(users, "user_id", "phone_number"), path, refresh)


USERS_BY_SIMILAR_PHONE_SQL = """
WITH words AS (
  SELECT user_id, phone_number, unnest(regexp_extract_all(lower(phone_number), '[\\p{L}\\p{Nd}]+')) AS word
  FROM (SELECT user_id, phone_number FROM shop_users UNION ALL SELECT NULL, '+1-555')
), pieces AS (
  SELECT DISTINCT user_id, phone_number, substr('  ' || word || ' ', i, 3) AS piece
  FROM (SELECT *, unnest(range(1, length(word) + 2)) AS i FROM words)
), wanted AS (SELECT piece FROM pieces WHERE user_id IS NULL),
scores AS (
  SELECT user_id, phone_number, COUNT(*) FILTER (piece IN (FROM wanted)) AS shared, COUNT(*) AS own
  FROM pieces WHERE user_id IS NOT NULL GROUP BY ALL
), similarities AS (
  SELECT user_id, phone_number, shared / (own + (SELECT COUNT(*) FROM wanted) - shared) AS similarity FROM scores WHERE shared > 0
)
SELECT ROW_NUMBER() OVER (ORDER BY similarity DESC, user_id) AS rank, * FROM similarities ORDER BY rank LIMIT 5
"""


def run_prefix_search(spark: SparkSession, root: str):
    return users_by_name_prefix(read_table(spark, root, "shop_users"))


def run_trigram_search(spark: SparkSession, root: str):
    users = read_table(spark, root, "shop_users")
    # An index belongs to one state of the table; changed files get a new one.
    index = phone_index(spark, users, snapshot_path(spark, root, f"phone_trigrams-{source_version(users)}"))
    return users_by_phone_piece(users, index)


def run_similar_phones(spark: SparkSession, root: str, phone: str = "+1-555", k: int = 5) -> DataFrame:
    """The users whose phone numbers are most similar to ``phone``, found in a stored index."""
    users = read_table(spark, root, "shop_users")
    path = snapshot_path(spark, root, f"phone_similarity-{source_version(users)}")
    index = store_trigram_index(build_similarity_index(users, "user_id", "phone_number"), path)
    return most_similar(index, "user_id", "phone_number", phone, k)
