"""Jobs over web visits (``page_visits``), user locations and user profiles.

Arrival order of visits is ``visit_id``; per-user running jobs scan in slices of
consecutive ids sized from the data (about ``SLICE_ROWS`` visits each), so the crawler user
is spread over many tasks.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import before_first, code_points, split_keep_empty, trim_spaces
from rillflow.operators import changelog, joins, ranking
from rillflow.operators.scan import last_row, running, sized_slices
from rillflow.operators.transforms import connect, lateral_split, union_all
from rillflow.operators.udf import map_with_setup, register_split_tokens
from rillflow.sources.tables import read_table

# Visits per slice of an ordered scan (on average).
SLICE_ROWS = 1_000_000


def _visits(spark, data_dir, *columns):
    return read_table(spark, data_dir, "page_visits", list(columns) if columns else None)


def _locations(spark, data_dir, *columns):
    return read_table(spark, data_dir, "user_locations", list(columns) if columns else None)


def _slices(df):
    return sized_slices(df, "visit_id", SLICE_ROWS, kind="int")


def _count_changes(spark, data_dir):
    df = _visits(spark, data_dir, "visit_id", "user_name", "url")
    return changelog.retract_changelog(df, ["user_name"], "visit_id", "url", _slices(df))


def visit_count_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the running count of visit URLs as adds and retractions, in order."""
    return _count_changes(spark, data_dir).orderBy("user_name", "seq", "pos")


def visit_count_upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit, a keyed upsert of the user's running count of visit URLs."""
    df = _visits(spark, data_dir, "visit_id", "user_name", "url")
    res = changelog.upsert_changelog(df, ["user_name"], "visit_id", "url", _slices(df))
    return res.select(F.col("visit_id").alias("seq"), "user_name", "cnt")


def retract_table_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table described by the retract changelog of visit counts; the job fails on a
    retraction of a row that is not there."""
    return changelog.applied_retractions(_count_changes(spark, data_dir), ["user_name", "cnt"],
                                         ["seq", "pos"])


def visit_count_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final keyed table of visit URL counts per user with the last visit id."""
    df = _visits(spark, data_dir, "visit_id", "user_name", "url")
    return df.groupBy("user_name").agg(F.count("url").alias("cnt"),
                                       F.max("visit_id").alias("last_seq"))


def fewest_visit_users(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n users with the fewest visit URLs (null names are one user)."""
    counts = _visits(spark, data_dir, "user_name", "url").groupBy("user_name") \
        .agg(F.count("url").alias("cnt"))
    top = ranking.order_limit(counts, [F.col("cnt").asc(), F.col("user_name").asc_nulls_first()],
                              n)
    return top.select("user_name", "cnt", "pos")


def url_lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit joined to the '#'-separated path tokens of its url."""
    df = _visits(spark, data_dir, "visit_id", "url")
    return lateral_split(df, "url", "#", ["visit_id"])


def url_left_lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``url_lateral_split``, keeping visits without tokens, padded with nulls."""
    df = _visits(spark, data_dir, "visit_id", "url")
    return lateral_split(df, "url", "#", ["visit_id"], outer=True)


def url_split_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL with a registered table function yielding url tokens and their lengths."""
    _visits(spark, data_dir, "visit_id", "url").createOrReplaceTempView("page_visits")
    fn = register_split_tokens(spark)
    return spark.sql(f"SELECT v.visit_id, t.token_no, t.token, t.token_len "
                     f"FROM page_visits v, LATERAL {fn}(v.url, '#') t")


def url_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """String column work on visits: length, contains, split, trim, concatenation."""
    df = _visits(spark, data_dir, "visit_id", "user_name", "url")
    name_trim = trim_spaces("user_name")
    return df.select(
        "visit_id", code_points("url").alias("url_len"),
        F.col("url").contains("#").alias("has_hash"),
        before_first("url", "#").alias("first_path"),
        name_trim.alias("name_trim"),
        F.concat(name_trim, F.lit("@"), F.col("url")).alias("tag"))


def visit_location_interval_join(spark: SparkSession, data_dir: str,
                                 bound_s: float = 5) -> DataFrame:
    """Each visit paired with the same user's location reports within ±5 s."""
    v = _visits(spark, data_dir, "visit_id", "user_name", "url", "ts")
    l_ = _locations(spark, data_dir, "loc_id", "user_name", "location", "ts") \
        .withColumnRenamed("user_name", "l_user").withColumnRenamed("ts", "loc_ts")
    pairs = joins.interval_join(v, l_, "user_name", "l_user", "ts", "loc_ts",
                                -bound_s, bound_s)
    return pairs.select("visit_id", "loc_id", "user_name", "url", "location",
                        F.col("ts").alias("visit_ts"), "loc_ts")


# SQL job: the same time-bounded join written with BETWEEN and interval literals. The
# 10-second slice joins the key so a busy user is matched slice by slice; each visit looks
# at the (at most two) slices its interval touches, so no pair is found twice.
VISIT_LOCATION_BETWEEN_QUERY = """
WITH v AS (
  SELECT visit_id, user_name, url, ts,
         explode(sequence(floor((unix_micros(ts) - 5000000) / 10000000),
                          floor((unix_micros(ts) + 5000000) / 10000000))) AS slice
  FROM page_visits),
l AS (
  SELECT loc_id, user_name, location, ts, floor(unix_micros(ts) / 10000000) AS slice
  FROM user_locations)
SELECT v.visit_id, l.loc_id, v.user_name, v.url, l.location
FROM v, l
WHERE v.user_name = l.user_name AND v.slice = l.slice
  AND l.ts BETWEEN v.ts - INTERVAL 5 SECOND AND v.ts + INTERVAL 5 SECOND
"""


def visit_location_sql_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL job: visits and location reports of the same user within ±5 s."""
    _visits(spark, data_dir, "visit_id", "user_name", "url", "ts") \
        .createOrReplaceTempView("page_visits")
    _locations(spark, data_dir, "loc_id", "user_name", "location", "ts") \
        .createOrReplaceTempView("user_locations")
    return spark.sql(VISIT_LOCATION_BETWEEN_QUERY)


def visit_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits joined with user profiles on the exact user name."""
    v = _visits(spark, data_dir, "visit_id", "user_name", "url")
    p = read_table(spark, data_dir, "user_profiles", ["name", "age", "city"])
    return joins.equi_join(v, p, "user_name", "name").select(
        "visit_id", "user_name", "url", "age", "city")


def visit_last_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with its user's last location report up to that time, and the user's city."""
    visits = _visits(spark, data_dir, "visit_id", "user_name", "url", "ts").withColumn("is_visit", F.lit(1))
    reports = _locations(spark, data_dir, "loc_id", "user_name", "location", "ts").withColumn("is_visit", F.lit(0))
    # One scan over both tables in time order; reports come before visits of the same time.
    both = visits.unionByName(reports.where(F.col("user_name").isNotNull()), allowMissingColumns=True)
    last = last_row(["ts", "loc_id"], "loc_id", "location", F.col("ts").alias("loc_ts"),
                    when=F.col("is_visit") == 0)
    seen = running(both, ["user_name"], ["ts", "is_visit", "visit_id", "loc_id"], {"seen": last},
                   sized_slices(both, "ts", SLICE_ROWS)).where(F.col("is_visit") == 1)
    cities = read_table(spark, data_dir, "user_profiles", ["name", "city"])
    return seen.join(cities, F.col("user_name") == F.col("name"), "left").select(
        "visit_id", "user_name", "url", "ts", "seen.loc_id", "seen.location", "seen.loc_ts", "city")


def async_profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with the visitor's stored age text, or the text 'null' without one.

    The profiles lookup is itself a table, so it is a left join (broadcast when the
    profiles are measured small); ``enrich.async_lookup`` serves lookups that call an
    outside service, with bounded concurrency and a timeout.
    """
    v = _visits(spark, data_dir, "visit_id", "user_name")
    p = read_table(spark, data_dir, "user_profiles", ["name", "age"])
    joined = joins.equi_join(v, p, "user_name", "name", "left")
    return joined.select("visit_id", "user_name",
                         F.coalesce(F.col("age"), F.lit("null")).alias("age_text"))


def visit_location_window_join(spark: SparkSession, data_dir: str,
                               size_s: float = 5) -> DataFrame:
    """All visit and location pairs of a user in the same 5 s tumbling window."""
    v = _visits(spark, data_dir, "visit_id", "user_name", "url", "ts")
    l_ = _locations(spark, data_dir, "loc_id", "user_name", "location", "ts") \
        .withColumnRenamed("user_name", "l_user").withColumnRenamed("ts", "loc_ts")
    pairs = joins.window_join(v, l_, "user_name", "l_user", "ts", "loc_ts", size_s)
    return pairs.select("w_start", "visit_id", "loc_id", "user_name", "url", "location")


def visit_location_window_cogroup(spark: SparkSession, data_dir: str,
                                  size_s: float = 10) -> DataFrame:
    """Per user and 10 s window, both sides' sizes, pair count and sorted ids."""
    v = _visits(spark, data_dir, "visit_id", "user_name", "ts")
    l_ = _locations(spark, data_dir, "loc_id", "user_name", "ts")
    grouped = joins.window_cogroup(
        v, l_, "user_name", "ts", "ts", size_s,
        [F.count(F.lit(1)).alias("n_visits"),
         F.sort_array(F.collect_list("visit_id")).alias("visit_ids")],
        [F.count(F.lit(1)).alias("n_locations"),
         F.sort_array(F.collect_list("loc_id")).alias("loc_ids")])
    empty = F.array().cast("array<bigint>")
    nv = F.coalesce(F.col("n_visits"), F.lit(0))
    nl = F.coalesce(F.col("n_locations"), F.lit(0))
    return grouped.select("user_name", "w_start", nv.alias("n_visits"),
                          nl.alias("n_locations"), (nv * nl).alias("n_pairs"),
                          F.coalesce(F.col("visit_ids"), empty).alias("visit_ids"),
                          F.coalesce(F.col("loc_ids"), empty).alias("loc_ids"))


def visit_location_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and location reports merged into one stream, duplicates kept."""
    v = _visits(spark, data_dir, "visit_id", "user_name", "ts").select(
        F.lit("visit").alias("source"), F.col("visit_id").alias("src_id"), "user_name", "ts")
    l_ = _locations(spark, data_dir, "loc_id", "user_name", "ts").select(
        F.lit("location").alias("source"), F.col("loc_id").alias("src_id"), "user_name", "ts")
    return union_all(v, l_)


def _visit_side(v: DataFrame) -> DataFrame:
    kept = v.where(F.col("url").isNotNull() & ~F.col("url").contains("#"))
    length = code_points("url")
    # A pseudo-random integer that is a function of the row, so retries agree.
    r = F.when(length > 0, F.pmod(F.xxhash64("visit_id", "url"), length)).otherwise(F.lit(0))
    return kept.select(F.lit("left").alias("side"), F.col("visit_id").alias("src_id"),
                       F.lit(1).alias("piece_no"), F.col("url").alias("piece"),
                       r.cast("int").alias("r"))


def _location_side(l_: DataFrame) -> DataFrame:
    pieces = l_.select("loc_id", F.posexplode(split_keep_empty("user_name", ".")))
    return pieces.select(F.lit("right").alias("side"), F.col("loc_id").alias("src_id"),
                         (F.col("pos") + 1).cast("int").alias("piece_no"),
                         F.col("col").alias("piece"), F.lit(None).cast("int").alias("r"))


def visit_location_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two differently shaped inputs, each mapped by its own function, merged."""
    v = _visits(spark, data_dir, "visit_id", "url")
    l_ = _locations(spark, data_dir, "loc_id", "user_name")
    return connect(v, l_, _visit_side, _location_side)


def load_page_rules() -> dict:
    """Stand-in for an expensive configuration load done once per task: page kinds by
    path pattern and the suffix appended to each url."""
    return {
        "token": uuid.uuid4().hex,
        "kinds": [(re.compile(r"^\./home\b"), "home"), (re.compile(r"^\./prod\b"), "product"),
                  (re.compile(r"^\./cart\b"), "cart")],
        "suffix": "#tagged",
    }


def classify_pages(rules: dict, batch: pd.DataFrame) -> pd.DataFrame:
    """Row function using the loaded rules: page kind and tagged url per visit."""
    def kind(url):
        if url is None:
            return None
        for pattern, name in rules["kinds"]:
            if pattern.search(url):
                return name
        return "other"

    urls = batch["url"].where(batch["url"].notna(), None)
    return pd.DataFrame({
        "visit_id": batch["visit_id"],
        "page_kind": [kind(u) for u in urls],
        "tagged_url": [None if u is None else u + rules["suffix"] for u in urls],
        "setup_token": rules["token"],
    })


def user_row_function_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row function whose configuration is loaded once per task, not per row.

    ``setup_token`` identifies the load that served each row, so the number of loads
    can be checked against the number of tasks.
    """
    df = _visits(spark, data_dir, "visit_id", "url")
    return map_with_setup(df, load_page_rules, classify_pages,
                          "visit_id bigint, page_kind string, tagged_url string, "
                          "setup_token string")




# Reference SQL (DuckDB dialect) stating what the jobs above return.

_VISIT_COUNTS = """
WITH c AS (
  SELECT visit_id, user_name, url,
    count(url) OVER (PARTITION BY user_name ORDER BY visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt,
    row_number() OVER (PARTITION BY user_name ORDER BY visit_id) AS rn
  FROM page_visits)"""

VISIT_COUNT_RETRACT_CHANGELOG_SQL = _VISIT_COUNTS + """
SELECT user_name, cnt, true AS is_add, visit_id AS seq, 1 AS pos FROM c WHERE rn = 1
UNION ALL
SELECT user_name, cnt - 1, false, visit_id, 1 FROM c WHERE rn > 1 AND url IS NOT NULL
UNION ALL
SELECT user_name, cnt, true, visit_id, 2 FROM c WHERE rn > 1 AND url IS NOT NULL"""

VISIT_COUNT_UPSERT_CHANGELOG_SQL = _VISIT_COUNTS + """
SELECT visit_id AS seq, user_name, cnt FROM c"""

RETRACT_TABLE_FROM_CHANGELOG_SQL = """
SELECT user_name, count(url) AS cnt FROM page_visits GROUP BY user_name"""

VISIT_COUNT_UPSERT_TABLE_SQL = """
SELECT user_name, count(url) AS cnt, max(visit_id) AS last_seq
FROM page_visits GROUP BY user_name"""

FEWEST_VISIT_USERS_SQL = """
SELECT user_name, cnt, CAST(row_number() OVER (ORDER BY cnt, user_name NULLS FIRST)
       AS INTEGER) AS pos
FROM (SELECT user_name, count(url) AS cnt FROM page_visits GROUP BY user_name)
ORDER BY cnt, user_name NULLS FIRST LIMIT 2"""

_URL_TOKENS = """
WITH t AS (
  SELECT visit_id, url,
    CASE WHEN url = '' THEN ['']
         WHEN regexp_replace(url, '#+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(url, '#+$', ''), '#') END AS toks
  FROM page_visits),
u AS (SELECT visit_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_no,
             unnest(toks) AS token FROM t)"""

URL_LATERAL_SPLIT_SQL = _URL_TOKENS + " SELECT visit_id, token_no, token FROM u"

URL_LEFT_LATERAL_SPLIT_SQL = _URL_TOKENS + """
SELECT visit_id, token_no, token FROM u
UNION ALL
SELECT visit_id, NULL, NULL FROM t WHERE toks IS NULL OR len(toks) = 0"""

URL_SPLIT_UDTF_SQL = _URL_TOKENS + """
SELECT visit_id, token_no, token, CAST(length(token) AS INTEGER) AS token_len FROM u"""

URL_STRING_FUNCTIONS_SQL = """
SELECT visit_id, CAST(length(url) AS INTEGER) AS url_len, contains(url, '#') AS has_hash,
  split_part(url, '#', 1) AS first_path, trim(user_name, ' ') AS name_trim,
  trim(user_name, ' ') || '@' || url AS tag
FROM page_visits"""

VISIT_LOCATION_INTERVAL_JOIN_SQL = """
SELECT v.visit_id, l.loc_id, v.user_name, v.url, l.location, v.ts AS visit_ts,
       l.ts AS loc_ts
FROM page_visits v JOIN user_locations l ON v.user_name = l.user_name
 AND l.ts BETWEEN v.ts - INTERVAL 5 SECOND AND v.ts + INTERVAL 5 SECOND"""

VISIT_LOCATION_SQL_INTERVAL_JOIN_SQL = """
SELECT v.visit_id, l.loc_id, v.user_name, v.url, l.location
FROM page_visits v JOIN user_locations l ON v.user_name = l.user_name
 AND l.ts BETWEEN v.ts - INTERVAL 5 SECOND AND v.ts + INTERVAL 5 SECOND"""

VISIT_PROFILE_JOIN_SQL = """
SELECT v.visit_id, v.user_name, v.url, p.age, p.city
FROM page_visits v JOIN user_profiles p ON v.user_name = p.name"""

ASYNC_PROFILE_ENRICH_SQL = """
SELECT v.visit_id, v.user_name, coalesce(p.age, 'null') AS age_text
FROM page_visits v LEFT JOIN user_profiles p ON v.user_name = p.name"""

VISIT_LOCATION_WINDOW_JOIN_SQL = """
SELECT make_timestamp((epoch_us(v.ts) // 5000000) * 5000000) AS w_start, v.visit_id,
       l.loc_id, v.user_name, v.url, l.location
FROM page_visits v JOIN user_locations l ON v.user_name = l.user_name
 AND epoch_us(v.ts) // 5000000 = epoch_us(l.ts) // 5000000"""

VISIT_LOCATION_WINDOW_COGROUP_SQL = """
WITH a AS (
  SELECT user_name, epoch_us(ts) // 10000000 AS w, count(*) AS n,
         list(visit_id ORDER BY visit_id) AS ids
  FROM page_visits WHERE user_name IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT user_name, epoch_us(ts) // 10000000 AS w, count(*) AS n,
         list(loc_id ORDER BY loc_id) AS ids
  FROM user_locations WHERE user_name IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.user_name, b.user_name) AS user_name,
  make_timestamp(coalesce(a.w, b.w) * 10000000) AS w_start,
  coalesce(a.n, 0) AS n_visits, coalesce(b.n, 0) AS n_locations,
  coalesce(a.n, 0) * coalesce(b.n, 0) AS n_pairs,
  coalesce(a.ids, CAST([] AS BIGINT[])) AS visit_ids,
  coalesce(b.ids, CAST([] AS BIGINT[])) AS loc_ids
FROM a FULL OUTER JOIN b ON a.user_name = b.user_name AND a.w = b.w"""

VISIT_LOCATION_UNION_SQL = """
SELECT 'visit' AS source, visit_id AS src_id, user_name, ts FROM page_visits
UNION ALL
SELECT 'location', loc_id, user_name, ts FROM user_locations"""

VISIT_LAST_KNOWN_LOCATION_SQL = """
SELECT v.visit_id, v.user_name, v.url, v.ts, l.loc_id, l.location, l.ts AS loc_ts, p.city
FROM page_visits v
LEFT JOIN (
  SELECT v.visit_id, max((l.ts, l.loc_id)) AS latest
  FROM page_visits v JOIN user_locations l ON l.user_name = v.user_name AND l.ts <= v.ts
  GROUP BY v.visit_id) m USING (visit_id)
LEFT JOIN user_locations l ON l.loc_id = m.latest[2]
LEFT JOIN user_profiles p ON p.name = v.user_name"""
