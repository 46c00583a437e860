"""Queries over the search log: what people search for in one visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sessions as V
from ..operators import suggestions as G
from ..session import job_dir
from ..sources.tables import read_table


def query_session_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The searches of every 30-minute session in order, and how often a user's sessions end in a click."""
    return V.session_paths(V.log_entries(read_table(spark, base_dir, "search_log")))


def query_reformulations(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people search for next when a search gets no click, to feed suggestions and synonym lists."""
    return V.reformulations(V.log_entries(read_table(spark, base_dir, "search_log")))


def search_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the search box's suggestions for everything a person may have typed, and reads them back."""
    path = job_dir(spark, "suggestions")
    G.publish(G.suggestions(read_table(spark, base_dir, "search_log")), path)
    return G.current(spark, path)


# --- the same results as DuckDB statements ---------------------------------------------

SESSIONS_SQL = r"""
l AS (SELECT DISTINCT entry_id, user_id, is_click, happened_at,
             regexp_replace(lower(replace(query, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS query
      FROM search_log WHERE query <> ''),
p AS (SELECT *, lag(happened_at) OVER u AS before, lag(is_click) OVER u AS clicked, lag(query) OVER u AS asked
      FROM l WINDOW u AS (PARTITION BY user_id ORDER BY happened_at, entry_id)),
s AS (SELECT *, before IS NULL OR happened_at - before >= INTERVAL 30 MINUTE AS starts FROM p)"""

QUERY_SESSION_PATHS_SQL = f"""WITH {SESSIONS_SQL},
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY happened_at, entry_id) AS session FROM s),
g AS (SELECT user_id, CAST(session AS INT) AS session, min(happened_at) AS started_at,
             coalesce(list(query ORDER BY happened_at, entry_id) FILTER (NOT is_click), []) AS path,
             last(is_click ORDER BY happened_at, entry_id) AS clicked,
             last(query ORDER BY happened_at, entry_id) AS query
      FROM n GROUP BY user_id, session),
e AS (SELECT *, clicked AND coalesce(query = path[-1], false) AS ends_in_click FROM g)
SELECT user_id, session, started_at, path, ends_in_click,
       avg(CAST(ends_in_click AS INT)) OVER (PARTITION BY user_id) AS click_share FROM e"""

QUERY_REFORMULATIONS_SQL = f"""WITH {SESSIONS_SQL}
SELECT asked AS query, query AS next_query, count(*) AS n, count(DISTINCT user_id) AS users
FROM s WHERE NOT starts AND NOT is_click AND NOT clicked AND asked <> query GROUP BY ALL"""

SEARCH_SUGGESTIONS_SQL = r"""WITH
q AS (SELECT trim(regexp_replace(lower(replace(query, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'),
                  chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS query, user_id
      FROM search_log WHERE NOT is_click),
u AS (SELECT query, count(DISTINCT user_id) AS users FROM q WHERE query <> '' GROUP BY query),
p AS (SELECT substring(query, 1, CAST(unnest(range(1, length(query) + 1)) AS INT)) AS prefix, query, users FROM u)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY users DESC, query) AS INT) AS rank, query, users
FROM p QUALIFY rank <= 10"""
