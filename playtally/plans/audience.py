"""Queries on listener behaviour, audience similarity and song-to-song transitions."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, sequences
from playtally.plans import sql_parts as sql
from playtally.sources.tables import read_table

_TRANSITIONS_SQL = f"""(
    SELECT song_id, next_song_id, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS share
    FROM (SELECT song_id, lead(song_id) OVER listener AS next_song_id,
                 lead(ts_ms) OVER listener - ts_ms AS gap_ms
          FROM {sql.COUNTABLE_PLAYS} WHERE user_id IS NOT NULL
          WINDOW listener AS (PARTITION BY user_id ORDER BY ts_ms, seq))
    WHERE next_song_id != song_id AND gap_ms <= 1800000 GROUP BY song_id, next_song_id)"""


def listener_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 10 songs, along with each song's overall rank."""
    return audience.top_songs_per_listener(read_table(spark, data_dir, "plays"))


LISTENER_TOP_SONGS_SQL = f"""
    WITH own AS (
        SELECT user_id, song_id, count(*) AS play_count, max(ts_ms) AS last_played_ms
        FROM {sql.COUNTABLE_PLAYS} WHERE user_id IS NOT NULL GROUP BY ALL),
    overall AS (
        SELECT song_id, row_number() OVER (ORDER BY count(*) DESC, song_id) AS overall_rank
        FROM {sql.COUNTABLE_PLAYS} GROUP BY song_id)
    SELECT user_id, rank, song_id, play_count, last_played_ms, overall_rank
    FROM {sql.top_k_per_group("own", by="user_id", k=10)} JOIN overall USING (song_id)"""


def fans_also_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 100 most played songs, find the top 10 by audience Jaccard similarity."""
    return audience.similar_audiences(read_table(spark, data_dir, "plays"))


FANS_ALSO_PLAYED_SQL = f"""
    WITH pairs AS (
        SELECT user_id, song_id, count(*) AS plays, count(*) OVER (PARTITION BY song_id) AS audience
        FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id),
    hits AS (
        SELECT song_id FROM pairs GROUP BY song_id ORDER BY sum(plays) DESC, song_id LIMIT 100),
    scored AS (
        SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_listeners,
               count(*) / (min(a.audience + b.audience) - count(*)) AS similarity
        FROM pairs a JOIN pairs b USING (user_id)
        WHERE a.song_id IN (FROM hits) AND a.song_id != b.song_id GROUP BY ALL)
    SELECT song_id, rank, other_song_id, shared_listeners, similarity
    FROM {sql.top_k_per_group("scored", "song_id", "similarity DESC, other_song_id", k=10)}"""


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song, find the five songs that listeners most often play next."""
    return sequences.rank_next_songs(read_table(spark, data_dir, "plays"))


NEXT_SONG_TRANSITIONS_SQL = f"""
    SELECT song_id, rank, next_song_id, transitions, share
    FROM {sql.top_k_per_group(_TRANSITIONS_SQL, "song_id", "transitions DESC, next_song_id", k=5)}"""


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over song transitions, excluding self-loops so repeats cannot inflate it."""
    return sequences.compute_song_page_rank(read_table(spark, data_dir, "plays"))


SONG_FLOW_RANK_SQL = f"""
    WITH RECURSIVE moves AS MATERIALIZED {_TRANSITIONS_SQL},
    nodes AS MATERIALIZED (
        SELECT song_id, count(*) OVER () AS n
        FROM {sql.COUNTABLE_PLAYS} WHERE user_id IS NOT NULL GROUP BY song_id),
    scores(step, song_id, score) AS (
        SELECT 0, song_id, 1 / n FROM nodes
        UNION ALL
        SELECT step + 1, nodes.song_id, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
        FROM nodes
        JOIN (SELECT step, sum(if(song_id IN (SELECT song_id FROM moves), 0, score)) AS stranded
              FROM scores GROUP BY step) ON step < 20
        LEFT JOIN (SELECT next_song_id, sum(score * share) AS inflow
                   FROM scores JOIN moves USING (song_id) GROUP BY ALL)
            ON next_song_id = nodes.song_id)
    SELECT song_id, score FROM scores WHERE step = 20"""


def replay_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by the songs they play on repeat, to flag possible manipulation."""
    return audience.find_replay_rings(read_table(spark, data_dir, "plays"))


REPLAY_RINGS_SQL = f"""
    WITH RECURSIVE loops AS (
        SELECT DISTINCT user_id, song_id FROM {sql.COUNTABLE_PLAYS} WHERE user_id IS NOT NULL
        GROUP BY user_id, song_id, {sql.floor_to_step("ts_ms", 3_600_000)} HAVING count(*) >= 10),
    reached(user_id, other) AS (
        SELECT user_id, user_id FROM loops
        UNION SELECT reached.user_id, b.user_id
        FROM reached JOIN loops a ON a.user_id = other JOIN loops b USING (song_id))
    SELECT reached.user_id, min(other) AS ring_id, count(DISTINCT other) AS ring_listeners,
           count(DISTINCT song_id) AS ring_songs
    FROM reached JOIN loops ON loops.user_id = other GROUP BY ALL"""
