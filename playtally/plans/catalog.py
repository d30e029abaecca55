"""Song catalogue queries: upserts, metadata history, mismatch audits and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.jobs.song_catalog import SongCatalog
from playtally.operators.catalog import (
    canonicalize_song_ids,
    audit_label_mismatches,
    build_label_history,
    group_duplicate_songs,
)
from playtally.operators.charts import build_song_charts
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table


def _normalize_text_sql(text_expr: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({text_expr})), '[ \t\n\r]+', ' ', 'g'), ' ')"


def upsert_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each song's most recently received name and artist into a stored catalogue."""
    catalog = SongCatalog(spark, new_scratch_path(spark, "catalog"))
    catalog.initialize(read_table(spark, data_dir, "songs"))
    catalog.merge(read_table(spark, data_dir, "plays"))
    return catalog.read()


UPSERT_SONG_CATALOG_SQL = """
    WITH newest AS (
        SELECT * FROM plays WHERE song_id || song_name || artist IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY song_id))
    SELECT song_id, coalesce(n.song_name, s.song_name) AS song_name,
           coalesce(n.artist, s.artist) AS artist, seq AS source_seq,
           CASE WHEN s.song_id IS NULL THEN 'insert'
               WHEN seq IS NULL OR (n.song_name = s.song_name AND n.artist = s.artist) THEN 'keep'
               ELSE 'update' END AS action
    FROM songs s FULL JOIN newest n USING (song_id)"""


def song_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each song's name and artist, for auditing past charts."""
    return build_label_history(read_table(spark, data_dir, "plays"))


SONG_LABEL_HISTORY_SQL = """
    WITH marked AS (
        SELECT *, lag(seq) OVER song IS NULL OR song_name IS DISTINCT FROM lag(song_name) OVER song
                      OR artist IS DISTINCT FROM lag(artist) OVER song AS starts_version
        FROM plays WHERE song_id IS NOT NULL WINDOW song AS (PARTITION BY song_id ORDER BY seq)),
    numbered AS (
        SELECT *, count(*) FILTER (starts_version) OVER (PARTITION BY song_id ORDER BY seq)
                      AS version
        FROM marked)
    SELECT song_id, version, song_name, artist, min(seq) AS valid_from_seq,
           lead(min(seq)) OVER (PARTITION BY song_id ORDER BY version) AS valid_to_seq,
           count(*) AS play_count
    FROM numbered GROUP BY song_id, version, song_name, artist"""


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with plays that do not match the catalogue and could mislabel a chart entry."""
    return audit_label_mismatches(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "songs")
    )


CATALOG_MISMATCH_AUDIT_SQL = f"""
    WITH judged AS (
        SELECT p.song_id, CASE WHEN s.song_id IS NULL THEN 'unknown'
            WHEN p.song_name || p.artist || s.song_name || s.artist IS NULL THEN 'unlabelled'
            WHEN p.song_name = s.song_name AND p.artist = s.artist THEN 'identical'
            WHEN {_normalize_text_sql("p.song_name")} = {_normalize_text_sql("s.song_name")}
                AND {_normalize_text_sql("p.artist")} = {_normalize_text_sql("s.artist")} THEN 'cosmetic'
            ELSE 'conflicting' END AS verdict
        FROM plays p LEFT JOIN songs s ON p.song_id = s.song_id WHERE p.song_id IS NOT NULL)
    SELECT song_id, count(*) FILTER (verdict = 'unknown') AS unknown_plays,
           count(*) FILTER (verdict = 'unlabelled') AS unlabelled_plays,
           count(*) FILTER (verdict = 'identical') AS identical_plays,
           count(*) FILTER (verdict = 'cosmetic') AS cosmetic_plays,
           count(*) FILTER (verdict = 'conflicting') AS conflicting_plays
    FROM judged GROUP BY song_id HAVING identical_plays < count(*)"""


def duplicate_song_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group song IDs that refer to the same recording across reissues and renames."""
    plays = read_table(spark, data_dir, "plays")
    songs = read_table(spark, data_dir, "songs")
    return group_duplicate_songs(plays, songs)


DUPLICATE_SONG_GROUPS_SQL = f"""
    WITH RECURSIVE sightings AS (
        SELECT song_id, {_normalize_text_sql("song_name")} AS title, {_normalize_text_sql("artist")} AS credit,
               sum(played) AS played
        FROM (SELECT song_id, song_name, artist, 1 AS played FROM plays
              UNION ALL SELECT song_id, song_name, artist, 0 FROM songs)
        WHERE song_id != '' GROUP BY ALL),
    links AS (
        SELECT a.song_id AS source, b.song_id AS target
        FROM sightings a JOIN sightings b USING (title, credit) WHERE title != '' AND credit != ''),
    reached(song_id, other) AS (
        SELECT song_id, song_id FROM sightings
        UNION SELECT song_id, target FROM reached JOIN links ON source = other)
    SELECT song_id, group_id, count(*) OVER members AS group_size,
           (sum(played) OVER members)::BIGINT AS group_plays
    FROM (SELECT song_id, min(other) AS group_id FROM reached GROUP BY ALL)
    JOIN (SELECT song_id, sum(played) AS played FROM sightings GROUP BY ALL) USING (song_id)
    WINDOW members AS (PARTITION BY group_id)"""


def recording_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank recordings per window, combining plays of duplicate songs under their smallest ID."""
    duplicate_groups = duplicate_song_groups(spark, data_dir)
    return build_song_charts(
        canonicalize_song_ids(read_table(spark, data_dir, "plays"), duplicate_groups),
        spec,
    )


RECORDING_CHART_SQL = f"""
    WITH recordings AS (
        SELECT * REPLACE (coalesce(group_id, song_id) AS song_id)
        FROM {sql.COUNTABLE_PLAYS} LEFT JOIN ({DUPLICATE_SONG_GROUPS_SQL}) USING (song_id))
    SELECT {sql.CHART_COLUMNS} FROM {sql.top_k_per_group(sql.song_counts(sql.explode_windows("recordings")))}"""
