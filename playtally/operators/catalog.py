"""Reconcile song labels (name and artist) across plays and against the song catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playtally.functions.text import normalize_text
from playtally.operators.graph import find_connected_components
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.operators.windows import LABEL_EXPR
from playtally.sources.scratch import materialize

_SONG_LABEL_COLUMNS = ("song_id", "song_name", "artist")
_MATCH_CATEGORIES = ("unknown", "unlabelled", "identical", "cosmetic", "conflicting")


def _count_plays_by_label(plays: DataFrame) -> DataFrame:
    return aggregate(
        plays.filter("song_id IS NOT NULL"), _SONG_LABEL_COLUMNS, "count(*) AS plays"
    )


def upsert_catalog_labels(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Upsert each song's latest complete labels into the catalogue, recording the ``action``.

    ``source_seq`` identifies the play that supplied an entry's labels, if any. Older plays never
    overwrite newer labels, so batches can be loaded in any order.
    """
    labelled_plays = plays.dropna(subset=_SONG_LABEL_COLUMNS)
    latest_labels = aggregate(labelled_plays, ["song_id"], f"max({LABEL_EXPR}) AS sent")
    catalog_labels = catalog.selectExpr(
        "song_id", "struct(source_seq AS seq, song_name, artist) AS old"
    )
    action_expr = """CASE WHEN old IS NULL THEN 'insert'
        WHEN old.song_name <=> new.song_name AND old.artist <=> new.artist THEN 'keep'
        ELSE 'update' END AS action"""
    return (
        catalog_labels.join(latest_labels, "song_id", "full")
        .selectExpr("*", "greatest(old, sent) AS new")
        .selectExpr(
            "song_id",
            "new.song_name",
            "new.artist",
            "new.seq AS source_seq",
            action_expr,
        )
    )


def build_label_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each song's labels, versioned from 1 in arrival order."""
    labels = plays.filter("song_id IS NOT NULL").selectExpr(*_SONG_LABEL_COLUMNS, "seq")
    same_labels = "next.song_name <=> song_name AND next.artist <=> artist"
    replaced_at_expr = f"if({same_labels}, NULL, next.seq)"
    labels_with_next = RangeChunker(labels, ["song_id", "seq"]).with_next(
        by=["song_id"]
    )
    with_changes = labels_with_next.selectExpr(
        *labels.columns, "chunk", f"{replaced_at_expr} AS replaced_at"
    )
    versioned = with_preceding_aggregate(
        with_changes,
        "earlier",
        "sum",
        "int(replaced_at IS NOT NULL)",
        order="seq",
        by=["song_id"],
    )
    return aggregate(
        versioned,
        ["song_id", "earlier + 1 AS version", "song_name", "artist"],
        "min(seq) AS valid_from_seq",
        "max(replaced_at) AS valid_to_seq",
        "count(*) AS play_count",
    )


def audit_label_mismatches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays by match category for songs with any play that differs from the catalogue."""
    catalog_labels = songs.selectExpr(
        "song_id",
        "song_name AS listed_name",
        "artist AS listed_artist",
        "true AS listed",
    )
    joined = lookup_join(
        _count_plays_by_label(plays),
        catalog_labels,
        "song_id",
        "song_name, artist",
        "left",
    )
    raw_category_expr = """CASE WHEN listed IS NULL THEN 'unknown'
        WHEN concat(song_name, artist, listed_name, listed_artist) IS NULL THEN 'unlabelled'
        WHEN song_name = listed_name AND artist = listed_artist THEN 'identical' END AS plain"""

    def normalize_if_unclassified(col_name: str) -> Column:
        return normalize_text(expr(f"if(plain IS NULL, {col_name}, NULL)"))

    normalized_match = (
        normalize_if_unclassified("song_name")
        == normalize_if_unclassified("listed_name")
    ) & (
        normalize_if_unclassified("artist")
        == normalize_if_unclassified("listed_artist")
    )
    joined = joined.selectExpr("*", raw_category_expr).withColumn(
        "alike", normalized_match
    )
    category_expr = "coalesce(plain, if(alike, 'cosmetic', 'conflicting')) AS verdict"
    classified = joined.selectExpr("song_id", "plays", category_expr)
    total_exprs = (
        f"sum(if(verdict = '{category}', plays, 0)) AS {category}_plays"
        for category in _MATCH_CATEGORIES
    )
    audit = aggregate(
        classified,
        ["song_id"],
        *total_exprs,
        "bool_or(verdict != 'identical') AS differs",
    )
    return audit.filter("differs").drop("differs")


def group_duplicate_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Transitively group song ids that have ever shared a normalized name and artist."""
    label_counts = _count_plays_by_label(plays).unionByName(
        songs.selectExpr(*_SONG_LABEL_COLUMNS, "0L AS plays")
    )
    normalized = label_counts.filter("song_id != ''").withColumns(
        {"song_name": normalize_text("song_name"), "artist": normalize_text("artist")}
    )
    # Normalized text has no line breaks, so a newline is a safe delimiter between name and artist.
    match_key_expr = r"if(song_name != '' AND artist != '', concat(song_name, '\n', artist), NULL) AS label"
    labels = aggregate(normalized, ["song_id", match_key_expr], "sum(plays) AS plays")
    labels = materialize(labels, "folded-labels")

    groups = find_connected_components(
        labels.filter("label IS NOT NULL"), "song_id", "label"
    )
    members = (
        aggregate(labels, ["song_id"], "sum(plays) AS plays")
        .join(groups, "song_id", "left")
        .selectExpr("song_id", "coalesce(group_id, song_id) AS group_id", "plays")
    )
    members = materialize(members, "group-members")
    group_stats = aggregate(
        members, ["group_id"], "count(*) AS group_size", "sum(plays) AS group_plays"
    )
    return lookup_join(members, group_stats, "group_id", "song_id").selectExpr(
        "song_id", "group_id", "group_size", "group_plays"
    )


def canonicalize_song_ids(plays: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each play's song id with its group id from :func:`group_duplicate_songs`."""
    aliases = groups.filter("song_id != group_id").select("song_id", "group_id")
    joined = lookup_join(
        plays, materialize(aliases, "aliases"), "song_id", "seq", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (song_id, group_id)", "coalesce(group_id, song_id) song_id"
    )
