"""Text formatting for chart reports."""

from playtally.functions.time import iso_instant

# Downstream consumers depend on this report layout.
HEADER_FORMAT = "TopK Result [%s - %s]:\n"
ENTRY_FORMAT = "  %d. %s by %s - %d plays\n"


def format_report() -> str:
    """Format a chart record as a header and one line per song. Nulls print as ``null``."""
    bounds = f"{iso_instant('window_start_ms')}, {iso_instant('window_end_ms')}"
    line = f"format_string('{ENTRY_FORMAT}', i + 1, song.song_name, song.artist, song.play_count)"
    lines = f"transform(top_songs, (song, i) -> {line})"
    return f"concat_ws('', format_string('{HEADER_FORMAT}', {bounds}), {lines})"
