"""Brute-force reference implementations of charts and leaderboards for testing the operators."""

from collections import defaultdict
from random import Random

from playtally.config import ChartSpec
from tests.rows import play


def generate_random_plays(
    seed: int, count: int = 400, seconds: int = 3 * 3600
) -> list[dict]:
    """Generate roughly time-ordered plays of up to 30 songs, with many ties and changing names."""
    rng = Random(seed)
    return [
        play(
            seq,
            f"s{int(rng.paretovariate(0.7)) % 30}",
            (seq * seconds // count - rng.choice([0, 0, 0, 20, 400, 4000])) // 5 * 5,
            user_id=f"u{rng.randrange(6)}",
            song_name=f"take {rng.randrange(100)}",
        )
        for seq in range(count)
    ]


def get_window_starts(ts_ms: int, spec: ChartSpec) -> list[int]:
    last_start_ms = ts_ms // spec.slide_ms * spec.slide_ms
    return list(range(last_start_ms, ts_ms - spec.size_ms, -spec.slide_ms))


def counts(
    plays: list[dict], spec: ChartSpec, drop_late: bool = False
) -> dict[int, dict]:
    """Return a mapping of window start -> song -> (play count, latest name by arrival)."""
    result = defaultdict(dict)
    high_water_ms = float("-inf")
    for row in sorted(plays, key=lambda row: row["seq"]):
        for start in get_window_starts(row["ts_ms"], spec):
            if not (
                drop_late and high_water_ms >= start + spec.size_ms + spec.delay_ms
            ):
                play_count, _ = result[start].get(row["song_id"], (0, None))
                result[start][row["song_id"]] = (play_count + 1, row["song_name"])
        high_water_ms = max(high_water_ms, row["ts_ms"])
    return dict(sorted(result.items()))


def closed(
    window_counts: dict[int, dict], plays: list[dict], spec: ChartSpec
) -> dict[int, dict]:
    cutoff_ms = max(row["ts_ms"] for row in plays) - spec.delay_ms - spec.size_ms
    return {
        start: songs for start, songs in window_counts.items() if start <= cutoff_ms
    }


def best(songs: dict, k: int) -> dict:
    return dict(sorted(songs.items(), key=lambda item: (-item[1][0], item[0]))[:k])


def rank_songs_per_window(window_counts: dict[int, dict], k: int) -> list[tuple]:
    """Return (window start, rank, song, play count, name) for each window's top ``k`` songs."""
    return [
        (start, rank, song, *entry)
        for start, songs in window_counts.items()
        for rank, (song, entry) in enumerate(best(songs, k).items(), 1)
    ]


def compute_running_peaks(window_counts: dict[int, dict]) -> dict[int, dict]:
    """Map window start -> song -> peak entry up to that window, keeping the earliest on ties."""
    entries_by_song = defaultdict(list)
    result = {}
    for start, songs in window_counts.items():
        for song, entry in songs.items():
            entries_by_song[song].append(entry)
        result[start] = {
            song: max(entries, key=lambda e: e[0])
            for song, entries in entries_by_song.items()
        }
    return result


RANKED_COLUMNS = ("window_start_ms", "rank", "song_id", "play_count", "song_name")
