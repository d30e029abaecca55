"""Helpers for building small document tables for tests. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " Two  words ",
    "ÄÖ äö AO ao 日本語 🎵 no break wide　space nul\x00byte",
    "a line\n\na line\n \n \na line\r\n# <b> $5 & 10% | *",
    "x" * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "north": "ka ko lu mi na ri ta sa ve hei".split(),
    "south": "zh ba dro gu pé ño fi ss ol ux".split(),
    "east": "да ро ми на ку ле ш ть во з".split(),
    "west": "th wy qua ing ed cr ou ph y bl".split(),
}
LANGUAGES = list(_SYLLABLES)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts, ids=None, **extra_cols) -> DataFrame:
    """Build a DataFrame of ``doc_id, text`` and extra string columns. IDs default to 0, 1, ..."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    for name, values in {"text": texts, **extra_cols}.items():
        columns[name] = pa.array(values, pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temp columns, plus a dotted name."""
    return docs.withColumns({name: lit("clash") for name in (*names, "a.b")})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
