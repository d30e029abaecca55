"""Detect and redact credentials using known patterns and a characters-per-token heuristic.

A tokenizer trained on natural text averages three or four characters per token on words and
names, but little more than one on random strings.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from playtally.llm.frames import Columns, annotate

# Patterns that are always reported, as (kind, regex, minimum length of the ``secret`` group).
_SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    ("access", re.compile(r"(?P<secret>AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"(?P<secret>[0-9a-f]{16,})"), 16),
)

# Known false positives: strings that look random but are not credentials.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      [0-9A-F]{32} | [0-9A-F]{40} | [0-9A-F]{64} | [0-9A-F]{128}  # MD5 and SHA digests
    | (md5|sha1|sha256|sha384|sha512)-.+                          # digests that name their kind
    | (.*[/_-])?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}/?  # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                 # ULIDs
    | [0-9TZ+/_-]+                                                # numbers, dates and times
    """,
    re.VERBOSE,
)
# An identifier or path segment: a number, or a single-case or camelCase word with optional digits.
_NAME_PART = re.compile(r"([a-z]*+([A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]*+")
_NAME_SEPARATOR = re.compile(r"[+/_=-]")

# Splits text into words before the merges from a tiktoken rank file are applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging can be quadratic in word length, so longer strings are tokenized in chunks.
_CHARS_PER_CALL = 512

_FINDINGS_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, redacted STRING"
)


@dataclass(frozen=True)
class SecretRules:
    """Settings for random string detection and redaction.

    A string of at least ``min_chars`` is random if it averages under ``max_chars_per_token``.
    Alphabetic strings with word-like casing must also reach ``min_word_chars``, because shorter
    real words can have an equally low ratio.
    """

    min_chars: int = 16
    max_chars_per_token: float = 1.9
    mask: str = "[SECRET]"
    min_word_chars: int = 20


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


def scan_secrets(
    docs: DataFrame, ranks_path: str, rules: SecretRules = SecretRules()
) -> DataFrame:
    """Add ``secrets`` (spans detected in ``text``) and ``redacted`` (the text with them masked).

    ``ranks_path`` is a tiktoken rank file, read on the driver. Spans are end-exclusive code point
    offsets, sorted by start and then by kind in this order:

    - ``assign``: a name such as ``password`` and a value of 12 or more characters, which is masked.
    - ``access``: an access key id.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: a string with few characters per token that is neither a known digest or id format
      nor inside a span of another kind. For identifiers and paths, only long segments are checked.

    All rows are preserved and no shuffle is required. Null text is treated as empty. Overlapping
    spans share one mask. Existing columns with the same names are overwritten.
    """
    ranks = Path(ranks_path).read_bytes()

    def scan_batch(texts: pa.Array) -> Columns:
        encoding = _load_encoding(ranks)
        secrets = []
        redacted = []
        for text in texts.to_pylist():
            findings = list(_find_pattern_matches(text))
            findings += list(_find_random_strings(text, findings, encoding, rules))
            findings.sort(key=lambda finding: finding.start)
            secrets.append([finding[:3] for finding in findings])
            redacted.append(_redact(text, findings, rules.mask))
        return {"secrets": secrets, "redacted": redacted}

    return annotate(docs, scan_batch, _FINDINGS_SCHEMA)


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "scan", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_pattern_matches(text: str) -> Iterator[_Finding]:
    for kind, pattern, min_length in _SECRET_PATTERNS:
        for match in pattern.finditer(text):
            if len(match["secret"]) >= min_length:
                yield _Finding(kind, *match.span(), match.start("secret"))


def _find_random_strings(
    text: str,
    pattern_findings: list[_Finding],
    encoding: tiktoken.Encoding,
    rules: SecretRules,
) -> Iterator[_Finding]:
    reported = bytearray(len(text))
    for finding in pattern_findings:
        reported[finding.start : finding.end] = b"\x01" * (finding.end - finding.start)
    for match in re.finditer(rf"[A-Za-z0-9+/_-]{{{rules.min_chars},}}={{0,2}}", text):
        if not all(reported[match.start() : match.end()]) and _is_random(
            match[0], encoding, rules
        ):
            yield _Finding("random", *match.span(), match.start())


def _is_random(string: str, encoding: tiktoken.Encoding, rules: SecretRules) -> bool:
    if _ALLOWLIST_PATTERN.fullmatch(string):
        return False
    parts, candidates = _NAME_SEPARATOR.split(string), [string]
    if all(map(_NAME_PART.fullmatch, parts)):
        # Lowercase first, because real words in uppercase also have few characters per token.
        candidates = [part.lower() for part in parts if _may_be_key(part, rules)]
    return any(
        len(candidate) < rules.max_chars_per_token * _tokens(candidate, encoding)
        for candidate in candidates
    )


def _may_be_key(part: str, rules: SecretRules) -> bool:
    """Return whether a segment is long enough to distinguish from a word and not mostly digits."""
    num_letters = len(part.rstrip("0123456789"))
    min_length = rules.min_word_chars if num_letters == len(part) else rules.min_chars
    return max(min_length, rules.min_chars) <= len(part) <= 2 * num_letters


def _tokens(string: str, encoding: tiktoken.Encoding) -> int:
    chunks = (
        string[i : i + _CHARS_PER_CALL] for i in range(0, len(string), _CHARS_PER_CALL)
    )
    return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _redact(text: str, findings: list[_Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
