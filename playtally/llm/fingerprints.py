"""Threshold-scaled document sketches, using only Spark's built-in functions.

A sketch holds every shingle hash in the lowest ``fraction`` of the hash range (FracMinHash; Irber
et al., "Lightweight compositional analysis of metagenomes", 2022). It grows with its document, so
unlike a fixed-size sketch it can estimate containment between documents of very different sizes.
The union of two sketches is the sketch of both documents' shingles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playtally.llm.frames import sanitize_text
from playtally.operators.joins import lookup_join


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class ScaledSketch:
    """Sketches texts by sampling a ``fraction`` of their shingles of ``width`` lower-cased words.

    A sketch is a sorted array of non-negative hashes. A text under ``width`` words is one shingle,
    and a null or blank text has an empty sketch. A short text with no hash under the threshold falls
    back to its minimum hash, so that it can still be distinguished from other texts.
    """

    width: int = 5
    fraction: float = 0.125

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError("width must be positive and fraction in (0, 1]")

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a text."""

        def hash_shingles(words: Column) -> Column:
            starts = sequence(lit(1), greatest(size(words) - self.width + 1, lit(1)))
            hashes = transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(words, start, width)), 1
                ),
            )
            return when(size(words) > 0, hashes).otherwise(array())

        width = lit(self.width)
        words = array_remove(split(lower(sanitize_text(text)), r"\s+"), "")
        return self.scale(_let(words, hash_shingles))

    def scale(self, hashes: Column) -> Column:
        """Downsample any array of hashes to a sketch, such as one built with a larger fraction."""

        def build_sketch(all_hashes: Column) -> Column:
            with_min_hash = array_union(
                self._sampled(all_hashes), array(array_min(all_hashes))
            )
            return sort_array(array_compact(with_min_hash))

        return _let(hashes, build_sketch)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of both documents' shingles."""
        return self.scale(concat(left, right))

    def jaccard(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two documents' shingles; 1 if both sketches are empty."""
        intersection_size = size(array_intersect(left, right))
        total = size(left) + size(right)
        return _let(
            intersection_size,
            lambda shared: coalesce(try_divide(shared, total - shared), lit(1.0)),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles in ``reference``; null if none was sampled."""
        return _let(
            self._sampled(query),
            lambda sampled: try_divide(
                size(array_intersect(sampled, reference)), size(sampled)
            ),
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``sketch``, computed from ``text``. Keeps every row and needs no shuffle."""
        return docs.withColumn("sketch", self.of("text"))

    def pool(self, sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Merge each group's sketches, returning one row per ``hash`` so that size is not limited."""
        hashes = explode(self._sampled(col("sketch"))).alias("hash")
        return sketches.select(*by, hashes).distinct()

    def containment_in(self, sketches: DataFrame, pool: DataFrame) -> DataFrame:
        """Return ``doc_id, containment``: the fraction of each document in an ungrouped ``pool``.

        Rows with the same id, including null, count as one document.
        """
        hashes = explode_outer(self._sampled(col("sketch"))).alias("hash")
        pool_hashes = pool.selectExpr("hash", "true AS pooled")
        joined = lookup_join(
            sketches.select("doc_id", hashes), pool_hashes, "hash", "doc_id", "left"
        )
        containment = try_divide(count("pooled"), count("hash"))
        return joined.groupBy("doc_id").agg(containment.alias("containment"))

    def _sampled(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda value: value <= int(self.fraction * 2**63) - 1)
