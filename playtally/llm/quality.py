"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, to_json

from playtally.llm.frames import broadcast_if_small, document_key
from playtally.llm.word_model import WordModel
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.sources.scratch import (
    materialize,
    materialize_at,
    new_scratch_path,
    temporary_scratch,
)


@dataclass(frozen=True)
class PerplexityLimit:
    """Per-language limit: ``headroom`` times the ``quantile`` of the document perplexities.

    A headroom of 1 rejects a fixed fraction of every language, regardless of quality. The default
    rejects only high outliers, provided most documents in the language are of good quality.
    """

    quantile: float = 0.5
    # Good text reaches 2-3x the median per-word perplexity; word lists score far higher.
    headroom: float = 4.0
    # Languages with fewer documents to estimate the quantile from use the global limit.
    min_documents: int = 20


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a ``quality`` of 1 and no low-quality or toxic label."""
    trusted_expr = "min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS trusted"
    return (
        aggregate(labels, ["doc_id"], trusted_expr).filter("trusted").select("doc_id")
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 5,
    limit: PerplexityLimit = PerplexityLimit(),
) -> DataFrame:
    """Return ``doc_id, lang, trusted, perplexity, max_perplexity, kept, document_key`` per row.

    A word n-gram model of the given ``order`` is trained on documents whose ``doc_id`` is in
    ``trusted``. Their perplexities are biased low, so they are excluded from the quantiles. A null
    ``lang`` is treated as a separate language.

    Null text is scored as empty, and blank texts are always rejected. Identical texts in the same
    language get the same result, and the limit is inclusive. If no documents are trusted, or all
    are, there is no baseline and only blank texts are rejected. Other columns are ignored.
    """
    trusted_lookup = broadcast_if_small(
        trusted.selectExpr("doc_id", "1 AS mark").dropna().distinct()
    )
    prepared_docs = docs.select(
        "doc_id",
        col("lang").cast("string"),
        document_key().alias("document_key"),
        expr(r"coalesce(string(text) RLIKE r'\S', false) AS has_words"),
        "text",
    )
    scores_path = new_scratch_path(docs.sparkSession, "perplexities")
    with temporary_scratch(docs.sparkSession):
        model = WordModel(prepared_docs.join(trusted_lookup, "doc_id", "semi"), order)
        scored = model.perplexities(prepared_docs).join(
            trusted_lookup, "doc_id", "left"
        )
        scored = scored.selectExpr("* EXCEPT (mark)", "isnotnull(mark) AS trusted")
        scored = materialize_at(scored, scores_path).withColumn(
            "group", to_json(array("lang"))
        )
    limits, global_limit = _compute_perplexity_limits(
        scored.filter("has_words AND NOT trusted"), limit
    )
    return (
        lookup_join(scored, limits, "group", "document_key", "left")
        .withColumn("max_perplexity", coalesce("max_perplexity", lit(global_limit)))
        .selectExpr(
            *("doc_id", "lang", "trusted", "perplexity", "max_perplexity"),
            "has_words AND coalesce(perplexity <= max_perplexity, true) AS kept",
            "document_key",
        )
    )


def _compute_perplexity_limits(
    scored: DataFrame, limit: PerplexityLimit
) -> tuple[DataFrame, float | None]:
    """Return ``group, max_perplexity`` for groups with enough documents, and the global limit.

    Log perplexities are rounded up to three decimals to keep the histogram small at any scale.
    """
    bucket_expr = "ceil(1000 * ln(perplexity)) / 1000D AS level"
    histogram = aggregate(scored, ["group", bucket_expr], "count(*) AS documents")
    quantile_expr = f"exp(percentile(level, {limit.quantile}D, documents))"
    limit_expr = f"{limit.headroom}D * {quantile_expr} AS max_perplexity"
    limits = aggregate(histogram, ["group"], limit_expr, "sum(documents) AS total")
    limits = limits.filter(col("total") >= limit.min_documents).drop("total")
    return materialize(limits, "limits"), histogram.selectExpr(limit_expr).first()[0]
