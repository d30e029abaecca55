"""Song and listener models, trained with Spark ML on features aggregated in Spark."""
