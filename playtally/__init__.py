"""Windowed top-K charts over song plays, as Spark batch and streaming jobs."""

from playtally.config import ChartSpec

__all__ = ["ChartSpec"]
