"""Scalar helpers that take and return Spark SQL expression strings unless documented otherwise."""
