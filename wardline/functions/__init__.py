"""Scalar expression helpers. Each takes and returns Spark SQL expression strings."""
