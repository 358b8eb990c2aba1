"""Column expression helpers that take and return Columns and never trigger a Spark job."""
