"""Row-level column expressions that do not trigger Spark jobs."""
