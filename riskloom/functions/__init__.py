"""Column expressions and query plan helpers. None of them triggers a Spark job."""
