"""DataFrame transformations and estimators used to build the jobs."""
