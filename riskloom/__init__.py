"""Customer credit risk modelling from transaction data, built on Apache Spark."""

__version__ = "0.1.0"
