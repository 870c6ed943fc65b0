"""Train, serve and monitor a customer churn model on Apache Spark."""

__version__ = "0.1.0"
