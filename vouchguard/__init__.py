"""Table profiling and reward audits for member-referral programmes, on Apache Spark."""

__version__ = "0.1.0"
