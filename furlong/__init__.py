"""Horse-racing data on Spark: from landed JSON files to marts, features and predictions."""

__version__ = "0.1.0"
