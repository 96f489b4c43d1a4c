"""Baseball data jobs for Spark: from raw feeds to home-win forecasts."""

__version__ = "0.1.0"
