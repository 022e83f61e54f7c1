"""Turn sleep, caffeine, workout and nutrition logs into validated daily features on Spark."""

__version__ = "0.1.0"
