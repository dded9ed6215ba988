"""Daily genre metrics, leaderboards and audience reports computed from song play files with Spark."""

__version__ = "0.1.0"
