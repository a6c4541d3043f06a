"""tradelens: FX trade enrichment, statement extraction, document screening
and user-register maintenance as composable Spark DataFrame jobs."""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
