"""Report definitions. Each is a function taking ``(spark, source)`` and keyword run parameters."""
