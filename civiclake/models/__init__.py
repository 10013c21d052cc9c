"""Statistical models of response time and volume.

Spark aggregates the requests into sufficient statistics; NumPy receives only those, never individual request rows.
No model depends on row order or randomness, so results are reproducible.
"""
