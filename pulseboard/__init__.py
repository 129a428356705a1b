"""pulseboard: social-app usage analytics on Apache Spark.

Raw usage export lines flow through bronze (as landed), silver (cleaned) and
gold (per-user and per-country rollups, risk tiers, model predictions) layers.
Every step is a DataFrame transformation that Catalyst plans and Spark runs in
parallel; I/O stays at the edges in ``pulseboard.sources``.
"""

__all__ = ["schemas", "session"]
