"""Spark jobs for multi-merchant stamp-card loyalty programmes.

The package turns the tables of a loyalty platform (merchants, cards, scan
events, card commands, gateway requests, sign-ups, verification traffic) into
reports, verdict logs, new snapshot versions and privacy/retention outputs.

Layout:

* ``sources``    typed table readers and versioned writers
* ``functions``  column expressions shared by several jobs (masking, hashing,
                 local time, periods)
* ``operators``  DataFrame -> DataFrame building blocks, one module per area
* ``plans``      runnable jobs ``job(spark, root)`` that read the tables under
                 ``root`` and apply operators with their default parameters
* ``streaming``  Structured Streaming twins of the stateful jobs
"""

from stampwise.rules import Rules

__all__ = ["Rules"]
