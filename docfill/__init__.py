"""Backfill document collections from relational tables with Spark, and validate the result.

Package layers, from lowest to highest:

- ``functions`` and ``operators``: generic column expressions and DataFrame operators.
- ``sources`` and ``sinks``: table readers and document writers.
- ``schemas`` and ``rules``: wallet table schemas and business codes.
- ``plans`` and ``streaming``: the three jobs and their execution modes. Start at ``plans.feeds``.
- ``audits``, ``writelog``, ``estimates`` and ``models``: pre-load and post-load analysis.
"""
