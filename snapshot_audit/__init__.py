"""Audit workspace migrations and lake activity with Spark DataFrames.

The library reads raw inventory captures (paged JSON listing responses of a
source and a target workspace) and the transaction logs, metastore listing,
table descriptions and owner reviews of a data lake. It turns them into typed
tables, reconciles the two workspaces, reports table activity and plans the
recreation of instance pools.

Layout:

* ``sources``   -- declared schemas and readers of the raw input tables.
* ``functions`` -- column expressions (strict JSON typing, text formats).
* ``operators`` -- reusable DataFrame operators (bag difference, skew-safe
  lag, graph closure, slowly changing history).
* ``plans``     -- the audit queries, each a DataFrame-to-DataFrame function
  plus a ``run_*`` entry point that reads the tables from a folder.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
