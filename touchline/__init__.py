"""touchline: Spark jobs that turn football roster records and keyed JSON match
lineups into current tables, appearance counts and rankings.

Subpackages:

* ``sources``   -- readers for the landing tables, keyed JSON documents, file listings
                   and storage roots.
* ``functions`` -- column expressions (birthday parsing, name folding, JSON typing).
* ``operators`` -- reusable DataFrame operators (latest record per key, lineup
                   flattening, distributed ranking, teammate graph, sketches).
* ``sinks``     -- table publishing: atomic replace, create-once, upsert, append.
* ``plans``     -- the jobs a data team schedules, each reading the landing tables.
* ``streaming`` -- Structured Streaming versions of the loading jobs.
"""

__version__ = "0.1.0"
