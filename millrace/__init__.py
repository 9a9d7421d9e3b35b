"""millrace: Spark jobs for everyday data-engineering work on tables and streams.

Subpackages:

- ``sources``: reading the named tables, file formats and message payloads.
- ``functions``: column functions (text, time, JSON) built from Spark expressions.
- ``operators``: relational shapes, windows, keys, table maintenance, quality checks.
- ``streaming``: Structured Streaming jobs and their sinks.
- ``plans``: the business jobs, one module per domain, each taking a data folder.
"""

__version__ = "0.1.0"
