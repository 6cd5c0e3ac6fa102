"""loadsmith: bulk loading and stream ingestion on Spark.

The library creates warehouse tables from DataFrame schemas, loads them in
parallel with row-count reconciliation, stages loads and commits one or
several of them atomically, writes and reads the PostgreSQL ``COPY`` text
format, hash-distributes rows over warehouse segments, and loads JSON
streams in micro-batches that survive restarts without losing or
repeating rows.  All row work is expressed as DataFrame column
expressions so that Catalyst and whole-stage code generation do the
heavy lifting.
"""

__version__ = "0.1.0"
