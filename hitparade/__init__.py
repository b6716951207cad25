"""Weekly music-chart analytics on Apache Spark.

The package loads weekly chart exports, normalises them into a small warehouse
(artists, record companies, songs, credits and weekly play counts), repairs
duplicate songs, audits integrity and reports every song's rank, previous rank,
movement and peak for one week or for the whole history in one job.

Sub-packages:

- ``sources``    reading and publishing warehouse tables, parsing CSV exports
- ``functions``  column expressions: the chart calendar and text helpers
- ``operators``  DataFrame-to-DataFrame building blocks (numbering, normalising,
                 repair, integrity checks, staging checks, cascading deletes)
- ``plans``      the chart reports and the analytics built on them
- ``streaming``  Structured Streaming versions of ingest, validation and reporting
"""

from hitparade.functions.calendar import Calendar
from hitparade.schemas import Tables

__all__ = ["Calendar", "Tables"]
