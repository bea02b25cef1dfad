"""tidewater: density-peak clustering, judgment extraction, ship-type models and
live scoring, written as Spark DataFrame jobs.

Modules:

- ``tidewater.sources``: readers and writers for point files, vessel position
  reports, judgment pages, ship records and feature lines.
- ``tidewater.functions``: column-expression helpers shared by the jobs
  (anchored regex matching, number parsing, yuan amounts).
- ``tidewater.operators``: the DataFrame-in / DataFrame-out building blocks
  (density peaks, spectral embedding, judgment fields and outcomes, models).
- ``tidewater.plans``: whole jobs over named tables in a folder.
- ``tidewater.streaming``: Structured Streaming versions of the ingest,
  extraction and scoring jobs.
"""

__all__ = ["session"]
