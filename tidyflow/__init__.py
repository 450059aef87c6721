"""tidyflow: CSV ingestion, cleaning and file streams as Spark jobs.

Subpackages:

- ``functions``: column expressions (text normalisation, lenient numbers).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, profiling, enrichment).
- ``sources``: CSV readers and landing-directory sources.
- ``sinks``: CSV and JSON writers.
- ``plans``: the end-to-end jobs (Clean, Enrich, Convert, ingest runs).
- ``streaming``: Structured Streaming versions of the jobs.

The caller owns the ``SparkSession`` and every path; nothing here changes
session settings.
"""

__version__ = "0.1.0"
