"""End-to-end jobs: Clean, Convert, Enrich, ingest bookkeeping and the run calendar."""
