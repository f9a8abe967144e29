"""End-to-end jobs: ETL, reports, incremental loads, lake publishing."""
