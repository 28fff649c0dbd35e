"""End-to-end batch jobs: monitoring passes, retention, the compliance ETL, report batches, model training."""
