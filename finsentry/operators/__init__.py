"""DataFrame-to-DataFrame operators of the monitoring, ETL, report and model jobs."""
