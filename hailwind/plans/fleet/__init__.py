"""Fleet telemetry pipelines for GPS pings, from ingestion to dashboard reporting."""
