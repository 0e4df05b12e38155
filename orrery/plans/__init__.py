"""The star built from sources, the stored warehouse and its jobs, and the per-report jobs."""
