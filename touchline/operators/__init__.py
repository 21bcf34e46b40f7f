"""DataFrame operators used by the jobs."""
