"""The star schema, its semantic views, and the jobs that build and update it."""
