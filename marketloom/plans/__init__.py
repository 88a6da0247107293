"""Multi-step jobs that orchestrate data loading, the warehouse and reporting."""
