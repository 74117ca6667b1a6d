"""Composite jobs: statement dating, the gated batch job, ingestion and reruns."""
