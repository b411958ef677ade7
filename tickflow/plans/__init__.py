"""Multi-stage jobs: ingest, end-of-day load, quote analytics and their reruns."""
