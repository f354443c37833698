"""The jobs: staging, core models, marts, reports, the full build and incremental jobs."""
