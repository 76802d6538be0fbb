"""The jobs: quality gate, profiling, cleaning, star schema, marts, reports."""
