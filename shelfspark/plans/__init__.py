"""Whole jobs: wiring of sources and operators, and the jobs that write tables."""
