"""End-to-end reports and jobs: each reads a folder of farm tables."""
