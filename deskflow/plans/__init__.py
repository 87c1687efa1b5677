"""The jobs: each module holds pure DataFrame transforms plus ``run_*`` entry
points that read the source tables from a folder and return the result."""
