"""Layer jobs: bronze ingest, silver cleaning, gold star build and the runs that chain them."""
