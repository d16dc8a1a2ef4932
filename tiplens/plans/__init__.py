"""Complete jobs: each reads the tables it needs from a data folder and
returns a lazy result DataFrame (jobs that must write return the written
table read back)."""
