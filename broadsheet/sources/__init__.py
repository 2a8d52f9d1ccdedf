"""Data sources and sinks: schemas, input files, the article feed, reports and append-only tables with atomic commits."""
