"""quarry: document search and analytics as Spark DataFrame jobs.

The library loads CSV, JSON-lines and HTML text into Spark tables, cleans and
tokenizes text, runs ranked full-text, fuzzy and pattern searches next to
exact, range and nested filters, folds child tables into nested documents, and
computes counts, top values and per-group metrics. Everything is expressed as
DataFrame (or Structured Streaming) operations so Catalyst plans it and the
work spreads over the cluster; there is no search server.

Layout:

- ``quarry.functions``: column expressions (words, CSV records from file
  text, HTML cleaning, substring mapping, edit distance).
- ``quarry.operators``: DataFrame transforms (filters including IPv4 ranges,
  ranking, fuzzy search, facets, nesting, lookups, term statistics).
- ``quarry.sources``: loaders and writers of collections.
- ``quarry.streaming``: feed polling and decoding of landed responses.
- ``quarry.plans``: the named end-to-end jobs built from the above.
- ``quarry.session``: a session builder with the settings the jobs expect.
- ``quarry.cli``: run one job from the command line (``python -m quarry``).
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session", "cli"]
