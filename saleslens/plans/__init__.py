"""The jobs: curation, reports, dashboard datasets, measures, checks and the feed merge."""
