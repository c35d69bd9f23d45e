"""DataFrame operators of term selection: corpus, counting, scoring, reports and profiles."""
