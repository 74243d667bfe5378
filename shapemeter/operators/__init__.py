"""DataFrame -> DataFrame operators: scoring, quality views, reports, versions, lines."""
