"""DataFrame-to-DataFrame operators: transforms, de-duplication, aggregations,
profiles, payload checks and model scoring."""
