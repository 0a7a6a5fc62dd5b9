"""DataFrame -> DataFrame operators: decoding, keyed tables, reports, lookups,
API answers and data-quality checks."""
