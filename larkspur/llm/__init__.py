"""Operators for preparing language-model training data: text classifiers,
tokenising, corpus statistics, near-duplicate joins, fingerprints, mixing,
vector search, URL filters and sharding."""
