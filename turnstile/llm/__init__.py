"""Preparing text corpora for language-model training: filtering, deduplication,
personal data, tokenisation and search, as Spark jobs."""
