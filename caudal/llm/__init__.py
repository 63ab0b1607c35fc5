"""Preparation of text corpora for training language models: sharding, decontamination,
deduplication, scoring, filtering and mixing. Each operator takes a DataFrame with a text
column and keeps any further columns the caller has."""
