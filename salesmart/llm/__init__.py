"""Preparation of text corpora for training language models: sharding, packing, filtering,
scoring, extraction and duplicate detection, each as a Spark job over whole tables."""
