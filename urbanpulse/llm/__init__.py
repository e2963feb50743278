"""Operators for preparing text corpora: filtering, deduplication, decontamination,
token counting, packing and binary token output, each as Spark jobs."""
