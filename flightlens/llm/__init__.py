"""Preparing text corpora for language-model training: cleaning, deduplication,
mixing, tokenising and packing, each as a function over DataFrames."""
