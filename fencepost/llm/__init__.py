"""Preparation of text corpora for training language models: tables of documents in, Spark DataFrames out."""
