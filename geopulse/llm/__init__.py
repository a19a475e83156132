"""Preparation of training text for language models: cleaning, deduplication, mixing, encoding and packing.

Every operator takes and returns DataFrames. Texts are handled inside Spark tasks as
Arrow batches; what crosses a shuffle or reaches the driver is stated per operator.
"""
