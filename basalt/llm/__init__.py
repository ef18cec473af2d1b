"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own interface; ``queries`` applies the
operators to the tables of a data folder.  Python work runs inside Spark tasks
on Arrow batches, so memory follows the batch and never the table.
"""
