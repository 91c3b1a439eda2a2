"""Pipelines composed from operators: the named datasets of a corpus and the batch jobs built on them."""
