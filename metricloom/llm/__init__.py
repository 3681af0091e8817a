"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with a general interface; :mod:`metricloom.llm.jobs`
applies them to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""
