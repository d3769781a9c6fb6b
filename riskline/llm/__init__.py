"""Operators for preparing text corpora to train language models.

Each module holds one operator with a general interface and the job that
applies it to the stored tables. Nothing else in the package imports them.
"""
