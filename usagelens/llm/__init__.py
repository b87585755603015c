"""Preparation of training text, web pages and vectors for language models.

Every operator takes and returns DataFrames.  Where a method needs Python, it runs on
Arrow batches inside Spark tasks; Spark partitions, shuffles and joins the work.
"""
