"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to the tables of a folder.  Working tables are cut off with
``DataFrame.checkpoint()``, so they live in ``spark.checkpoint.dir`` and
survive the loss of executors.
"""
