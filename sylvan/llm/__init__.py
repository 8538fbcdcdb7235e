"""Operators for preparing language-model training data.

Each module holds one operator: DataFrames in, DataFrames out, with Spark
doing the partitioning and shuffling and numpy working inside tasks where
built-in functions cannot express the step.  :mod:`sylvan.llm.queries` applies
each operator to the tables of a data folder.
"""
