"""Preparing text corpora for language-model training.

Each module holds one operation and the job that applies it to the landed
tables. Operations take DataFrames and return DataFrames; Python runs only
inside tasks, on Arrow batches, and ships with the job (``--py-files``).
"""
