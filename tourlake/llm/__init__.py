"""Preparing text corpora for language-model training: filters, deduplication, mixing, formatting and archives.

Every module holds one operation as functions over DataFrames, plus the job
that applies it to a folder of tables.  Nothing else in the package imports
this subpackage.
"""
