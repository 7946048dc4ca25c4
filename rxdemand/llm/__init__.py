"""Preparing text corpora for language-model training.

Every operator takes DataFrames (and paths of models or vocabularies) and
returns a DataFrame; ``queries`` binds them to the stored tables.  Nothing else
in the library depends on this package.
"""
