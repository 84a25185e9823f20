"""Preparing text corpora for language-model training: token counts, duplicate removal,
benchmark decontamination, licence and quality screening, page text extraction, URL
filtering and source mixing.

Each module holds one operator that takes and returns DataFrames; ``queries`` binds them
to a folder of tables. Nothing else in the library depends on this package.
"""
