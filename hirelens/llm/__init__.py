"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes DataFrames and returns a DataFrame:
repeated-string removal, personal data, benchmark decontamination, secret
scans, SimHash near-duplicates, quality rules, byte-level BPE, chat
formatting, token counts, sharding, main text of web pages, embedding
whitening and differences between sources.  ``queries`` applies them to the
tables of a folder.
"""
