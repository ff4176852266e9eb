"""Training data preparation: text cleaning, deduplication, search, tokenization and sharding.

Documents are DataFrames with the columns ``doc_id`` (an integer) and ``text``. Each operator reads
only the columns it documents. When it passes other columns through, its output columns overwrite
any with the same name.
"""
