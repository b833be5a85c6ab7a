"""Text corpus preparation for LLM training: deduplication, filtering, search and auditing.

Nothing else in the library depends on this package. Its operators take and return DataFrames.
Document operators require the `doc_id` and `text` columns. Other columns are passed through
unless an output column of the same name overwrites them.
"""
