"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Every operator processes the full text, treats null text
as empty and returns an empty result for empty input. An operator either returns only `doc_id` and its output
columns, or appends its output columns to the input, overwriting any with the same name.
Filters return the input columns unchanged.
"""
