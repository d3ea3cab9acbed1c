"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, an operator returns one row per input row, including duplicates, treats null
text as empty, and returns an empty result for empty input. Other columns pass through unchanged,
unless a result column of the same name overwrites them.
"""
