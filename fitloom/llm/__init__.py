"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with a BIGINT ``doc_id`` and a STRING ``text``. Words are delimited by ASCII
whitespace, and null text is treated as empty. Words, lines and word n-grams are compared by their 64-bit hashes.
When an operator passes input columns through, its output columns overwrite any with the same name.

Nothing else in the library depends on this subpackage.
"""
