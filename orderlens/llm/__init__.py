"""Text preprocessing for language model training: extraction, filtering, deduplication, packing and token files.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. The rest of the library
does not depend on this package.
"""
