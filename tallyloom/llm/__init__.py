"""Training corpus preparation: cleaning, deduplication, scanning, mixing and tokenization.

Each operator takes a DataFrame of documents with `doc_id` and `text` columns and returns a DataFrame.
Operators documented as adding columns pass the other columns through and overwrite any existing column
of the same name. Empty input produces an empty result with the usual schema.
"""
