"""Prepare a text corpus for language-model training: filter, deduplicate, score and tokenize.

Every operator takes a DataFrame of documents with a string ``text`` column and, where documents
are compared or labelled, an integer ``doc_id`` column. Unless documented otherwise, an operator

- returns one row per input row, including duplicates, and no rows for an empty input;
- preserves the input columns and adds its own, overwriting any with the same name;
- reads each text in full, treating null as an empty string and invalid UTF-8 bytes as U+FFFD;
- uses memory proportional to its batch or shard size plus the longest single text.
"""
