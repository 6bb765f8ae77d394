"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame of documents with a string column `text` and, where documented, an
integer `doc_id`, `lang` and `source`. Unless its docstring says otherwise, an operator

- treats null text as an empty string and never truncates its input;
- returns one result per input row, so duplicates are preserved and empty input gives empty output;
- overwrites input columns that share a name with an output column, and leaves the rest unchanged.

Nothing else in furlong imports this package.
"""
