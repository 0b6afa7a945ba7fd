"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

All operators handle edge cases in the same way:

- An operator reads only the columns it documents, so other columns may have any name.
- Null text is treated as empty, and invalid UTF-8 bytes become replacement characters.
- Rows with a null id are ignored. Rows that share an id are deduplicated, keeping the one whose text sorts last.
- Empty input produces an empty result with the usual schema.
- Texts of any length are processed without truncation.
"""
