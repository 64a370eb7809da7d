"""Text corpus preprocessing for language-model training.

Operators take a DataFrame and the names of its id and text columns. They share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are preserved: per-document results have one row for each input row.
- Other columns are never read. An added column overwrites any existing column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in footfall imports this package.
"""
