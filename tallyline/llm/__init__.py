"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing, tokenization and sharding.

Also provides secret scanning, hard-negative mining over embeddings, and tokenizer alignment.
Each operator has its own module and works on DataFrames; ``jobs`` applies them to a data directory.
Nothing else in the library imports this package.

Unless an operator documents otherwise, inputs have ``doc_id`` and ``text`` columns and these rules apply:

- Null text is treated as an empty string. Texts are never truncated.
- A word is a run of characters other than the ASCII space, tab and line breaks.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``, so
  empty input produces empty output.
- Other columns pass through. Output columns overwrite input columns of the same name.
"""
