"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- It processes the full text without truncation and treats null text as an empty string.
- It returns every input row with its output columns appended. Other columns pass through unchanged, unless an output
  column of the same name overwrites them. An empty corpus produces an empty result with the usual schema.
- Rows with the same ID and text are treated as one document and get the same result. Rows that share only an ID are
  distinct documents. The *first* of several documents is the one with the smallest ID; null IDs sort last, and a
  hash of the text breaks ties.
"""
