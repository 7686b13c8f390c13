"""Text corpus preprocessing for language model training.

- Cleaning: ``toxicity``, ``simhash`` and ``context_tree``.
- Dataset assembly: ``mixing`` and ``sharding``.
- Tokenization: ``bpe``, ``token_counts`` and ``token_store``.
- Vector search: ``adaptive_scan`` and ``pivot_search``.

Each of these modules ends with a query that applies its operator to a folder of tables. The
remaining modules provide supporting utilities.

Documents have an integer ``doc_id`` column and a ``text`` column. Other columns may have any name,
but are overwritten by output columns of the same name. Nothing else in docfill imports this package.
"""
