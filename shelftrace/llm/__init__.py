"""Text corpus preprocessing for language model training.

======================  ====================================================================
``urls``                URL filtering with rules and gradient-boosted trees
``html_text``           main content extraction from HTML, based on text density per line
``toxicity``            document toxicity scoring with a factorization machine
``near_duplicates``     near-duplicate document clustering with ProbMinHash
``paragraphs``          exact and fuzzy paragraph deduplication with MinHash
``repeats``             exact byte substring deduplication with suffix arrays
``decontamination``     benchmark contamination detection, robust to changed numbers and names
``winnowing``           local fingerprints with positions, using only built-in functions
``packing``             packing into training sequences with power-of-two lengths
``sharding``            uniform shuffling into shards of exact sizes
``token_store``         raw token files with a minimal perfect hash index
``whitening``           PCA whitening of embeddings, using contour integration
``conversations``       minimum-cost edits that restore role alternation in conversations
======================  ====================================================================

A document table has the columns ``doc_id`` (an integer) and ``text``, and may have others.
Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its id and text. Rows that match on both are one document and get the
  same result. Rows that share only an id are separate documents, ordered by text hash. Null ids
  sort first.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect results. An output column replaces any input column of the same name.

Nothing outside this package depends on it. It requires ``tokenizers`` and ``xxhash``.
"""
