"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text``
and any further columns) and the job that applies it to a whole table:

* ``licenses``        - licence notices by ordered signature rules
* ``fertility``       - quality rules on tokenizer fertility
* ``contamination``   - benchmark passages by a positional inverted index
* ``toxicity``        - toxicity scores by a factorization machine
* ``languages``       - language identification by naive Bayes
* ``repeated_lines``  - repeated lines, keeping the first
* ``near_duplicates`` - groups of near-duplicate documents by MinHash
* ``repeated_bytes``  - repeated byte strings by a suffix array
* ``byte_pairs``      - byte-level BPE encoding and decoding
* ``personal_data``   - personal data by weak supervision

Three more work on an embeddings table (``vec_id``, ``embedding``):

* ``whitening``       - whitened components, from covariances by polarisation
* ``vector_codes``    - short codes from codebooks, by equal-average search
* ``neighbours``      - nearest neighbours by adaptive scans of rotated vectors

Nothing else in the library imports this package.
"""
