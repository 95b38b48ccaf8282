"""Operators that prepare text corpora and embeddings for training language models.

- Search: ``rabitq`` (approximate nearest neighbours) and ``maxscore`` (exact top-k).
- Near-duplicate detection: ``jaccard``.
- Content scanning: ``toxicity``, ``pii``, ``secret_scan`` and ``licenses``.
- Data leakage detection and phrase mining: ``decontamination`` and ``collocations``.
- Chat transcripts: ``conversations``.
- Training data preparation: ``bpe``, ``packing`` and ``sharding``.

``queries`` applies these operators to a folder of tables. Nothing else in Varve imports this package.
"""
