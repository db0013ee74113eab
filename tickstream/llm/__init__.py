"""Operators for preparing language-model training data on Spark.

Every module holds one operator with its own general interface, and the job that applies it
to a data folder, as a function `(spark, data_dir) -> DataFrame`:

    chat_repair      role repair of conversations by a minimum-cost path, then rendering
    jaccard_join     near-duplicate classes by an exact set-similarity join
    packing          packing of tokenised documents into sequences of a fixed length
    vector_topk      exact nearest vectors by inner product
    merge_dropout    SentencePiece encoding with seeded merge dropout, and decoding
    secret_scan      secrets in text, false positives removed by a random forest
    kneser_ney       n-gram language model and scores of whole texts
    language_id      language of a text by cross-parsing against labelled text
    exact_dedup      exact duplicates against a persistent index of digests
    url_filter       URL rules, and a classifier over segmented host names for the rest
    whitening        whitening of embeddings with distributed block matrices
    warc_store       web captures in WARC archives, found through a two-level index
    token_alignment  groups of two tokenizers' tokens that cover the same bytes

Shared helpers: `words` (vectorised word hashing), `components` (connected components) and
`tables` (intermediate tables in the cluster's shared folder).
"""
