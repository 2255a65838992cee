"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

``url_filter``    host rules, and naive Bayes over words extracted from hosts and paths
``templates``     main-content extraction from web pages by inferring each host's template
``language``      language identification with a byte-level recurrent network
``quality``       per-document quality rule failures, with filtering policies and ablations
``line_chunks``   deduplication of runs of lines repeated across the corpus
``jaccard``       exact similarity join of documents on their word shingles
``mixing``        resampling sources to temperature-scaled weights
``packing``       sequence packing that places similar documents next to each other
``token_shards``  compressed, searchable shards of token ids
``neighbours``    approximate nearest neighbour search over embeddings
``archive``       content-addressed storage of WARC records (``warc``) with deduplicated payloads
``alignment``     token alignment between two tokenizers, with a bitmap index
``spelling``      clustering of spelling variants at edit distance 1, using finite-state composition
``jobs``          jobs that run each of these on the tables in a data directory
"""
