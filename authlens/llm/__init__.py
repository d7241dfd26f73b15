"""Steps that turn a raw document collection into language-model training data: language
identification, quality and toxicity scores, URL filtering, exact-passage and near-duplicate
removal, document fingerprints, mixing, packing and vector search.

Every module holds one operator over DataFrames and, at its end, the job that applies it to a
folder of tables.
"""
