"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator: quality and toxicity scores, language
identification, removal of repeated lines, near-duplicate search over texts
and embeddings, benchmark decontamination, URL rules, page text and subword
encoding.  ``queries`` applies them to a folder of Parquet tables; the
repository's ``corpus_pipeline`` chains five of them.
"""
