"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents:

- ``mixing``: words taken from each source so the mix meets target weights.
- ``scoring``: log-probability of each text under a byte-context model.
- ``near_dedup``: groups of near-identical documents.
- ``license_scan``: license notices quoted in documents.
- ``language_id``: the language of each text.
- ``quality``: a score of text quality learned from labels.
- ``decontamination``: documents that quote items of an evaluation set.
- ``exact_dedup``: groups of identical texts, kept current from a stream.
- ``token_files``: token ids in compressed, checksummed files.
- ``personal_data``: personal data and terms that give its owner away.
- ``packing``: documents packed into training sequences with hardly any room left.
- ``spelling``: frequent words and the commoner words they are likely meant to be.
- ``whitening``: embeddings on their principal components, scaled to unit variance.

``corpus_jobs`` runs each of them over a folder of tables. Nothing else in the library
imports this package.
"""
