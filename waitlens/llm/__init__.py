"""Operators that prepare text for training language models, as Spark jobs.

``toxicity``, ``passage_quality`` and ``word_language`` learn from the labels of
a corpus and score all its documents; ``shingle_groups`` and ``vector_links``
group near copies of texts and of embeddings; ``benchmark_leaks`` finds
benchmark passages; ``url_lists`` judges captures by dated block lists;
``html_blocks`` extracts the main text of pages; ``pieces`` and ``id_archive``
turn texts into token ids and back; ``token_alignment`` compares the tokens of
two tokenizers; ``source_mix`` mixes sources to stated weights; ``whitening``
makes the components of embeddings uncorrelated.
"""
