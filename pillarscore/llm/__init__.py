"""Preparing text for language-model training: filters, de-duplication, tokens.

Each module holds one operator over a table of documents or pages:

* ``compression_rules``: quality rules and compression-ratio bands
* ``shingle_join``: near duplicates by an exact n-gram Jaccard join
* ``chunk_dedup``: repeated passages found by content-defined chunks
* ``suffix_dedup``: repeated 100-byte strings found by sorting suffixes
* ``benchmark_leaks``: documents that contain benchmark items
* ``toxicity_chain``: toxicity categories predicted by a classifier chain
* ``page_diff``: main text of web pages by comparing neighbouring pages
* ``token_planes``: compact token files of bit-shuffled, compressed blocks
* ``edit_counts``: token counts kept up to date under text edits
* ``cutting_stock``: packing documents into fixed-length sequences
* ``web_archive``: pages written to WARC archives and read back in parallel
* ``periodic_runs``: phrases that repeat over and over within a text
* ``hash_manifest``: a Merkle manifest with a proof for every document

``queries`` applies each of them to the tables of a data folder.
"""
