"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring and packing.

Each module holds one operator over a `documents` table (doc_id, text) or a
`pages` table (page_id, url). `basketry.llm.queries` applies the operators to
the tables of a folder.
"""
