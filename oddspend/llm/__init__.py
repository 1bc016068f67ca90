"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Filtering:  language, quality_rules, quality_classifier, licenses
Cleaning:   near_duplicates, decontamination, personal_data
Output:     chat, packing, token_files
Jobs:       queries, which applies each operator to the tables in a data directory

Documents are rows with an integer `doc_id` and a `text`. All operators process the full text without truncation.
"""
