"""Operators for preparing language-model training text: filtering, near-duplicates, packing, token files, archives.

Every module works on DataFrames with any extra columns; see ``riskframe/llm/README.md`` for what each one does.
"""
