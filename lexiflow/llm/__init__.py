"""Operations for preparing language-model training text: url filters, token
counts, packing, near-duplicate detection, decontamination, toxicity, personal
data, language identification and chat formatting.

Each operator takes and returns DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
