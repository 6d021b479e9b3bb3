"""Operations for preparing language-model training data.

Each module holds one operation on plain DataFrames: exact and near de-duplication,
repeated passages, personal data, toxicity, tokens, packing, chat formats and vector
search. ``queries`` binds them to the tables of a data folder.
"""
