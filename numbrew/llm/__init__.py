"""Operations that turn a crawled text corpus into language-model training data.

Each module holds one operator as functions over DataFrames; ``queries`` runs
them over a folder of tables.
"""
