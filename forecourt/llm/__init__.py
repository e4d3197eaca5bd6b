"""Training-data operators over documents, web pages and conversations.

Each module holds one operator: a function from DataFrames to a DataFrame.
:mod:`forecourt.llm.jobs` applies them to a folder of tables.
"""
