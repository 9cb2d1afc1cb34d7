"""Jobs that prepare text for training language models.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies
them to a folder of tables.
"""
