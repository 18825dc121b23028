"""Reading the indexer's tables and describing datasets."""
