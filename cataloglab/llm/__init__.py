"""Steps of a training-data pipeline over tables of texts and conversations.

Each module holds one step: chat formatting, line, exact, near-duplicate and
substring deduplication, benchmark decontamination, language identification,
language-model scoring, BPE encoding and compressed token storage. Steps take
DataFrames and return DataFrames; ``queries`` applies them to a data folder.
"""
