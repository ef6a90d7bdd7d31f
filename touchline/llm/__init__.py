"""Operators that turn a raw text corpus into training data: quality rules and
scores, deduplication, decontamination, extraction, token counts and mixing.

Each module holds one operator with its own parameters, and the job that
applies it to the stored tables of a folder."""
