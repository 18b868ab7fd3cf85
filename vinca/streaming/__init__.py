"""Structured Streaming versions of the interaction, rating, assistant and
camera jobs.

Every stream reads files with an explicit schema and keeps its progress in a
checkpoint, so a stopped stream resumes where it left off. Each micro-batch
writes its rows once, as a table named by its batch id, so a batch that is
replayed after a failure finds them committed and writes nothing; nothing is
overwritten or deleted. The final tables are read from the committed batches.
"""
