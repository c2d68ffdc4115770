"""Structured Streaming versions of ingestion and reporting.

Each function takes a streaming DataFrame (for example ``readStream`` over a
folder where each harvest run lands its files) and a state folder holding
the checkpoint and the output table. Queries run with
``trigger(availableNow=True)``: everything available is processed in
micro-batches, progress is committed to the checkpoint, and a restart
resumes where the last committed batch ended.
"""
