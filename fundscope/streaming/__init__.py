"""Event-driven jobs built on Structured Streaming.

Each job processes the available data in bounded micro-batches and then stops; the consumer can also
run continuously. Progress and state are checkpointed, so the next run resumes where the last one
stopped, even after a crash.
"""
