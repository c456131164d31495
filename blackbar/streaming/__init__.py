"""The redactor and event readers as checkpointed Structured Streaming queries."""
